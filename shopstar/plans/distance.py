"""How far items travel from seller to customer, and what distance does to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans.star import warehouse_for
from shopstar.plans.warehouse_sql import with_warehouse
from shopstar.sources.raw import RawTables

EARTH_RADIUS_KM = 6371
BAND_KM = 100

#: Great-circle distance between (lat_a, lng_a) and (lat_b, lng_b), NULL if either is unknown.
#: ``least`` skips NULLs, so they are ruled out first.
DISTANCE_KM = f"""CASE WHEN lat_a IS NOT NULL AND lat_b IS NOT NULL THEN {2 * EARTH_RADIUS_KM} * asin(least(1.0, sqrt(
    pow(sin(radians(lat_b - lat_a) / 2), 2)
    + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin(radians(lng_b - lng_a) / 2), 2)))) END"""


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Each zip prefix's mean point over its distinct places."""
    place = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]
    return (geolocation.select(*place).dropna().distinct()
            .groupBy(F.col(place[0]).alias("zip"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")))


def customer_seller_distance_from(star: DataFrame, customers: DataFrame, sellers: DataFrame,
                                  points: DataFrame) -> DataFrame:
    """Freight, delivery time and lateness per band of distance between customer and seller.

    Items whose customer or seller has no known point are in the band NULL.
    """
    def located(rows: DataFrame, id_column: str, zip_column: str, side: str) -> DataFrame:
        return (rows.select(id_column, F.col(zip_column).alias("zip")).join(points, "zip", "left")
                    .select(id_column, F.col("lat").alias(f"lat_{side}"), F.col("lng").alias(f"lng_{side}")))

    items = (star.select("customer_id", "seller_id", "freight_value", "delivery_days", "is_late")
             .join(located(customers, "customer_id", "customer_zip", "a"), "customer_id")
             .join(located(sellers, "seller_id", "seller_zip", "b"), "seller_id")
             .withColumn("km", F.expr(DISTANCE_KM)))
    return (items.groupBy(F.expr(f"CAST(floor(km / {BAND_KM}) * {BAND_KM} AS INT)").alias("band_from_km"))
            .agg(F.count(F.lit(1)).alias("items"), F.avg("km").alias("avg_distance_km"),
                 F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
                 F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
                 F.count_if("is_late").alias("late_items"))
            .withColumn("late_item_pct", F.col("late_items") / F.col("items") * 100))


def customer_seller_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, freight and delivery per 100 km of distance between customer and seller."""
    stored = warehouse_for(spark, raw_dir)
    return customer_seller_distance_from(stored.star, stored.dim_customers, stored.dim_sellers,
                                         zip_points(RawTables(spark, raw_dir).geolocation))


#: Reference SQL (DuckDB) over the raw tables.
CUSTOMER_SELLER_DISTANCE_SQL = with_warehouse(f"""
, z AS (SELECT zip, avg(lat) AS lat, avg(lng) AS lng
        FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat,
                     geolocation_lng AS lng FROM zip_geo)
        WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip),
p AS (SELECT s.freight_value, s.delivery_days, s.is_late, a.lat AS lat_a, a.lng AS lng_a,
             b.lat AS lat_b, b.lng AS lng_b
      FROM star s JOIN dim_customers c ON s.customer_id = c.customer_id
      JOIN dim_sellers m ON s.seller_id = m.seller_id
      LEFT JOIN z a ON a.zip = c.customer_zip LEFT JOIN z b ON b.zip = m.seller_zip),
d AS (SELECT *, {DISTANCE_KM} AS km FROM p)
SELECT CAST(floor(km / {BAND_KM}) * {BAND_KM} AS INTEGER) AS band_from_km, count(*) AS items,
       avg(km) AS avg_distance_km, avg(CAST(freight_value AS DOUBLE)) AS avg_freight,
       avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days,
       count(*) FILTER (WHERE is_late) AS late_items,
       count(*) FILTER (WHERE is_late) / count(*) * 100 AS late_item_pct
FROM d GROUP BY 1""")
