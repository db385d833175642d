"""Breakdowns by customer state, price band and delivery stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import epoch_seconds_sql
from shopstar.operators.stats import grouped_medians
from shopstar.plans.cleaning import parse_order_timestamps
from shopstar.plans.star import star_view
from shopstar.sources.raw import RawTables

#: Where price bands begin; the first also takes lower prices, the last has no upper end.
PRICE_BANDS = (0, 50, 100, 200, 500)

#: Delivery stages with the instants at which they begin and end.
STAGES = (("approval", "order_purchase_timestamp", "order_approved_at"),
          ("handling", "order_approved_at", "order_delivered_carrier_date"),
          ("transit", "order_delivered_carrier_date", "order_delivered_customer_date"))


def customer_state_mix_from(star: DataFrame) -> DataFrame:
    """Customers, orders and revenue per state, with the share of repeat buyers."""
    # Per customer first, so that a state with a third of all customers is added up from
    # partial sums.
    per = star.groupBy("customer_state", "customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_revenue").alias("revenue"))
    states = per.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"))
    return states.withColumn("repeat_pct", F.col("repeat_customers") / F.col("customers") * 100)


def category_price_bands_from(star: DataFrame, starts: Sequence[int] = PRICE_BANDS) -> DataFrame:
    """Items and revenue per category and price band, with each band's share of its category.

    Items without a price are in a band of their own, NULL, without revenue.
    """
    first, *others = sorted(starts)
    band = F.when(F.col("price").isNotNull(), F.lit(first))
    for start in others:
        band = F.when(F.col("price") >= start, F.lit(start)).otherwise(band)
    per = star.groupBy("product_category", band.cast("int").alias("band_from")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("total_revenue")))
         .cast("decimal(28,2)").alias("revenue"))
    # A category has one row per band here.
    whole = "OVER (PARTITION BY product_category)"
    return per.selectExpr(
        "*", f"items / sum(items) {whole} * 100 AS item_share_pct",
        f"CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) {whole} AS DOUBLE), 0) * 100"
        " AS revenue_share_pct")


def order_stage_times_from(orders: DataFrame) -> DataFrame:
    """Hours of each delivery stage per purchase month, over delivered orders.

    Medians are exact.  They come from counts of each length in whole seconds.
    """
    parsed = parse_order_timestamps(orders.where("order_status = 'delivered'"))
    stages = F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"),
                 F.expr(f"CAST({epoch_seconds_sql(end)} - {epoch_seconds_sql(start)} AS BIGINT)").alias("seconds"))
        for name, start, end in STAGES]))
    lengths = (parsed.where("order_purchase_timestamp IS NOT NULL")
            .select(F.year("order_purchase_timestamp").alias("purchase_year"),
                    F.month("order_purchase_timestamp").alias("purchase_month"), stages.alias("s"))
            .select("purchase_year", "purchase_month", "s.*").where("seconds IS NOT NULL")
            .groupBy("purchase_year", "purchase_month", "stage", "seconds").agg(F.count(F.lit(1)).alias("orders")))
    found = grouped_medians(lengths, ["purchase_year", "purchase_month", "stage"], "seconds", "orders")
    return found.select("purchase_year", "purchase_month", "stage", F.col("rows").alias("orders"),
                        (F.col("total") / F.col("rows") / 3600).alias("avg_hours"),
                        (F.col("median") / 3600).alias("median_hours"))


def customer_state_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, orders, revenue and repeat buyers per customer state."""
    return customer_state_mix_from(star_view(spark, raw_dir))


def category_price_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items and revenue per product category and price band."""
    return category_price_bands_from(star_view(spark, raw_dir))


def order_stage_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where delivery time goes, per purchase month."""
    return order_stage_times_from(RawTables(spark, raw_dir).orders)
