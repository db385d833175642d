"""Approximate reports for when an exact global answer is too costly at scale.

They use Spark's sketches: HyperLogLog++ for distinct counts and the Greenwald-Khanna
quantile summary behind ``percentile_approx``; both merge partial sketches map-side, so no
group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import instant_sql
from shopstar.plans import cleaning
from shopstar.plans.star import star_view
from shopstar.sources.raw import RawTables

#: Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
#: Sellers that a summary of frequent ones keeps.
TOP_SELLERS_TRACKED = 10_000


def approx_distinct_customers_by_month_from(orders: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per purchase month (months with a parsed
    purchase instant only; the set of months is exact)."""
    parsed = orders.selectExpr("customer_id",
                               f"{instant_sql('order_purchase_timestamp')} AS purchase")
    return (parsed.where("purchase IS NOT NULL")
                  .groupBy(F.year("purchase").alias("purchase_year"),
                           F.month("purchase").alias("purchase_month"))
                  .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD)
                       .alias("approx_customers")))


def approx_delivery_quantiles_by_state_from(star: DataFrame) -> DataFrame:
    """Per seller state: exact item count, approximate median and 90th percentile of
    delivery days."""
    return star.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    ).selectExpr("seller_state", "items", "CAST(q[0] AS DOUBLE) AS p50_delivery_days",
                 "CAST(q[1] AS DOUBLE) AS p90_delivery_days")


def approx_customer_spend_quartiles_from(star: DataFrame) -> DataFrame:
    """Approximate 25/50/75% edges of customer spend, with the exact customer count."""
    spend = star.groupBy("customer_id").agg(F.sum("total_revenue").cast("double").alias("spend"))
    edges = spend.agg(
        F.percentile_approx("spend", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
        F.count(F.lit(1)).alias("customers"))
    return edges.selectExpr("posexplode(q) AS (i, spend_edge)", "customers").selectExpr(
        "CAST(i + 1 AS INT) AS quartile", "CAST(spend_edge AS DOUBLE) AS spend_edge", "customers")


def approx_top_sellers_from(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order items (after item dedup).

    Each task keeps a summary of its most frequent sellers, and the summaries are merged, so the
    items are read once and no count per seller is shuffled.  An estimate is off by 0.04% of all
    items at most.  Sellers just below the share may be among the result.
    """
    least = share * 0.95
    found = cleaning.dedup_order_items(items).agg(
        F.expr(f"approx_top_k(seller_id, {int(1 / least) + 1}, {TOP_SELLERS_TRACKED})").alias("sellers"),
        F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("sellers").alias("s"), "total").where(F.col("s.count") >= least * F.col("total"))
                 .select(F.col("s.item").alias("seller_id"), F.col("s.count").alias("approx_items")))


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct customers per purchase month."""
    return approx_distinct_customers_by_month_from(RawTables(spark, raw_dir).orders)


def approx_delivery_quantiles_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate delivery-day median and 90th percentile per seller state."""
    return approx_delivery_quantiles_by_state_from(star_view(spark, raw_dir))


def approx_customer_spend_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartile edges of customer spend."""
    return approx_customer_spend_quartiles_from(star_view(spark, raw_dir))


def approx_top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers with at least one percent of all order items."""
    return approx_top_sellers_from(RawTables(spark, raw_dir).items)
