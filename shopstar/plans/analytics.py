"""Window analytics over the fact table and its dimensions (read through the star view):
category ranks per month, running totals, month-over-month and quarter-over-quarter growth,
spend quartiles, rolling means and seller ranks within a state.

Each job aggregates first and windows the small aggregate.  Windows over months or quarters
are bounded by the calendar; rankings over customers or sellers use the distributed
:func:`~shopstar.operators.number_rows` rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import ratio_half_up_sql
from shopstar.operators import ntile_bucket_sql, number_rows
from shopstar.plans.reports import top_rows
from shopstar.plans.star import star_view
from shopstar.plans.warehouse_sql import ratio_half_up, with_warehouse

REVENUE = "sum(total_revenue)"
ORDERS = "count(DISTINCT order_id)"

#: Spend quartile labels, best first.
TIERS = ["Champion", "High Value", "Mid Value", "Low Value"]


def category_monthly_rank_from(star: DataFrame) -> DataFrame:
    """Each category's monthly revenue and its rank among categories that month (ties
    share a rank and leave a gap).  A month holds one row per category, so the window
    partition is bounded by the number of categories."""
    monthly = star.groupBy(F.col("purchase_year").alias("year"),
                           F.col("purchase_month").alias("month"), "month_name",
                           "product_category").agg(F.expr(REVENUE).alias("monthly_revenue"))
    return monthly.selectExpr(
        "year", "month", "month_name", "product_category", "monthly_revenue",
        "CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC) AS INT)"
        " AS revenue_rank")


def monthly_totals(star: DataFrame) -> DataFrame:
    return star.groupBy(F.col("purchase_year").alias("year"),
                        F.col("purchase_month").alias("month"), "month_name").agg(
        F.expr(REVENUE).alias("monthly_revenue"), F.expr(ORDERS).alias("monthly_orders"))


def running_revenue_from(star: DataFrame) -> DataFrame:
    """Monthly revenue and orders with running totals from the first month present."""
    # One row per month: a global window over them is bounded by the calendar.
    upto = "OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return monthly_totals(star).selectExpr(
        "year", "month", "month_name", "monthly_revenue", "monthly_orders",
        f"CAST(sum(monthly_revenue) {upto} AS DECIMAL(38,2)) AS running_total_revenue",
        f"sum(monthly_orders) {upto} AS running_total_orders")


def mom_growth_from(star: DataFrame) -> DataFrame:
    """Month-over-month revenue change against the nearest earlier month present, computed
    exactly and rounded half away from zero; NULL for the first month or a zero base."""
    prev = "lag({}) OVER (ORDER BY year, month)"
    shifted = monthly_totals(star).selectExpr(
        "*", f"{prev.format('monthly_revenue')} AS prev_month_revenue",
        f"{prev.format('monthly_orders')} AS prev_month_orders")
    growth = ratio_half_up_sql("monthly_revenue - prev_month_revenue", "prev_month_revenue",
                               factor=100)
    return shifted.selectExpr(
        "year", "month", "month_name", "monthly_revenue", "prev_month_revenue",
        f"{growth} AS mom_growth_pct", "monthly_orders", "prev_month_orders")


def customer_quartiles_from(star: DataFrame) -> DataFrame:
    """Customers' orders, spend and mean review with a spend quartile (NTILE(4) over spend
    descending, then id) and tier label.  Positions come from a distributed ranking."""
    per = star.groupBy("customer_id", "customer_state").agg(
        F.expr(ORDERS).alias("total_orders"), F.expr(REVENUE).alias("total_spent"),
        F.sum("review_score").alias("review_sum"), F.count(F.lit(1)).alias("items"))
    ranked = number_rows(per, ["total_spent IS NULL", "-total_spent", "customer_id"])
    n = per.count()
    tier = "CASE q " + " ".join(f"WHEN {i} THEN '{t}'" for i, t in enumerate(TIERS, 1)) + " END"
    return ranked.selectExpr(
        "customer_id", "customer_state", "total_orders", "total_spent",
        f"{ratio_half_up_sql('review_sum', 'items')} AS avg_review",
        f"{ntile_bucket_sql('position', str(n))} AS q").selectExpr(
        "customer_id", "customer_state", "total_orders", "total_spent", "avg_review",
        "q AS revenue_quartile", f"{tier} AS customer_tier")


def category_rolling_average_from(star: DataFrame) -> DataFrame:
    """Per category and month, revenue and orders with means over this and up to two
    earlier rows of the category (rows present, not calendar months).  A category's window
    holds one row per month, so it is bounded by the calendar."""
    per = star.groupBy("product_category", F.col("purchase_year").alias("year"),
                       F.col("purchase_month").alias("month")).agg(
        F.expr(REVENUE).alias("monthly_revenue"), F.expr(ORDERS).alias("monthly_orders"))
    frame = ("OVER (PARTITION BY product_category ORDER BY year, month "
             "ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")
    return per.selectExpr(
        "product_category", "year", "month", "monthly_revenue",
        f"{ratio_half_up_sql(f'sum(monthly_revenue) {frame}', f'count(1) {frame}')}"
        " AS rolling_3m_avg_revenue",
        "monthly_orders",
        f"{ratio_half_up_sql(f'sum(monthly_orders) {frame}', f'count(1) {frame}', places=1)}"
        " AS rolling_3m_avg_orders")


def seller_state_rank_from(star: DataFrame) -> DataFrame:
    """Sellers ranked by revenue within their state (then seller id), with orders, mean
    review (2 places) and mean delivery days (1 place), rounded half away from zero."""
    per = star.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.expr(ORDERS).alias("total_orders"), F.expr(REVENUE).alias("total_revenue"),
        F.sum("review_score").alias("review_sum"),
        F.sum("delivery_days").alias("delivery_sum"), F.count(F.lit(1)).alias("items"))
    ranked = number_rows(per, ["total_revenue IS NULL", "-total_revenue", "seller_id"],
                         partition_by=["seller_state"], few_groups=True)
    return ranked.selectExpr(
        "seller_id", "seller_state", "seller_city", "total_orders", "total_revenue",
        f"{ratio_half_up_sql('review_sum', 'items')} AS avg_review",
        f"{ratio_half_up_sql('delivery_sum', 'items', places=1)} AS avg_delivery_days",
        "CAST(position AS INT) AS state_rank")


def category_qoq_growth_from(star: DataFrame, k: int = 20) -> DataFrame:
    """The k category-quarters with the highest quarter-over-quarter revenue growth."""
    per = star.groupBy("product_category", F.col("purchase_year").alias("year"),
                       F.col("purchase_quarter").alias("quarter")).agg(
        F.expr(REVENUE).alias("q_revenue"))
    # A category's window holds one row per quarter: bounded by the calendar.
    shifted = per.selectExpr(
        "*", "lag(q_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter)"
             " AS prev_q_revenue")
    growth = ratio_half_up_sql("q_revenue - prev_q_revenue", "prev_q_revenue", factor=100)
    scored = shifted.selectExpr("*", f"{growth} AS qoq_growth_pct").where(
        "qoq_growth_pct IS NOT NULL")
    return top_rows(scored, "qoq_growth_pct DESC, product_category ASC, year ASC, quarter ASC",
                    k, ["product_category", "year", "quarter", "q_revenue", "prev_q_revenue",
                        "qoq_growth_pct"])


def category_monthly_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each category's monthly revenue and its rank that month."""
    return category_monthly_rank_from(star_view(spark, raw_dir))


def running_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue and orders with running totals."""
    return running_revenue_from(star_view(spark, raw_dir))


def mom_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month change in revenue and orders."""
    return mom_growth_from(star_view(spark, raw_dir))


def customer_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers' spend quartile and tier."""
    return customer_quartiles_from(star_view(spark, raw_dir))


def category_rolling_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three-month rolling means of revenue and orders per category."""
    return category_rolling_average_from(star_view(spark, raw_dir))


def seller_state_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers ranked by revenue within their state."""
    return seller_state_rank_from(star_view(spark, raw_dir))


def category_qoq_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty category-quarters with the highest quarter-over-quarter growth."""
    return category_qoq_growth_from(star_view(spark, raw_dir))


# Reference SQL (DuckDB) for each job, over the warehouse chain of ``warehouse_sql``.

CATEGORY_MONTHLY_RANK_SQL = with_warehouse("""
, m AS (SELECT purchase_year AS year, purchase_month AS month, month_name, product_category,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS monthly_revenue
        FROM star GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC NULLS LAST)
               AS INTEGER) AS revenue_rank
FROM m""")

_MONTHLY = """
, m AS (SELECT purchase_year AS year, purchase_month AS month, month_name,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS monthly_revenue,
               count(DISTINCT order_id) AS monthly_orders
        FROM star GROUP BY ALL)"""

RUNNING_REVENUE_SQL = with_warehouse(_MONTHLY + """
SELECT *, CAST(sum(monthly_revenue) OVER w AS DECIMAL(38,2)) AS running_total_revenue,
       CAST(sum(monthly_orders) OVER w AS BIGINT) AS running_total_orders
FROM m WINDOW w AS (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

MOM_GROWTH_SQL = with_warehouse(_MONTHLY + f"""
, p AS (SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
               lag(monthly_orders) OVER (ORDER BY year, month) AS prev_month_orders FROM m)
SELECT year, month, month_name, monthly_revenue, prev_month_revenue,
       {ratio_half_up('monthly_revenue - prev_month_revenue', 'prev_month_revenue', factor=100)}
         AS mom_growth_pct,
       monthly_orders, prev_month_orders
FROM p""")

CUSTOMER_QUARTILES_SQL = with_warehouse(f"""
, c AS (SELECT customer_id, customer_state, count(DISTINCT order_id) AS total_orders,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_spent,
               sum(review_score) AS review_sum, count(*) AS items
        FROM star GROUP BY ALL),
q AS (SELECT *, ntile(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS quartile
      FROM c)
SELECT customer_id, customer_state, total_orders, total_spent,
       {ratio_half_up('review_sum', 'items')} AS avg_review,
       CAST(quartile AS INTEGER) AS revenue_quartile,
       CASE quartile WHEN 1 THEN 'Champion' WHEN 2 THEN 'High Value' WHEN 3 THEN 'Mid Value'
                     WHEN 4 THEN 'Low Value' END AS customer_tier
FROM q""")

CATEGORY_ROLLING_AVERAGE_SQL = with_warehouse(f"""
, c AS (SELECT product_category, purchase_year AS year, purchase_month AS month,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS monthly_revenue,
               count(DISTINCT order_id) AS monthly_orders
        FROM star GROUP BY ALL),
r AS (SELECT *, sum(monthly_revenue) OVER w AS rev_sum, sum(monthly_orders) OVER w AS ord_sum,
             count(*) OVER w AS n
      FROM c WINDOW w AS (PARTITION BY product_category ORDER BY year, month
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT product_category, year, month, monthly_revenue,
       {ratio_half_up('rev_sum', 'n')} AS rolling_3m_avg_revenue, monthly_orders,
       {ratio_half_up('ord_sum', 'n', places=1)} AS rolling_3m_avg_orders
FROM r""")

SELLER_STATE_RANK_SQL = with_warehouse(f"""
, s AS (SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS total_orders,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
               sum(review_score) AS review_sum, sum(delivery_days) AS delivery_sum,
               count(*) AS items
        FROM star GROUP BY ALL)
SELECT seller_id, seller_state, seller_city, total_orders, total_revenue,
       {ratio_half_up('review_sum', 'items')} AS avg_review,
       {ratio_half_up('delivery_sum', 'items', places=1)} AS avg_delivery_days,
       CAST(row_number() OVER (PARTITION BY seller_state
                               ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER)
         AS state_rank
FROM s""")

CATEGORY_QOQ_GROWTH_SQL = with_warehouse(f"""
, q AS (SELECT product_category, purchase_year AS year, purchase_quarter AS quarter,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS q_revenue
        FROM star GROUP BY ALL),
p AS (SELECT *, lag(q_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter)
               AS prev_q_revenue FROM q),
g AS (SELECT *, {ratio_half_up('q_revenue - prev_q_revenue', 'prev_q_revenue', factor=100)}
               AS qoq_growth_pct FROM p)
SELECT CAST(row_number() OVER (ORDER BY qoq_growth_pct DESC, product_category, year, quarter)
            AS INTEGER) AS rank_position,
       product_category, year, quarter, q_revenue, prev_q_revenue, qoq_growth_pct
FROM g WHERE qoq_growth_pct IS NOT NULL
ORDER BY qoq_growth_pct DESC, product_category, year, quarter LIMIT 20""")
