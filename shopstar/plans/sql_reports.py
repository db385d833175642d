"""The window analytics as SQL text over the stored warehouse.

Analysts can change these statements and run them with any SQL client of the same Spark catalog.
They address the stored tables by name.  A rank over all customers, or over all sellers of a state,
would sort them in one task in plain SQL; the views ``customer_positions`` and
``seller_positions`` hold these positions, computed range by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import ratio_half_up_sql
from shopstar.operators import ntile_bucket_sql, number_rows
from shopstar.operators.storage import table_path
from shopstar.plans.analytics import TIERS
from shopstar.plans.warehouse import complete_warehouse, register_views

_BY_MONTH = """
WITH months AS (
  SELECT d.year, d.month, d.month_name, sum(f.total_revenue) AS monthly_revenue,
         count(DISTINCT f.order_id) AS monthly_orders
  FROM fact_orders f JOIN dim_date d USING (date_key)
  GROUP BY d.year, d.month, d.month_name)"""

CATEGORY_MONTHLY_RANK = """
WITH months AS (
  SELECT d.year, d.month, d.month_name, p.product_category, sum(f.total_revenue) AS monthly_revenue
  FROM fact_orders f JOIN dim_date d USING (date_key) JOIN dim_products p USING (product_key)
  GROUP BY d.year, d.month, d.month_name, p.product_category)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC) AS INT) AS revenue_rank
FROM months"""

RUNNING_REVENUE = _BY_MONTH + """
SELECT year, month, month_name, monthly_revenue, monthly_orders,
       CAST(sum(monthly_revenue) OVER so_far AS DECIMAL(38,2)) AS running_total_revenue,
       sum(monthly_orders) OVER so_far AS running_total_orders
FROM months
WINDOW so_far AS (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MOM_GROWTH = _BY_MONTH + f"""
, pairs AS (
  SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
         lag(monthly_orders) OVER (ORDER BY year, month) AS prev_month_orders
  FROM months)
SELECT year, month, month_name, monthly_revenue, prev_month_revenue,
       {ratio_half_up_sql('monthly_revenue - prev_month_revenue', 'prev_month_revenue', factor=100)} AS mom_growth_pct,
       monthly_orders, prev_month_orders
FROM pairs"""

CUSTOMER_QUARTILES = f"""
WITH customers AS (
  SELECT customer_key, count(DISTINCT order_id) AS total_orders, sum(total_revenue) AS total_spent,
         sum(review_score) AS review_sum, count(*) AS items
  FROM fact_orders GROUP BY customer_key),
tiles AS (
  SELECT d.customer_id, d.customer_state, c.total_orders, c.total_spent,
         {ratio_half_up_sql('c.review_sum', 'c.items')} AS avg_review,
         {ntile_bucket_sql('p.position', 'p.customers')} AS revenue_quartile
  FROM customers c JOIN dim_customers d USING (customer_key) JOIN customer_positions p USING (customer_key))
SELECT *, CASE revenue_quartile {' '.join(f"WHEN {i} THEN '{tier}'" for i, tier in enumerate(TIERS, 1))} END
          AS customer_tier
FROM tiles"""

CATEGORY_ROLLING_AVERAGE = f"""
WITH months AS (
  SELECT p.product_category, d.year, d.month, sum(f.total_revenue) AS monthly_revenue,
         count(DISTINCT f.order_id) AS monthly_orders
  FROM fact_orders f JOIN dim_date d USING (date_key) JOIN dim_products p USING (product_key)
  GROUP BY p.product_category, d.year, d.month),
sums AS (
  SELECT *, sum(monthly_revenue) OVER recent AS revenue, sum(monthly_orders) OVER recent AS orders,
         count(*) OVER recent AS months
  FROM months
  WINDOW recent AS (PARTITION BY product_category ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT product_category, year, month, monthly_revenue,
       {ratio_half_up_sql('revenue', 'months')} AS rolling_3m_avg_revenue, monthly_orders,
       {ratio_half_up_sql('orders', 'months', places=1)} AS rolling_3m_avg_orders
FROM sums"""

SELLER_STATE_RANK = f"""
WITH sellers AS (
  SELECT seller_key, count(DISTINCT order_id) AS total_orders, sum(total_revenue) AS total_revenue,
         sum(review_score) AS review_sum, sum(delivery_days) AS delivery_sum, count(*) AS items
  FROM fact_orders GROUP BY seller_key)
SELECT d.seller_id, d.seller_state, d.seller_city, s.total_orders, s.total_revenue,
       {ratio_half_up_sql('s.review_sum', 's.items')} AS avg_review,
       {ratio_half_up_sql('s.delivery_sum', 's.items', places=1)} AS avg_delivery_days,
       CAST(p.position AS INT) AS state_rank
FROM sellers s JOIN dim_sellers d USING (seller_key) JOIN seller_positions p USING (seller_key)"""

CATEGORY_QOQ_GROWTH = f"""
WITH quarters AS (
  SELECT p.product_category, d.year, d.quarter, sum(f.total_revenue) AS q_revenue
  FROM fact_orders f JOIN dim_date d USING (date_key) JOIN dim_products p USING (product_key)
  GROUP BY p.product_category, d.year, d.quarter),
pairs AS (
  SELECT *, lag(q_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter) AS prev_q_revenue
  FROM quarters),
growth AS (
  SELECT *, {ratio_half_up_sql('q_revenue - prev_q_revenue', 'prev_q_revenue', factor=100)} AS qoq_growth_pct
  FROM pairs),
highest AS (
  SELECT * FROM growth WHERE qoq_growth_pct IS NOT NULL
  ORDER BY qoq_growth_pct DESC, product_category, year, quarter LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY qoq_growth_pct DESC, product_category, year, quarter) AS INT)
         AS rank_position,
       product_category, year, quarter, q_revenue, prev_q_revenue, qoq_growth_pct
FROM highest"""

#: The statements in the order they run, with each report's revenue column.
STATEMENTS = {
    "category_monthly_rank": (CATEGORY_MONTHLY_RANK, "monthly_revenue"),
    "running_revenue": (RUNNING_REVENUE, "monthly_revenue"),
    "mom_growth": (MOM_GROWTH, "monthly_revenue"),
    "customer_quartiles": (CUSTOMER_QUARTILES, "total_spent"),
    "category_rolling_average": (CATEGORY_ROLLING_AVERAGE, "monthly_revenue"),
    "seller_state_rank": (SELLER_STATE_RANK, "total_revenue"),
    "category_qoq_growth": (CATEGORY_QOQ_GROWTH, "q_revenue"),
}


def register_positions(spark: SparkSession) -> None:
    """Views of each customer's place by spend, and each seller's by revenue within the state."""
    spend = spark.sql("SELECT customer_key, customer_id, sum(total_revenue) AS spent FROM fact_orders"
                      " JOIN dim_customers USING (customer_key) GROUP BY customer_key, customer_id")
    ranked = number_rows(spend, ["spent IS NULL", "-spent", "customer_id"])
    (ranked.select("customer_key", "position", F.lit(ranked.count()).alias("customers"))
           .createOrReplaceTempView("customer_positions"))
    revenue = spark.sql("SELECT seller_key, seller_id, seller_state, sum(total_revenue) AS revenue FROM fact_orders"
                        " JOIN dim_sellers USING (seller_key) GROUP BY seller_key, seller_id, seller_state")
    (number_rows(revenue, ["revenue IS NULL", "-revenue", "seller_id"], partition_by=["seller_state"], few_groups=True)
     .select("seller_key", "position").createOrReplaceTempView("seller_positions"))


def run_sql_reports(spark: SparkSession, warehouse_dir: str, target: str,
                    statements: dict[str, tuple[str, str]] = STATEMENTS) -> DataFrame:
    """Run SQL statements over a stored warehouse and store each result as ``target/<name>``.

    ``statements`` maps a report's name to its SQL text and its revenue column.  An earlier result
    is replaced.  Returns one row per statement: its place, name, rows stored and their revenue.
    """
    register_views(spark, warehouse_dir)
    register_positions(spark)
    done = []
    for order, (name, (text, revenue)) in enumerate(statements.items(), 1):
        stored = Observation()
        (spark.sql(text).observe(stored, F.count(F.lit(1)).alias("rows"),
                                 F.sum(F.col(revenue).cast("decimal(28,2)")).alias("revenue"))
              .write.mode("overwrite").parquet(table_path(target, name)))
        done.append((order, name, stored.get["rows"], stored.get["revenue"]))
    return spark.createDataFrame(done, "statement_order int, report_name string, row_count bigint,"
                                       " revenue_total decimal(38,2)")


def sql_analytics_script(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seven analytics statements over the warehouse of ``raw_dir``, stored in its ``reports``."""
    folder = complete_warehouse(spark, raw_dir)
    return run_sql_reports(spark, folder, f"{folder}/reports")
