"""Business reports over the star view: revenue trend, categories, delivery, reviews,
weekdays and hours, payment types and repeat customers.

Conventions: *revenue* is the sum of ``total_revenue`` (exact decimals), *orders* are
distinct ``order_id``, *items* are star rows.  Review means include the 0 of unreviewed items
unless a report says otherwise.  Top-k reports sort with a full tie-breaker and use
``limit``, which Spark runs as a distributed top-k.  Windows without a partition appear only
on outputs bounded by the calendar or by a fixed k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import half_even_sql, ratio_sql
from shopstar.plans.star import star_view
from shopstar.plans.warehouse_sql import half_even, with_warehouse

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

REVENUE = "sum(total_revenue) AS total_revenue"
ORDERS = "count(DISTINCT order_id) AS total_orders"


def growth_pct_sql(current: str, previous: str) -> str:
    """Percent change as a double, rounded half-even; NULL without a non-zero base."""
    return half_even_sql(f"{ratio_sql(f'CAST({current} - {previous} AS DOUBLE)', previous)} * 100")


def pct_sql(part: str, whole: str) -> str:
    """part / whole * 100 rounded half-even to 2 places; NULL for a zero whole."""
    return half_even_sql(f"{ratio_sql(part, whole)} * 100")


def monthly_revenue_from(star: DataFrame) -> DataFrame:
    """Per purchase month: revenue, orders, items, mean review and growth on the prior
    month present (a gap is skipped)."""
    monthly = star.groupBy("purchase_year", "purchase_month", "month_name").agg(
        F.expr(REVENUE), F.expr(ORDERS), F.count(F.lit(1)).alias("total_items"),
        F.avg("review_score").alias("avg_review"))
    # One row per calendar month: a global window here is bounded by the calendar.
    prev = "lag(total_revenue) OVER (ORDER BY purchase_year, purchase_month)"
    return monthly.selectExpr("purchase_year", "purchase_month", "month_name", "total_revenue",
                              "total_orders", "total_items", "avg_review",
                              f"{growth_pct_sql('total_revenue', prev)} AS mom_growth_pct")


def category_figures(star: DataFrame) -> DataFrame:
    return star.groupBy("product_category").agg(
        F.expr(REVENUE), F.expr(ORDERS), F.avg("review_score").alias("avg_review"),
        F.avg("delivery_days").alias("avg_delivery"))


def sort_columns(order: str) -> list[F.Column]:
    """Columns for ``orderBy`` from SQL ORDER BY terms such as ``revenue DESC, name``."""
    cols = []
    for term in order.split(","):
        expr, _, direction = term.strip().rpartition(" ")
        if direction.upper() in ("ASC", "DESC"):
            col = F.expr(expr)
            cols.append(col.desc() if direction.upper() == "DESC" else col.asc())
        else:
            cols.append(F.expr(term.strip()).asc())
    return cols


def top_rows(df: DataFrame, order: str, k: int, columns: list[str],
             name: str = "rank_position") -> DataFrame:
    """The first k rows of a total order (SQL ORDER BY terms), numbered 1..k.

    ``limit`` after ``orderBy`` runs as a distributed top-k (each partition keeps k rows).
    """
    top = df.orderBy(*sort_columns(order)).limit(k)
    # At most k rows: numbering them in one partition is bounded by k.
    return top.selectExpr(f"CAST(row_number() OVER (ORDER BY {order}) AS INT) AS {name}",
                          *columns)


CATEGORY_COLUMNS = ["product_category", "total_revenue", "total_orders", "avg_review",
                    "avg_delivery"]


def top_categories_by_revenue_from(star: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(category_figures(star), "total_revenue DESC, product_category ASC", k,
                    CATEGORY_COLUMNS)


def top_categories_by_orders_from(star: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(category_figures(star), "total_orders DESC, product_category ASC", k,
                    CATEGORY_COLUMNS)


def delivery_by_state_from(star: DataFrame) -> DataFrame:
    """Per seller state: delivery speed and delay, late items, orders, revenue, late rate.

    ``late_rate_pct`` divides late items by distinct orders, so it can exceed 100.
    """
    per_state = star.groupBy("seller_state").agg(
        F.avg("delivery_days").alias("avg_delivery"),
        F.avg("delivery_delay_days").alias("avg_delay"),
        F.count_if("is_late").alias("late_count"), F.expr(ORDERS), F.expr(REVENUE))
    return per_state.selectExpr("*", f"{pct_sql('late_count', 'total_orders')} AS late_rate_pct")


def delivery_extremes_from(star: DataFrame, k: int = 5) -> DataFrame:
    """The k fastest and k slowest seller states by mean delivery days."""
    states = delivery_by_state_from(star).select("seller_state", "avg_delivery", "late_rate_pct")
    fastest = states.orderBy(F.col("avg_delivery").asc(), F.col("seller_state").asc()).limit(k)
    slowest = states.orderBy(F.col("avg_delivery").desc(), F.col("seller_state").desc()).limit(k)
    both = (fastest.withColumn("extreme", F.lit("fastest"))
            .unionByName(slowest.withColumn("extreme", F.lit("slowest"))))
    # At most 2k rows.
    return both.selectExpr(
        "extreme",
        "CAST(row_number() OVER (PARTITION BY extreme ORDER BY avg_delivery, seller_state)"
        " AS INT) AS position",
        "seller_state", "avg_delivery", "late_rate_pct")


def review_distribution_from(star: DataFrame) -> DataFrame:
    """Reviewed items per score and each score's share of reviewed items."""
    scores = star.where("review_score > 0").groupBy("review_score").agg(
        F.count(F.lit(1)).alias("item_count"))
    # One row per score value: the total over all of them is a bounded window.
    return scores.selectExpr("review_score", "item_count",
                             f"{pct_sql('item_count', 'sum(item_count) OVER ()')} AS percentage")


def review_summary_from(star: DataFrame) -> DataFrame:
    reviewed = star.where("review_score > 0")
    five = "count_if(review_score = 5)"
    return reviewed.selectExpr(
        "count(1) AS reviewed_items",
        f"CASE WHEN {five} > 0 THEN {pct_sql(five, 'count(1)')} END AS five_star_pct",
        "avg(review_score) AS avg_score")


def orders_by_weekday_from(star: DataFrame) -> DataFrame:
    per_day = star.groupBy("purchase_weekday").agg(F.expr(ORDERS), F.expr(REVENUE))
    names = ", ".join(f"'{d}'" for d in WEEKDAYS)
    return (per_day.selectExpr(
        f"CAST(array_position(array({names}), purchase_weekday) AS INT) AS weekday_order",
        "purchase_weekday", "total_orders", "total_revenue").orderBy("weekday_order"))


def peak_hours_from(star: DataFrame, k: int = 5) -> DataFrame:
    per_hour = star.groupBy(F.hour("purchase_timestamp").alias("purchase_hour")).agg(
        F.expr(ORDERS), F.expr(REVENUE))
    return top_rows(per_hour, "total_orders DESC, purchase_hour ASC", k,
                    ["purchase_hour", "total_orders", "total_revenue"])


def revenue_by_payment_from(star: DataFrame) -> DataFrame:
    """Per payment type (the order's largest payment): revenue, orders, mean instalments and
    revenue share.  ``payment_value`` is never summed."""
    per_type = star.groupBy("payment_type").agg(
        F.expr(REVENUE), F.expr(ORDERS), F.avg("payment_installments").alias("avg_installments"))
    # One row per payment type: bounded.
    share = pct_sql("total_revenue", "sum(total_revenue) OVER ()")
    return (per_type.selectExpr("payment_type", "total_revenue", "total_orders",
                                "avg_installments", f"{share} AS revenue_share_pct")
                    .orderBy(F.col("total_revenue").desc(), "payment_type"))


def customer_order_counts(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))


def customer_repeat_rate_from(star: DataFrame) -> DataFrame:
    counts = customer_order_counts(star)
    return counts.selectExpr(
        "count(1) AS total_customers", "count_if(order_count = 1) AS one_time_customers",
        "count_if(order_count > 1) AS repeat_customers",
        f"{ratio_sql('count_if(order_count > 1)', 'count(1)')} * 100 AS repeat_rate_pct")


def top_repeat_customers_from(star: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(customer_order_counts(star), "order_count DESC, customer_id ASC", k,
                    ["customer_id", "order_count"])


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue, orders, items and mean review with month-over-month growth."""
    return monthly_revenue_from(star_view(spark, raw_dir))


def top_categories_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten categories with the highest revenue."""
    return top_categories_by_revenue_from(star_view(spark, raw_dir))


def top_categories_by_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten categories with the most distinct orders."""
    return top_categories_by_orders_from(star_view(spark, raw_dir))


def delivery_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery speed, delay, late items and revenue by seller state."""
    return delivery_by_state_from(star_view(spark, raw_dir))


def delivery_extremes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five fastest and five slowest seller states."""
    return delivery_extremes_from(star_view(spark, raw_dir))


def review_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviewed items per score with each score's share."""
    return review_distribution_from(star_view(spark, raw_dir))


def review_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five-star share and mean score of reviewed items."""
    return review_summary_from(star_view(spark, raw_dir))


def orders_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per purchase weekday, Monday first."""
    return orders_by_weekday_from(star_view(spark, raw_dir))


def peak_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five purchase hours with the most orders."""
    return peak_hours_from(star_view(spark, raw_dir))


def revenue_by_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders, instalments and share per payment type."""
    return revenue_by_payment_from(star_view(spark, raw_dir))


def customer_repeat_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-time versus repeat customers and the repeat rate."""
    return customer_repeat_rate_from(star_view(spark, raw_dir))


def top_repeat_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten customers with the most orders."""
    return top_repeat_customers_from(star_view(spark, raw_dir))


# Reference SQL (DuckDB) for each report, over the warehouse chain of ``warehouse_sql``.

MONTHLY_REVENUE_SQL = with_warehouse(f"""
, monthly AS (
  SELECT purchase_year, purchase_month, month_name, CAST(sum(total_revenue) AS DECIMAL(28,2))
         AS total_revenue, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
         avg(review_score) AS avg_review
  FROM star GROUP BY ALL)
SELECT purchase_year, purchase_month, month_name, total_revenue, total_orders, total_items,
       avg_review,
       {half_even("CAST(total_revenue - lag(total_revenue) OVER w AS DOUBLE) / nullif(CAST(lag(total_revenue) OVER w AS DOUBLE), 0) * 100")}
         AS mom_growth_pct
FROM monthly WINDOW w AS (ORDER BY purchase_year, purchase_month)""")

_CATEGORY_FIGURES = """
, figures AS (
  SELECT product_category, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
         count(DISTINCT order_id) AS total_orders, avg(review_score) AS avg_review,
         avg(delivery_days) AS avg_delivery
  FROM star GROUP BY product_category)"""

TOP_CATEGORIES_BY_REVENUE_SQL = with_warehouse(_CATEGORY_FIGURES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_category) AS INTEGER)
         AS rank_position, product_category, total_revenue, total_orders, avg_review,
       avg_delivery
FROM figures ORDER BY total_revenue DESC, product_category LIMIT 10""")

TOP_CATEGORIES_BY_ORDERS_SQL = with_warehouse(_CATEGORY_FIGURES + """
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, product_category) AS INTEGER)
         AS rank_position, product_category, total_revenue, total_orders, avg_review,
       avg_delivery
FROM figures ORDER BY total_orders DESC, product_category LIMIT 10""")

_BY_STATE = f"""
, by_state AS (
  SELECT seller_state, avg(delivery_days) AS avg_delivery, avg(delivery_delay_days) AS avg_delay,
         count(*) FILTER (WHERE is_late) AS late_count, count(DISTINCT order_id) AS total_orders,
         CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM star GROUP BY seller_state),
states AS (
  SELECT *, {half_even("CAST(late_count AS DOUBLE) / nullif(CAST(total_orders AS DOUBLE), 0) * 100")}
            AS late_rate_pct
  FROM by_state)"""

DELIVERY_BY_STATE_SQL = with_warehouse(_BY_STATE + "\nSELECT * FROM states")

DELIVERY_EXTREMES_SQL = with_warehouse(_BY_STATE + """
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY avg_delivery, seller_state) AS up,
         row_number() OVER (ORDER BY avg_delivery DESC, seller_state DESC) AS down
  FROM states)
SELECT 'fastest' AS extreme, CAST(up AS INTEGER) AS position, seller_state, avg_delivery,
       late_rate_pct FROM ranked WHERE up <= 5
UNION ALL
SELECT 'slowest', CAST(row_number() OVER (ORDER BY avg_delivery, seller_state) AS INTEGER),
       seller_state, avg_delivery, late_rate_pct FROM ranked WHERE down <= 5""")

REVIEW_DISTRIBUTION_SQL = with_warehouse(f"""
, scores AS (SELECT review_score, count(*) AS item_count FROM star WHERE review_score > 0
             GROUP BY review_score)
SELECT review_score, item_count,
       {half_even("CAST(item_count AS DOUBLE) / CAST(sum(item_count) OVER () AS DOUBLE) * 100")}
         AS percentage
FROM scores""")

REVIEW_SUMMARY_SQL = with_warehouse(f"""
SELECT count(*) AS reviewed_items,
       CASE WHEN count(*) FILTER (WHERE review_score = 5) > 0 THEN
         {half_even("CAST(count(*) FILTER (WHERE review_score = 5) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100")}
       END AS five_star_pct,
       avg(review_score) AS avg_score
FROM star WHERE review_score > 0""")

ORDERS_BY_WEEKDAY_SQL = with_warehouse("""
SELECT CAST(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday',
                           'Sunday'], purchase_weekday) AS INTEGER) AS weekday_order,
       purchase_weekday, count(DISTINCT order_id) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM star GROUP BY purchase_weekday""")

PEAK_HOURS_SQL = with_warehouse("""
, hours AS (
  SELECT CAST(hour(purchase_timestamp) AS INTEGER) AS purchase_hour,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
  FROM star GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, purchase_hour) AS INTEGER)
         AS rank_position, purchase_hour, total_orders, total_revenue
FROM hours ORDER BY total_orders DESC, purchase_hour LIMIT 5""")

REVENUE_BY_PAYMENT_SQL = with_warehouse(f"""
, types AS (
  SELECT payment_type, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
         count(DISTINCT order_id) AS total_orders, avg(payment_installments) AS avg_installments
  FROM star GROUP BY payment_type)
SELECT *, {half_even("CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) * 100")}
            AS revenue_share_pct
FROM types""")

_ORDER_COUNTS = """
, counts AS (SELECT customer_id, count(DISTINCT order_id) AS order_count FROM star
             GROUP BY customer_id)"""

CUSTOMER_REPEAT_RATE_SQL = with_warehouse(_ORDER_COUNTS + """
SELECT count(*) AS total_customers, count(*) FILTER (WHERE order_count = 1) AS one_time_customers,
       count(*) FILTER (WHERE order_count > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE order_count > 1) AS DOUBLE)
         / nullif(CAST(count(*) AS DOUBLE), 0) * 100 AS repeat_rate_pct
FROM counts""")

TOP_REPEAT_CUSTOMERS_SQL = with_warehouse(_ORDER_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, customer_id) AS INTEGER)
         AS rank_position, customer_id, order_count
FROM counts ORDER BY order_count DESC, customer_id LIMIT 10""")
