"""Further reports in the same domain: seller scorecards, delivery between state pairs,
review score against delay, cohort retention, sales concentration, translation coverage
and the order status funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import epoch_seconds_sql, half_even_sql, instant_sql, ratio_sql
from shopstar.operators import number_rows
from shopstar.plans import cleaning
from shopstar.plans.star import star_view
from shopstar.plans.warehouse_sql import half_even, instant, with_warehouse
from shopstar.sources.raw import RawTables

REVENUE = "sum(total_revenue)"
ORDERS = "count(DISTINCT order_id)"


def seller_monthly_scorecard_from(star: DataFrame) -> DataFrame:
    """Per seller and month: revenue, orders, late items, revenue rank among that month's
    sellers (ties share), and growth against the seller's previous active month.

    Aggregation is combined map-side, so a seller with a large share of all items is reduced
    before the shuffle.  The month ranking uses the distributed ranking (a month holds every
    active seller); the previous month comes from a window per seller, which holds one row
    per month.
    """
    per = star.groupBy("seller_id", "purchase_year", "purchase_month").agg(
        F.expr(REVENUE).alias("revenue"), F.expr(ORDERS).alias("orders"),
        F.count_if("is_late").alias("late_items"))
    ranked = number_rows(per, ["revenue IS NULL", "-revenue", "seller_id"],
                         partition_by=["purchase_year", "purchase_month"])
    tied = ranked.selectExpr(
        "*", "min(position) OVER (PARTITION BY purchase_year, purchase_month, revenue)"
             " AS month_rank_l",
        "lag(revenue) OVER (PARTITION BY seller_id ORDER BY purchase_year, purchase_month)"
        " AS prev_revenue")
    change = f"{ratio_sql('CAST(revenue - prev_revenue AS DOUBLE)', 'prev_revenue')} * 100"
    return tied.selectExpr(
        "seller_id", "purchase_year", "purchase_month", "revenue", "orders", "late_items",
        "CAST(month_rank_l AS INT) AS month_rank", "prev_revenue", f"{change} AS growth_pct")


def state_pair_delivery_from(star: DataFrame) -> DataFrame:
    """Delivery speed and lateness for each (customer state, seller state) pair;
    ``late_item_pct`` is a share of items."""
    pairs = star.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("items"), F.expr(ORDERS).alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if("is_late").alias("late_items"))
    return pairs.selectExpr("*", f"{ratio_sql('late_items', 'items')} * 100 AS late_item_pct")


def review_score_by_delay_from(star: DataFrame) -> DataFrame:
    """Mean review score of reviewed items per whole-day delay (negative is early)."""
    return star.where("review_score > 0").groupBy("delivery_delay_days").agg(
        F.count(F.lit(1)).alias("reviewed_items"), F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("low_score_items"))


def customer_cohort_retention_from(star: DataFrame) -> DataFrame:
    """Customers grouped by first purchase month, and how many buy in each later month.

    Everything is an aggregation on (customer, month) pairs: no customer's history is
    gathered into one place, and the cohort sizes join back by cohort key.
    """
    active = star.selectExpr("customer_id",
                             "year(purchase_date) * 12 + month(purchase_date) - 1 AS month_no"
                             ).distinct()
    first = active.groupBy("customer_id").agg(F.min("month_no").alias("cohort_no"))
    sizes = first.groupBy("cohort_no").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_id")
                    .selectExpr("cohort_no", "month_no - cohort_no AS months_since")
                    .groupBy("cohort_no", "months_since")
                    .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_no").selectExpr(
        "CAST(cohort_no div 12 AS INT) AS cohort_year",
        "CAST(cohort_no % 12 + 1 AS INT) AS cohort_month", "CAST(months_since AS INT) AS months_since",
        "cohort_size", "active_customers",
        f"{ratio_sql('active_customers', 'cohort_size')} * 100 AS retention_pct")


def seller_revenue_concentration_from(star: DataFrame) -> DataFrame:
    """Sellers by revenue (descending, then id) with cumulative revenue and its share of all
    revenue.  Positions and running sums come from the distributed ranking."""
    per = star.groupBy("seller_id").agg(F.expr(REVENUE).alias("revenue"))
    ranked = number_rows(per, ["revenue IS NULL", "-revenue", "seller_id"],
                         running={"cumulative_revenue": "revenue"})
    total = per.agg(F.sum("revenue")).first()[0]
    total_sql = "CAST(NULL AS DOUBLE)" if total is None else f"CAST({total} AS DOUBLE)"
    return ranked.selectExpr(
        "seller_id", "position AS seller_rank", "revenue",
        "CAST(cumulative_revenue AS DECIMAL(38,2)) AS cumulative_revenue",
        f"{ratio_sql('cumulative_revenue', total_sql)} * 100 AS cumulative_share_pct")


def category_translation_coverage_from(raw: RawTables) -> DataFrame:
    """Raw product categories without an English translation (exact text), with the
    products and distinct order items they affect; NULL categories form one more row."""
    products = raw.products.select("product_id", "product_category_name").distinct()
    lookup = raw.categories.select("product_category_name").distinct()
    untranslated = products.join(lookup, "product_category_name", "left_anti")
    per_category = untranslated.groupBy("product_category_name").agg(
        F.count_distinct("product_id").alias("products"))
    items = (raw.items.select("order_id", "order_item_id", "product_id")
             .join(untranslated, "product_id")
             .groupBy("product_category_name")
             .agg(F.expr("count(DISTINCT order_id, order_item_id)").alias("items")))
    return (per_category.join(items, per_category["product_category_name"].eqNullSafe(
                items["product_category_name"]), "left")
            .select(per_category["product_category_name"], "products",
                    F.coalesce(items["items"], F.lit(0)).alias("items")))


def order_status_funnel_from(raw: RawTables, delivered_status: str = "delivered") -> DataFrame:
    """Orders per raw status text (case and spaces count) and whether the master keeps it."""
    per = raw.orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))
    total = raw.orders.agg(F.count_distinct("order_id")).first()[0]
    return per.selectExpr(
        "order_status", "orders", f"{ratio_sql('orders', str(total))} * 100 AS share_pct",
        f"coalesce(order_status = '{delivered_status}', false) AS kept")


def seller_handover_sla_from(raw: RawTables) -> DataFrame:
    """Per seller and month of the hand-over deadline: de-duplicated items whose order was
    handed to the carrier, how many were handed over after the seller's deadline, and that
    share.  Items whose deadline or carrier time does not parse are left out."""
    items = cleaning.dedup_order_items(raw.items).selectExpr(
        "order_id", "seller_id", f"{instant_sql('shipping_limit_date')} AS deadline")
    orders = cleaning.parse_order_timestamps(raw.orders).selectExpr(
        "order_id", "order_delivered_carrier_date AS handed_over")
    joined = items.join(orders, "order_id").where("deadline IS NOT NULL AND handed_over IS NOT NULL")
    per = joined.groupBy("seller_id", F.year("deadline").alias("deadline_year"),
                         F.month("deadline").alias("deadline_month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("handed_over") > F.col("deadline")).alias("late_handover_items"))
    return per.selectExpr("*", f"{ratio_sql('late_handover_items', 'items')} * 100"
                               " AS late_handover_pct")


def payment_installment_mix_from(star: DataFrame) -> DataFrame:
    """Orders, items and revenue per payment type and instalment count (the order's largest
    payment), with mean order value rounded half-even."""
    per = star.groupBy("payment_type", "payment_installments").agg(
        F.expr(ORDERS).alias("orders"), F.count(F.lit(1)).alias("items"),
        F.expr(REVENUE).alias("revenue"))
    return per.selectExpr("*", f"{half_even_sql(ratio_sql('revenue', 'orders'))}"
                               " AS avg_order_value")


def review_response_time_from(raw: RawTables) -> DataFrame:
    """Per review score and month of the review request: reviews answered, mean and longest
    hours from request to answer.  Reviews are de-duplicated on (order, review id); texts that
    do not parse are left out."""
    reviews = raw.reviews.select("order_id", "review_id", "review_score", "review_creation_date",
                                 "review_answer_timestamp").dropDuplicates(["order_id", "review_id"])
    timed = reviews.selectExpr(
        "review_score", f"{instant_sql('review_creation_date')} AS requested",
        f"{instant_sql('review_answer_timestamp')} AS answered")
    # Whole seconds are summed exactly; hours are taken at the end.
    seconds = f"({epoch_seconds_sql('answered')} - {epoch_seconds_sql('requested')})"
    return (timed.where("requested IS NOT NULL AND answered IS NOT NULL")
                 .groupBy("review_score", F.year("requested").alias("request_year"),
                          F.month("requested").alias("request_month"))
                 .agg(F.count(F.lit(1)).alias("reviews"),
                      F.expr(f"avg({seconds}) / CAST(3600 AS DOUBLE)").alias("avg_response_hours"),
                      F.expr(f"CAST(max({seconds}) AS DOUBLE) / 3600").alias("max_response_hours")))


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours from review request to answer per score and month."""
    return review_response_time_from(RawTables(spark, raw_dir))


def seller_handover_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller and month: items handed to the carrier after the seller's deadline."""
    return seller_handover_sla_from(RawTables(spark, raw_dir))


def payment_installment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, items, revenue and order value per payment type and instalment count."""
    return payment_installment_mix_from(star_view(spark, raw_dir))


def seller_monthly_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller and month: revenue, orders, late items, rank and growth."""
    return seller_monthly_scorecard_from(star_view(spark, raw_dir))


def state_pair_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery speed and lateness per customer-state and seller-state pair."""
    return state_pair_delivery_from(star_view(spark, raw_dir))


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score per whole-day delivery delay."""
    return review_score_by_delay_from(star_view(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohorts by first purchase month and their activity in later months."""
    return customer_cohort_retention_from(star_view(spark, raw_dir))


def seller_revenue_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers ranked by revenue with cumulative share."""
    return seller_revenue_concentration_from(star_view(spark, raw_dir))


def category_translation_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories lacking an English translation, with products and items affected."""
    return category_translation_coverage_from(RawTables(spark, raw_dir))


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per raw status and whether the delivered filter keeps them."""
    return order_status_funnel_from(RawTables(spark, raw_dir))


# Reference SQL (DuckDB) for each job.

SELLER_MONTHLY_SCORECARD_SQL = with_warehouse("""
, s AS (SELECT seller_id, purchase_year, purchase_month,
               CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue,
               count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE is_late) AS late_items
        FROM star GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY purchase_year, purchase_month
                             ORDER BY revenue DESC NULLS LAST) AS month_rank,
             lag(revenue) OVER (PARTITION BY seller_id ORDER BY purchase_year, purchase_month)
               AS prev_revenue
      FROM s)
SELECT seller_id, purchase_year, purchase_month, revenue, orders, late_items,
       CAST(month_rank AS INTEGER) AS month_rank, prev_revenue,
       CAST(revenue - prev_revenue AS DOUBLE) / nullif(CAST(prev_revenue AS DOUBLE), 0) * 100
         AS growth_pct
FROM r""")

STATE_PAIR_DELIVERY_SQL = with_warehouse("""
SELECT customer_state, seller_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       avg(delivery_days) AS avg_delivery_days, count(*) FILTER (WHERE is_late) AS late_items,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100
         AS late_item_pct
FROM star GROUP BY customer_state, seller_state""")

REVIEW_SCORE_BY_DELAY_SQL = with_warehouse("""
SELECT delivery_delay_days, count(*) AS reviewed_items, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_score_items
FROM star WHERE review_score > 0 GROUP BY delivery_delay_days""")

CUSTOMER_COHORT_RETENTION_SQL = with_warehouse("""
, a AS (SELECT DISTINCT customer_id, year(purchase_date) * 12 + month(purchase_date) - 1 AS month_no
        FROM star),
f AS (SELECT customer_id, min(month_no) AS cohort_no FROM a GROUP BY customer_id),
sz AS (SELECT cohort_no, count(*) AS cohort_size FROM f GROUP BY cohort_no),
c AS (SELECT f.cohort_no, a.month_no - f.cohort_no AS months_since, count(*) AS active_customers
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT CAST(c.cohort_no // 12 AS INTEGER) AS cohort_year,
       CAST(c.cohort_no % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, cohort_size, active_customers,
       CAST(active_customers AS DOUBLE) / CAST(cohort_size AS DOUBLE) * 100 AS retention_pct
FROM c JOIN sz USING (cohort_no)""")

SELLER_REVENUE_CONCENTRATION_SQL = with_warehouse("""
, s AS (SELECT seller_id, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
        FROM star GROUP BY seller_id)
SELECT seller_id, row_number() OVER w AS seller_rank, revenue,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100
         AS cumulative_share_pct
FROM s WINDOW w AS (ORDER BY revenue DESC NULLS LAST, seller_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

CATEGORY_TRANSLATION_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT product_id, product_category_name FROM catalog_products),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)),
pc AS (SELECT product_category_name, count(DISTINCT product_id) AS products FROM u GROUP BY 1),
ic AS (SELECT u.product_category_name, count(DISTINCT (i.order_id, i.order_item_id)) AS items
       FROM order_lines i JOIN u ON u.product_id = i.product_id GROUP BY 1)
SELECT pc.product_category_name, pc.products, coalesce(ic.items, 0) AS items
FROM pc LEFT JOIN ic ON ic.product_category_name IS NOT DISTINCT FROM pc.product_category_name"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT order_status, count(DISTINCT order_id) AS orders,
       CAST(count(DISTINCT order_id) AS DOUBLE)
         / CAST((SELECT count(DISTINCT order_id) FROM shop_orders) AS DOUBLE) * 100 AS share_pct,
       coalesce(order_status = 'delivered', false) AS kept
FROM shop_orders GROUP BY order_status"""

SELLER_HANDOVER_SLA_SQL = f"""
WITH i AS (
  SELECT order_id, seller_id, {instant('shipping_limit_date')} AS deadline FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                                 ORDER BY product_id NULLS LAST, seller_id NULLS LAST,
                                          price NULLS LAST, freight_value NULLS LAST,
                                          shipping_limit_date NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1),
o AS (SELECT DISTINCT order_id, {instant('order_delivered_carrier_date')} AS handed_over
      FROM shop_orders),
j AS (SELECT * FROM i JOIN o USING (order_id)
      WHERE deadline IS NOT NULL AND handed_over IS NOT NULL)
SELECT seller_id, CAST(year(deadline) AS INTEGER) AS deadline_year,
       CAST(month(deadline) AS INTEGER) AS deadline_month, count(*) AS items,
       count(*) FILTER (WHERE handed_over > deadline) AS late_handover_items,
       CAST(count(*) FILTER (WHERE handed_over > deadline) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) * 100 AS late_handover_pct
FROM j GROUP BY ALL"""

PAYMENT_INSTALLMENT_MIX_SQL = with_warehouse(f"""
, p AS (SELECT payment_type, payment_installments, count(DISTINCT order_id) AS orders,
               count(*) AS items, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
        FROM star GROUP BY ALL)
SELECT *, {half_even('CAST(revenue AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0)')}
            AS avg_order_value
FROM p""")

REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (order_id, review_id) review_score,
                  {instant('review_creation_date')} AS requested,
                  {instant('review_answer_timestamp')} AS answered
           FROM order_reviews)
SELECT review_score, CAST(year(requested) AS INTEGER) AS request_year,
       CAST(month(requested) AS INTEGER) AS request_month, count(*) AS reviews,
       avg(CAST(epoch(answered) - epoch(requested) AS BIGINT)) / 3600.0 AS avg_response_hours,
       max(CAST(epoch(answered) - epoch(requested) AS BIGINT)) / 3600.0 AS max_response_hours
FROM r WHERE requested IS NOT NULL AND answered IS NOT NULL GROUP BY ALL"""
