"""How things stood at a moment: open deliveries per day, and sellers' ratings at each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import instant_sql
from shopstar.plans.warehouse_sql import instant
from shopstar.sources.raw import RawTables


def delivery_backlog_by_day_from(orders: DataFrame) -> DataFrame:
    """Orders bought, delivered, under way and overdue at the end of each calendar day.

    Only delivered orders with both times count.  Each one adds a change on the day it is bought,
    delivered and first overdue; running sums over the days give the backlog.
    """
    dates = (orders.where("order_status = 'delivered'").selectExpr(
        "order_id", f"to_date({instant_sql('order_purchase_timestamp')}) AS bought",
        f"to_date({instant_sql('order_delivered_customer_date')}) AS arrived",
        f"to_date({instant_sql('order_estimated_delivery_date')}) AS promised")
        .distinct().where("bought IS NOT NULL AND arrived IS NOT NULL"))
    spans = dates.selectExpr(
        "bought", "arrived", "int(bought < arrived) AS open",
        "CASE WHEN promised < date_sub(arrived, 1) AND bought < arrived"
        " THEN greatest(bought, date_add(promised, 1)) END AS overdue_from")
    changes = spans.selectExpr("""inline(array(
        named_struct('day', bought, 'purchased', 1, 'delivered', 0, 'open', open, 'late', 0),
        named_struct('day', arrived, 'purchased', 0, 'delivered', 1, 'open', -open,
                     'late', -int(overdue_from IS NOT NULL)),
        named_struct('day', overdue_from, 'purchased', 0, 'delivered', 0, 'open', 0, 'late', 1)))""")
    # One row per calendar day from here on.
    days = changes.where("day IS NOT NULL").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("purchased", "delivered", "open", "late")])
    filled = days.selectExpr(
        "day AS start", "purchased", "delivered", "sum(open) OVER (ORDER BY day) AS under_way",
        "sum(late) OVER (ORDER BY day) AS overdue",
        "coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day) AS until")
    return filled.selectExpr("*", "explode(sequence(start, until)) AS day").selectExpr(
        "day", "IF(day = start, purchased, 0) AS purchased",
        "IF(day = start, delivered, 0) AS delivered", "under_way", "overdue")


def seller_rating_at_purchase_from(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, the reviews the seller had when the order was placed, and their mean.

    Orders and reviews of a seller are counted in time order within each day, and earlier days are
    added from their totals.  So a seller with a large part of all orders is spread over many tasks.
    """
    placed = orders.selectExpr("order_id", f"{instant_sql('order_purchase_timestamp')} AS at",
                               "CAST(NULL AS INT) AS score").distinct()
    answered = reviews.where("review_score IS NOT NULL").selectExpr(
        "order_id", f"{instant_sql('review_answer_timestamp')} AS at", "review_score AS score")
    sellers = items.groupBy("order_id").agg(F.collect_set("seller_id").alias("sellers"))
    events = (placed.unionByName(answered).where("at IS NOT NULL").join(sellers, "order_id")
              .selectExpr("order_id", "explode(sellers) AS seller_id", "at", "to_date(at) AS day", "score"))
    # A seller has one row per calendar day here.
    before = "OVER (PARTITION BY seller_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    earlier = events.groupBy("seller_id", "day").agg(
        F.count("score").alias("n"), F.sum("score").alias("total")).selectExpr(
        "seller_id", "day", f"coalesce(sum(n) {before}, 0) AS earlier_reviews",
        f"coalesce(sum(total) {before}, 0) AS earlier_total")
    # An order sorts before the reviews of its own second.
    so_far = "OVER (PARTITION BY seller_id, day ORDER BY at, score NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    counted = events.selectExpr("*", f"count(score) {so_far} AS reviews",
                                f"coalesce(sum(score) {so_far}, 0) AS total")
    return (counted.where("score IS NULL").join(earlier, ["seller_id", "day"])
            .selectExpr("order_id", "seller_id", "at AS purchase_timestamp",
                        "earlier_reviews + reviews AS reviews_before",
                        "try_divide(CAST(earlier_total + total AS DOUBLE), earlier_reviews + reviews)"
                        " AS rating_before"))


def delivery_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders under way and past their promised date on each day."""
    return delivery_backlog_by_day_from(RawTables(spark, raw_dir).orders)


def seller_rating_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers' review counts and mean scores as buyers saw them when ordering."""
    raw = RawTables(spark, raw_dir)
    return seller_rating_at_purchase_from(raw.orders, raw.items, raw.reviews)


# Reference SQL (DuckDB) over the raw tables.

DELIVERY_BACKLOG_BY_DAY_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, CAST({instant('order_purchase_timestamp')} AS DATE) AS bought,
         CAST({instant('order_delivered_customer_date')} AS DATE) AS arrived,
         CAST({instant('order_estimated_delivery_date')} AS DATE) AS promised
  FROM shop_orders WHERE order_status = 'delivered'),
k AS (SELECT * FROM o WHERE bought IS NOT NULL AND arrived IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(least(bought, arrived)), max(greatest(bought, arrived)),
                                         INTERVAL 1 DAY)) AS DATE) AS day FROM k)
SELECT day, count(*) FILTER (WHERE bought = day) AS purchased,
       count(*) FILTER (WHERE arrived = day) AS delivered,
       count(*) FILTER (WHERE bought <= day AND arrived > day) AS under_way,
       count(*) FILTER (WHERE bought <= day AND arrived > day AND promised < day) AS overdue
FROM d LEFT JOIN k ON day BETWEEN least(bought, arrived) AND greatest(bought, arrived)
GROUP BY day"""

SELLER_RATING_AT_PURCHASE_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
o AS (SELECT DISTINCT order_id, seller_id, {instant('order_purchase_timestamp')} AS purchase_timestamp
      FROM shop_orders JOIN s USING (order_id)),
r AS (SELECT seller_id, review_score, {instant('review_answer_timestamp')} AS answered
      FROM order_reviews JOIN s USING (order_id) WHERE review_score IS NOT NULL)
SELECT order_id, o.seller_id, purchase_timestamp, count(review_score) AS reviews_before,
       avg(review_score) AS rating_before
FROM o LEFT JOIN r ON r.seller_id = o.seller_id AND answered < purchase_timestamp
WHERE purchase_timestamp IS NOT NULL GROUP BY ALL"""
