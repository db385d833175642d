"""The row-level cleaning jobs as standalone queries over a raw folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from shopstar.operators.storage import overwrite_table, read_stored
from shopstar.plans import cleaning
from shopstar.plans.warehouse_sql import days_between, instant
from shopstar.schemas import ORDER_TIMESTAMP_COLUMNS
from shopstar.session import scratch_folder
from shopstar.sources.raw import RawTables


def latest_review_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One review per order: the most recently created one."""
    return cleaning.latest_review_per_order(RawTables(spark, raw_dir).reviews)


def largest_payment_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One payment per order: the largest."""
    return cleaning.largest_payment_per_order(RawTables(spark, raw_dir).payments)


def parse_order_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with their five timestamp texts parsed."""
    return cleaning.parse_order_timestamps(RawTables(spark, raw_dir).orders)


def order_item_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order items with repeated (order, item number) pairs removed.

    The items are stored with a report, ``audit_item_dedup``, of rows read, kept and removed.
    """
    folder, read = scratch_folder(spark, "items"), Observation()
    kept = overwrite_table(cleaning.dedup_order_items(RawTables(spark, raw_dir).items, read),
                           folder, "order_items")
    total = int(read.get["input_rows"])
    overwrite_table(spark.createDataFrame([(total, kept, total - kept)],
                                          "rows_read bigint, rows_kept bigint, rows_removed bigint"),
                    folder, "audit_item_dedup")
    return read_stored(spark, folder, "order_items")


def order_delivery_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per delivered order: days to delivery, days against the estimate, late flag."""
    return cleaning.order_delivery_times(RawTables(spark, raw_dir).orders)


# Reference SQL (DuckDB) over the raw tables.

LATEST_REVIEW_PER_ORDER_SQL = f"""
SELECT order_id, review_id, review_score, created AS review_creation_date FROM (
  SELECT order_id, review_id, review_score, {instant('review_creation_date')} AS created,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY {instant('review_creation_date')} DESC NULLS LAST,
                                     review_score DESC NULLS LAST, review_id NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1"""

LARGEST_PAYMENT_PER_ORDER_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY payment_value DESC NULLS LAST, payment_type NULLS LAST,
                                        payment_installments NULLS LAST,
                                        payment_sequential NULLS LAST) AS rn
  FROM order_payments) WHERE rn = 1"""

PARSE_ORDER_TIMESTAMPS_SQL = ("SELECT DISTINCT order_id, customer_id, order_status, "
                              + ", ".join(f"{instant(c)} AS {c}" for c in ORDER_TIMESTAMP_COLUMNS)
                              + " FROM shop_orders")

ORDER_ITEM_DEDUP_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
                                   ORDER BY product_id NULLS LAST, seller_id NULLS LAST,
                                            price NULLS LAST, freight_value NULLS LAST,
                                            shipping_limit_date NULLS LAST) AS rn
      FROM order_lines) WHERE rn = 1"""

_DELIVERED = ("SELECT DISTINCT order_id, "
              + ", ".join(f"{instant(c)} AS {c}" for c in ORDER_TIMESTAMP_COLUMNS)
              + " FROM shop_orders WHERE order_status = 'delivered'")

ORDER_DELIVERY_TIMES_SQL = f"""
WITH d AS ({_DELIVERED})
SELECT order_id,
       {days_between('order_delivered_customer_date', 'order_purchase_timestamp')} AS delivery_days,
       {days_between('order_delivered_customer_date', 'order_estimated_delivery_date')}
         AS delivery_delay_days,
       coalesce({days_between('order_delivered_customer_date', 'order_estimated_delivery_date')} >= 1,
                false) AS is_late
FROM d"""
