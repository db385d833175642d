"""Row-level cleaning jobs on the raw tables: parsing, dedup and per-order picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstar.functions import elapsed_days_sql, epoch_seconds_sql, instant_sql
from shopstar.operators import asc_nulls_last, desc_nulls_last, keep_first
from shopstar.schemas import ORDER_TIMESTAMP_COLUMNS


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """One row per order with its five timestamp texts parsed; bad text becomes NULL.

    Re-sent copies of an order are identical, so they collapse to one row.  The row stays
    even when the purchase time does not parse.
    """
    parsed = orders.selectExpr("order_id", "customer_id", "order_status",
                               *[f"{instant_sql(c)} AS {c}" for c in ORDER_TIMESTAMP_COLUMNS])
    return parsed.dropDuplicates()


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Each reviewed order's latest review: latest creation date, then higher score, then
    smaller review id; an unparseable date ranks last."""
    parsed = reviews.selectExpr("order_id", "review_id", "review_score",
                                f"{instant_sql('review_creation_date')} AS review_creation_date")
    order = [*desc_nulls_last(epoch_seconds_sql("review_creation_date")),
             *desc_nulls_last("review_score"), *asc_nulls_last("review_id")]
    return keep_first(parsed, ["order_id"], order)


def largest_payment_per_order(payments: DataFrame) -> DataFrame:
    """Each order's largest payment; ties go to the smaller type text, then fewer
    instalments, then the smaller sequence number."""
    cols = payments.select("order_id", "payment_sequential", "payment_type",
                           "payment_installments", "payment_value")
    order = [*desc_nulls_last("payment_value"), *asc_nulls_last("payment_type"),
             *asc_nulls_last("payment_installments"), *asc_nulls_last("payment_sequential")]
    return keep_first(cols, ["order_id"], order)


def dedup_order_items(items: DataFrame, removed: Observation | None = None) -> DataFrame:
    """One row per (order_id, order_item_id): the first by product, seller, then price
    (NULL price last).  ``removed`` receives ``input_rows``; compare with the output count."""
    if removed is not None:
        items = items.observe(removed, F.count(F.lit(1)).alias("input_rows"))
    order = [*asc_nulls_last("product_id"), *asc_nulls_last("seller_id"),
             *asc_nulls_last("price"), *asc_nulls_last("freight_value"),
             *asc_nulls_last("shipping_limit_date")]
    return keep_first(items, ["order_id", "order_item_id"], order)


def order_delivery_times(orders: DataFrame, delivered_status: str = "delivered") -> DataFrame:
    """Per delivered order: whole days to delivery, days against the estimate, late flag.

    Days are floored (6 hours early is -1, 18 hours late is 0); a delay needs a full day to
    count as late, and a missing delivery date is never late.  No filling happens here.
    """
    parsed = parse_order_timestamps(orders.where(F.col("order_status") == delivered_status))
    delay = elapsed_days_sql("order_delivered_customer_date", "order_estimated_delivery_date")
    return parsed.selectExpr(
        "order_id",
        f"{elapsed_days_sql('order_delivered_customer_date', 'order_purchase_timestamp')}"
        " AS delivery_days",
        f"{delay} AS delivery_delay_days",
        f"coalesce({delay} >= 1, false) AS is_late")
