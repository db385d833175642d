"""The item-level master table of delivered order items, the base of the fact table.

Orders are joined to their customers, items, products and sellers, and enriched with the
category translation, each order's latest review and each order's largest payment.  Then:
timestamps are parsed, delivery measures derived, only delivered orders kept, gaps filled
(medians over the delivered rows before dedup), types fixed, and repeated items removed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstar.functions import elapsed_days_sql, instant_sql, packed_id, unpacked_id, unpacked_id_sql
from shopstar.operators import asc_nulls_last, exact_medians
from shopstar.plans.cleaning import largest_payment_per_order, latest_review_per_order
from shopstar.session import scratch_folder
from shopstar.sources.raw import RawTables

MONEY = "decimal(18,2)"

#: Columns of the master table, in order.
MASTER_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "product_id", "seller_id", "seller_city", "seller_state",
    "product_category", "order_status", "purchase_timestamp", "delivered_timestamp",
    "estimated_timestamp", "price", "freight_value", "payment_type", "payment_installments",
    "payment_value", "review_score", "delivery_days", "delivery_delay_days", "is_late",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_volume_cm3", "purchase_year", "purchase_month", "purchase_quarter",
    "purchase_weekday", "purchase_date"]

#: Ids that are packed while rows are joined.
IDS = ["order_id", "customer_id", "product_id", "seller_id"]

#: Measures filled with their median over the delivered rows before dedup.
MEDIAN_FILLED = ["delivery_days", "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm", "product_volume_cm3"]

#: Columns whose NULLs are filled, and reported as such.
FILLED = ["review_score", "delivery_delay_days", "payment_type", "product_category",
          *MEDIAN_FILLED]


@dataclass
class MasterBuild:
    """The master table plus the run's cleaning report (available after an action)."""

    table: DataFrame
    medians: dict[str, float | None]
    filter_counts: Observation = field(default_factory=Observation)
    null_counts: Observation = field(default_factory=Observation)
    output_counts: Observation = field(default_factory=Observation)

    def report(self) -> dict[str, int]:
        """Rows before/after the delivered filter, NULLs filled per column, dedup losses."""
        counts = dict(self.filter_counts.get)
        counts.update({f"filled_{k}": v for k, v in self.null_counts.get.items()})
        counts["rows_after_dedup"] = self.output_counts.get["rows"]
        counts["removed_by_dedup"] = counts["rows_after_filter"] - counts["rows_after_dedup"]
        return counts


def _packed(df: DataFrame) -> DataFrame:
    return df.withColumns({c: packed_id(c) for c in IDS if c in df.columns})


def joined_orders(raw: RawTables, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Orders with customers, items, products and sellers (inner) and the translation,
    latest review and largest payment (left), timestamps parsed and measures derived.

    The columns ``IDS`` are packed.  ``lookups`` are tables with one row per ``customer_id``,
    ``product_id`` or ``order_id``, which is their name here; their other columns are added (left).
    """
    lookups = {on: _packed(table) for on, table in (lookups or {}).items()}

    def looked_up(df: DataFrame, on: str) -> DataFrame:
        return df.join(lookups[on], on, "left") if on in lookups else df

    orders = _packed(raw.orders).selectExpr(
        "order_id", "customer_id", "order_status",
        f"{instant_sql('order_purchase_timestamp')} AS purchase_timestamp",
        f"{instant_sql('order_delivered_customer_date')} AS delivered_timestamp",
        f"{instant_sql('order_estimated_delivery_date')} AS estimated_timestamp")
    customers = looked_up(_packed(raw.customers.select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix")), "customer_id")
    items = raw.items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                             "freight_value")
    products = looked_up(_packed(raw.products.select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm")), "product_id")
    sellers = raw.sellers.select("seller_id", "seller_city", "seller_state")
    # A lookup: a pair listed twice must not double the items it translates.
    translation = raw.categories.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    # Reviews that tie up to their id have the same score, so the id isn't needed here.
    reviews = latest_review_per_order(_packed(raw.reviews).withColumn(
        "review_id", F.lit(None).cast("string"))).select("order_id", "review_score")
    payments = largest_payment_per_order(_packed(raw.payments)).select(
        "order_id", "payment_type", "payment_installments", "payment_value")

    # Whatever does not join on order_id is joined while rows are narrow.  The last joins then
    # leave all rows of an order together, which the removal of repeated items needs too.
    sold = (_packed(items.join(sellers, "seller_id")).join(products, "product_id")
                 .join(translation, "product_category_name", "left"))
    joined = looked_up(sold.join(orders.join(customers, "customer_id"), "order_id")
                           .join(reviews, "order_id", "left")
                           .join(payments, "order_id", "left"), "order_id")
    delay = elapsed_days_sql("delivered_timestamp", "estimated_timestamp")
    return joined.selectExpr(
        "*",
        f"CAST({elapsed_days_sql('delivered_timestamp', 'purchase_timestamp')} AS DOUBLE)"
        " AS delivery_days",
        f"CAST({delay} AS DOUBLE) AS delivery_delay_days",
        f"CASE WHEN {delay} >= 1 THEN 1 ELSE 0 END AS is_late",
        "year(purchase_timestamp) AS purchase_year",
        "month(purchase_timestamp) AS purchase_month",
        "quarter(purchase_timestamp) AS purchase_quarter",
        "date_format(purchase_timestamp, 'EEEE') AS purchase_weekday",
        "to_date(purchase_timestamp) AS purchase_date",
        "product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3")


def build_master(raw: RawTables, delivered_status: str = "delivered",
                 lookups: dict[str, DataFrame] | None = None) -> MasterBuild:
    """Build the master table; see the module docstring for the steps.

    The columns of ``lookups`` (see :func:`joined_orders`) follow those of the master table.
    """
    filter_counts, null_counts, output_counts = Observation(), Observation(), Observation()
    is_delivered = F.col("order_status") == delivered_status
    joined = joined_orders(raw, lookups).observe(
        filter_counts, F.count(F.lit(1)).alias("rows_before_filter"),
        F.count_if(is_delivered).alias("rows_after_filter"))
    # The delivered rows feed both the medians and the master: joined once and stored, so
    # that each reads only the columns it needs.  Repeated items count for the medians, so they
    # are marked here, where an order's rows are together, and left out of the master.
    order = [*asc_nulls_last(unpacked_id_sql("product_id")), *asc_nulls_last(unpacked_id_sql("seller_id")),
             *asc_nulls_last(f"CAST(price AS {MONEY})"), *asc_nulls_last("customer_zip_code_prefix"),
             *asc_nulls_last("customer_city"), *asc_nulls_last("customer_state")]
    first = f"row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY {', '.join(order)}) = 1 AS _first"
    staged = scratch_folder(raw.spark, "delivered")
    (joined.where(is_delivered).selectExpr("*", first).withColumns({c: unpacked_id(c) for c in IDS})
           .write.option("compression", "zstd").parquet(staged))
    delivered = raw.spark.read.parquet(staged)
    medians = exact_medians(delivered, MEDIAN_FILLED)

    missing = {c: c for c in FILLED}
    missing["product_category"] = "product_category_name_english"
    delivered = delivered.observe(
        null_counts, *[F.expr(f"count_if({expr} IS NULL)").alias(c) for c, expr in missing.items()])
    delivered = delivered.where("_first")

    def median_fill(c: str) -> str:
        value = medians[c]
        fill = "CAST(NULL AS DOUBLE)" if value is None else repr(float(value))
        return f"coalesce(CAST({c} AS DOUBLE), {fill}) AS {c}"

    filled = delivered.selectExpr(
        "order_id", "order_item_id", "customer_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "product_id", "seller_id", "seller_city", "seller_state",
        "coalesce(product_category_name_english, product_category_name, 'unknown')"
        " AS product_category",
        "order_status", "purchase_timestamp", "delivered_timestamp", "estimated_timestamp",
        f"CAST(price AS {MONEY}) AS price", f"CAST(freight_value AS {MONEY}) AS freight_value",
        "coalesce(payment_type, 'unknown') AS payment_type",
        "CAST(payment_installments AS INT) AS payment_installments",
        f"CAST(payment_value AS {MONEY}) AS payment_value",
        "coalesce(CAST(review_score AS DOUBLE), 0.0) AS review_score",
        median_fill("delivery_days"),
        "coalesce(delivery_delay_days, 0.0) AS delivery_delay_days",
        "is_late",
        *[median_fill(c) for c in MEDIAN_FILLED[1:]],
        "purchase_year", "purchase_month", "purchase_quarter", "purchase_weekday",
        "purchase_date", *[c for on, table in (lookups or {}).items() for c in table.columns if c != on])
    master = filled.observe(output_counts, F.count(F.lit(1)).alias("rows"))
    return MasterBuild(master, medians, filter_counts, null_counts, output_counts)


def master_orders(spark, raw_dir: str) -> DataFrame:
    """The master table of delivered order items built from the raw tables in ``raw_dir``."""
    from shopstar.plans.star import warehouse_for

    return warehouse_for(spark, raw_dir).master.select(*MASTER_COLUMNS)


__all__ = ["MASTER_COLUMNS", "MasterBuild", "build_master", "joined_orders", "master_orders"]
