"""Insert-only loads of the dimensions and the fact into a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import packed_id, unpacked_id
from shopstar.operators.storage import (absent_rows, insert_if_absent, overwrite_table, read_stored, table_path,
                                        write_counted)
from shopstar.plans import dimensions as dims
from shopstar.plans.fact import (FACT_COLUMNS, IS_STORED, dimension_lookups, fact_rows, resolve_keys,
                                 rows_after_lookups)
from shopstar.plans.master import build_master
from shopstar.session import scratch_folder
from shopstar.sources.raw import RawTables

#: Per entity dimension: its rows, natural id, surrogate key and columns.
ENTITY_DIMENSIONS = {
    "dim_customers": (dims.customer_rows, "customer_id", "customer_key", dims.DIM_CUSTOMER_COLUMNS),
    "dim_products": (dims.product_rows, "product_id", "product_key", dims.DIM_PRODUCT_COLUMNS),
    "dim_sellers": (dims.seller_rows, "seller_id", "seller_key", dims.DIM_SELLER_COLUMNS),
}

#: Stages of the fact's key lookups, in order.
LOOKUP_STAGES = ["master", "customer", "product", "seller", "date"]


def load_dimension(spark: SparkSession, raw: RawTables, warehouse_dir: str, table: str) -> int:
    """Append the entities whose id is not stored yet; returns how many."""
    rows, natural_id, key, columns = ENTITY_DIMENSIONS[table]
    return insert_if_absent(spark, rows(raw), warehouse_dir, table, [natural_id], key_column=key,
                            key_order=[natural_id], columns=columns)


def load_dimensions(spark: SparkSession, raw: RawTables, warehouse_dir: str,
                    calendar: tuple[dt.date, dt.date] = dims.CALENDAR) -> dict[str, int]:
    """Insert-only load of the four dimensions; returns rows inserted per table."""
    inserted = {"dim_date": insert_if_absent(spark, dims.date_dimension(spark, *calendar),
                                             warehouse_dir, "dim_date", ["date_key"])}
    for table in ENTITY_DIMENSIONS:
        inserted[table] = load_dimension(spark, raw, warehouse_dir, table)
    return inserted


def load_fact(spark: SparkSession, raw: RawTables, warehouse_dir: str) -> int:
    """Insert-only load of the fact: master rows resolved against the stored dimensions.

    The master table is rewritten as ``master``, with its cleaning report in ``audit_master``
    (rows around the delivered filter, NULLs filled per column, rows removed by dedup).
    ``audit_key_lookups`` holds the rows left after each key lookup.  New rows go to the star
    view too, while their customers, products and sellers are at hand.
    """
    from shopstar.plans.star import STAR_COLUMNS, calendar_columns

    customers, products, sellers, dates, facts = [
        read_stored(spark, warehouse_dir, t)
        for t in ("dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_orders")]
    built = build_master(raw, lookups=dimension_lookups(customers, products, facts))
    overwrite_table(built.table, warehouse_dir, "master")
    overwrite_table(spark.createDataFrame(
        [(k, int(v)) for k, v in built.report().items()], "measure string, value bigint"),
        warehouse_dir, "audit_master")

    master = read_stored(spark, warehouse_dir, "master")
    resolved = resolve_keys(master, sellers, dates)
    remaining = rows_after_lookups(resolved)
    # Ids that don't take part in the order of the keys are packed while rows are sorted.
    ids = ["customer_id", "product_id", "seller_id"]
    fresh = absent_rows(spark, fact_rows(resolved).withColumns({c: packed_id(c) for c in ids}),
                        warehouse_dir, "fact_orders", ["order_id", "order_item_id"], key_column="order_item_key",
                        key_order=["order_id", "order_item_id"], known=None if facts is None else IS_STORED)
    inserted = write_counted(fresh.select(*FACT_COLUMNS), table_path(warehouse_dir, "fact_orders"), "append")
    if inserted or read_stored(spark, warehouse_dir, "star") is None:
        star = fresh.withColumns({c: unpacked_id(c) for c in ids}).join(
            F.broadcast(calendar_columns(dates)), "date_key")
        write_counted(star.select(*STAR_COLUMNS), table_path(warehouse_dir, "star"), "append")
    overwrite_table(spark.createDataFrame(
        [(s, i, r, (remaining[i - 1] - r) if i else 0)
         for i, (s, r) in enumerate(zip(LOOKUP_STAGES, remaining))],
        "stage string, stage_order int, rows_remaining bigint, rows_lost bigint"),
        warehouse_dir, "audit_key_lookups")
    return inserted


def load_warehouse(spark: SparkSession, raw: RawTables, warehouse_dir: str,
                   calendar: tuple[dt.date, dt.date] = dims.CALENDAR) -> dict[str, int]:
    """Load dimensions and fact, and store the star view once for all reports.

    Returns rows inserted per table, which ``audit_inserted`` keeps too.
    """
    inserted = load_dimensions(spark, raw, warehouse_dir, calendar)
    if read_stored(spark, warehouse_dir, "fact_orders") is not None:
        # An earlier load may have stopped between the fact and the star view.
        extend_star(spark, warehouse_dir)
    inserted["fact_orders"] = load_fact(spark, raw, warehouse_dir)
    _report_inserted(spark, inserted, warehouse_dir)
    return inserted


def extend_star(spark: SparkSession, warehouse_dir: str) -> int:
    """Join the fact rows that the stored star view lacks and append them; returns how many.

    Keys of later fact rows are larger and stored rows never change, so the largest key in the
    star view tells where to go on, also after a stop between the two writes.
    """
    from shopstar.plans.star import Warehouse, star_schema

    warehouse = Warehouse.load(spark, warehouse_dir)
    if warehouse.star is not None:
        last = warehouse.star.agg(F.max("order_item_key")).first()[0] or 0
        warehouse.fact_orders = warehouse.fact_orders.where(F.col("order_item_key") > last)
        if warehouse.fact_orders.isEmpty():
            return 0
    return write_counted(star_schema(warehouse), table_path(warehouse_dir, "star"), "append")


def _report_inserted(spark: SparkSession, inserted: dict[str, int], warehouse_dir: str) -> None:
    overwrite_table(spark.createDataFrame(list(inserted.items()), "table_name string, inserted bigint"),
                    warehouse_dir, "audit_inserted")


def _new_dimension(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    folder = scratch_folder(spark, "dimension")
    inserted = load_dimension(spark, RawTables(spark, raw_dir), folder, table)
    _report_inserted(spark, {table: inserted}, folder)
    return read_stored(spark, folder, table)


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension, loaded from the raw customers."""
    return _new_dimension(spark, raw_dir, "dim_customers")


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product dimension, loaded from the raw products and category names."""
    return _new_dimension(spark, raw_dir, "dim_products")


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seller dimension, loaded from the raw sellers."""
    return _new_dimension(spark, raw_dir, "dim_sellers")
