"""The warehouse as DataFrames, and the star view every report reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.joins import join_spreading_hot_keys
from shopstar.operators.storage import read_stored, table_path
from shopstar.plans.fact import key_lookup_loss
from shopstar.plans.load import load_warehouse
from shopstar.schemas import RAW_TABLE_NAMES
from shopstar.session import checkpoint_root
from shopstar.sources.raw import RawTables, raw_path

STAR_COLUMNS = [
    "order_item_key", "order_id", "order_item_id", "order_status", "payment_type",
    "payment_installments", "price", "freight_value", "total_revenue", "payment_value",
    "review_score", "delivery_days", "delivery_delay_days", "is_late", "purchase_timestamp",
    "delivered_timestamp", "customer_id", "customer_city", "customer_state", "product_id",
    "product_category", "product_weight_g", "product_volume_cm3", "seller_id", "seller_city",
    "seller_state", "purchase_date", "purchase_year", "purchase_month", "month_name",
    "purchase_quarter", "purchase_weekday", "is_weekend"]


@dataclass
class Warehouse:
    """The tables of a stored warehouse.  ``master`` and ``star`` are there after a load."""

    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    fact_orders: DataFrame
    master: DataFrame | None = None
    star: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        return cls(*[read_stored(spark, warehouse_dir, t) for t in
                     ("dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_orders",
                      "master", "star")])


def raw_version(spark: SparkSession, raw_dir: str) -> str:
    """A checksum of the raw files' paths, sizes and times."""
    paths = [raw_path(raw_dir, name) for name in RAW_TABLE_NAMES.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    count, checksum = files.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}-{int(checksum or 0) % (1 << 64):016x}"


def warehouse_folder(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the warehouse of a raw folder, loaded when its files are new or have changed.

    It lies in the shared scratch folder under the version of the raw files.  Reports read
    only the columns they use from it.  A load that was stopped leaves no entry and is redone.
    """
    root = f"{checkpoint_root(spark)}/shopstar-warehouse-{raw_version(spark, raw_dir)}"
    if read_stored(spark, root, "complete") is None:
        folder = f"{root}/{uuid.uuid4().hex}"
        load_warehouse(spark, RawTables(spark, raw_dir), folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(
            table_path(root, "complete"))
    return read_stored(spark, root, "complete").agg(F.min("folder")).first()[0]


def warehouse_for(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The stored warehouse of a raw folder (see :func:`warehouse_folder`)."""
    return Warehouse.load(spark, warehouse_folder(spark, raw_dir))


def calendar_columns(dim_date: DataFrame) -> DataFrame:
    """The calendar's part of the star view, with ``date_key``."""
    return dim_date.select(
        "date_key", F.col("full_date").alias("purchase_date"), F.col("year").alias("purchase_year"),
        F.col("month").alias("purchase_month"), "month_name",
        F.col("quarter").alias("purchase_quarter"),
        F.col("weekday_name").alias("purchase_weekday"), "is_weekend")


def star_schema(wh: Warehouse) -> DataFrame:
    """Fact joined to its four dimensions on surrogate keys: one row per fact row.

    The calendar is broadcast (bounded by its date range); the other dimensions grow with
    the data and are joined by the planner's choice, which AQE revises at run time.
    """
    # Customers are the largest dimension: they are joined before others widen the rows.
    joined = (wh.fact_orders
              .join(wh.dim_customers.select("customer_key", "customer_id", "customer_city",
                                            "customer_state"), "customer_key")
              .join(wh.dim_products.select("product_key", "product_id", "product_category",
                                           "product_weight_g", "product_volume_cm3"),
                    "product_key")
              .join(F.broadcast(calendar_columns(wh.dim_date)), "date_key"))
    # One seller may hold a large part of all items.
    sellers = wh.dim_sellers.select("seller_key", "seller_id", "seller_city", "seller_state")
    return join_spreading_hot_keys(joined, sellers, "seller_key", ["order_item_key"],
                                   counted=wh.fact_orders).select(*STAR_COLUMNS)


def star_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 33-column star view of the warehouse built from ``raw_dir``."""
    return warehouse_for(spark, raw_dir).star


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact table of the warehouse built from ``raw_dir``."""
    return warehouse_for(spark, raw_dir).fact_orders


def key_lookup_loss_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of the master table remaining after each surrogate-key lookup."""
    wh = warehouse_for(spark, raw_dir)
    return key_lookup_loss(wh.master, wh.dim_customers, wh.dim_products, wh.dim_sellers,
                           wh.dim_date)
