"""Orders as JSON documents, for a search index or an order page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import scratch_folder
from shopstar.sources.raw import RawTables


def order_documents_from(orders: DataFrame, **parts: DataFrame) -> DataFrame:
    """One row per order, with a list of structs for each of ``parts``, such as its items.

    A list is sorted by the first column after ``order_id`` and empty where an order has no rows.
    Re-sent copies appear once.  Everything is grouped and joined on the order, so each table is
    shuffled once.
    """
    found = orders.dropDuplicates(["order_id"])
    for name, rows in parts.items():
        fields = F.struct(*[c for c in rows.columns if c != "order_id"])
        found = found.join(rows.groupBy("order_id").agg(F.sort_array(F.collect_set(fields)).alias(name)),
                           "order_id", "left")
    return found.select(*orders.columns, *[F.coalesce(name, F.array()).alias(name) for name in parts])


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write one JSON document per line."""
    documents.write.json(folder)


def read_documents(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read documents back with the columns of ``like``; a broken line fails the job."""
    longest = str((1 << 31) - 1)
    return spark.read.schema(like.schema).options(mode="FAILFAST", maxStringLen=longest).json(folder)


def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every order with its items, payments and reviews, stored as JSON and read back."""
    raw = RawTables(spark, raw_dir)
    documents = order_documents_from(raw.orders, items=raw.items, payments=raw.payments, reviews=raw.reviews)
    folder = scratch_folder(spark, "order-documents")
    write_documents(documents, folder)
    return read_documents(spark, folder, documents)
