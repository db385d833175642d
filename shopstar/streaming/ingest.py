"""Restartable streaming ingest of raw orders, order items and reviews.

Orders and items are de-duplicated on their keys with Spark's streaming state (the state
holds one entry per key seen) and appended to Parquet tables through the file sink, whose
commit log makes each micro-batch land exactly once.  The review table is kept current with
a merge-on-read log: each micro-batch's new best review per order is written under its batch
number, and readers keep the newest entry per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import epoch_seconds_sql, instant_sql
from shopstar.operators import keep_first
from shopstar.schemas import ORDER_TIMESTAMP_COLUMNS
from shopstar.streaming.sources import read_landing, run_available


def parsed_orders(stream: DataFrame) -> DataFrame:
    return stream.selectExpr("order_id", "customer_id", "order_status",
                             *[f"{instant_sql(c)} AS {c}" for c in ORDER_TIMESTAMP_COLUMNS])


def ingest_orders(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  files_per_batch: int | None = None) -> None:
    """Append newly arrived orders, parsed, to ``table_dir``; an order id is written once."""
    orders = parsed_orders(read_landing(spark, landing_dir, "shop_orders", files_per_batch))
    writer = (orders.dropDuplicates(["order_id"]).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    run_available(writer)


def ingest_order_items(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Append newly arrived order items to ``table_dir``; an (order, item number) pair is
    written once (repeated rows are exact copies, so the first arrival is kept)."""
    items = read_landing(spark, landing_dir, "order_lines", files_per_batch)
    writer = (items.dropDuplicates(["order_id", "order_item_id"]).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    run_available(writer)


#: Review ranking: later creation date, then higher score, then smaller review id.
REVIEW_ORDER = ("struct(created IS NULL, -created_s, review_score IS NULL, -review_score, "
                "review_id IS NULL, review_id)")


def upsert_latest_reviews(spark: SparkSession, landing_dir: str, log_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Keep each order's best review current as reviews arrive.

    A streaming aggregation holds each order's best review so far; every micro-batch emits
    the orders whose best changed, written to ``log_dir/batch=<n>`` (overwritten if the batch
    is replayed, so a restart never doubles a change).
    """
    reviews = read_landing(spark, landing_dir, "order_reviews", files_per_batch).selectExpr(
        "order_id", "review_id", "review_score",
        f"{instant_sql('review_creation_date')} AS created")
    reviews = reviews.selectExpr("*", f"{epoch_seconds_sql('created')} AS created_s")
    best = reviews.groupBy("order_id").agg(F.expr(
        f"min_by(struct(review_id, review_score, created), {REVIEW_ORDER})").alias("r"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.selectExpr("order_id", "r.review_id", "r.review_score",
                          "r.created AS review_creation_date")
              .write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}"))

    run_available(best.writeStream.outputMode("update").foreachBatch(write_changes)
                  .option("checkpointLocation", checkpoint_dir))


def current_latest_reviews(spark: SparkSession, log_dir: str) -> DataFrame:
    """The review table: for each order, its entry from the newest batch of the log."""
    log = spark.read.parquet(log_dir)
    return keep_first(log, ["order_id"], ["-batch"]).select(
        "order_id", "review_id", "review_score", "review_creation_date")
