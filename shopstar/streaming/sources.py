"""Streaming readers for raw tables landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.schemas import RAW_SCHEMAS


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table as they land in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(writer) -> None:
    """Process everything that has landed, in as many micro-batches as the source allows,
    then stop.  The checkpoint keeps the position for the next run."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
