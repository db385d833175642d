"""Warehouse storage on plain Parquet folders: insert-only loads and full refreshes.

A warehouse is a folder holding one Parquet folder per table.  Insert-only tables gain rows
through ``left_anti`` joins against what is stored; gold tables are overwritten whole.  Row
counts of a write are taken during the write with ``observe``, so they cannot see the files
the write itself adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators.ranking import number_rows


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def read_stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """The stored table, or ``None`` when it has not been written yet."""
    try:
        return spark.read.parquet(table_path(warehouse, table))
    except AnalysisException:
        return None


def write_counted(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    observation = Observation()
    (df.observe(observation, F.count(F.lit(1)).alias("rows"))
       .write.mode(mode).option("compression", "zstd").parquet(path))
    return int(observation.get.get("rows", 0))


def overwrite_table(df: DataFrame, warehouse: str, table: str) -> int:
    """Replace a table's contents in full; returns the rows now stored."""
    return write_counted(df, table_path(warehouse, table), "overwrite")


def new_rows(candidates: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Candidate rows whose key is not stored yet.

    Stored keys are first cut down to those among the candidates.  A small batch is broadcast for
    that, so the stored table is read but not shuffled, however large it has grown.
    """
    if existing is None:
        return candidates
    known = existing.select(*keys).join(candidates.select(*keys), list(keys), "left_semi")
    return candidates.join(known, list(keys), "left_anti")


def with_surrogate_keys(rows: DataFrame, key_column: str, order: Sequence[str],
                        start_after: int = 0, bucket: str | None = None) -> DataFrame:
    """Number ``rows`` in ``order`` (SQL terms) from ``start_after + 1`` into ``key_column``."""
    numbered = number_rows(rows, order, position="_pos", bucket=bucket)
    return numbered.selectExpr(*[f"`{c}`" for c in rows.columns],
                               f"CAST({int(start_after)} + _pos AS BIGINT) AS `{key_column}`")


def absent_rows(spark: SparkSession, candidates: DataFrame, warehouse: str, table: str,
                keys: Sequence[str], key_column: str | None = None,
                key_order: Sequence[str] | None = None,
                key_bucket: str | None = None, known: str | None = None) -> DataFrame:
    """Rows whose ``keys`` are not stored yet, numbered as :func:`insert_if_absent` does it.

    ``known`` (SQL) is true for stored rows, where an earlier join has found them already.
    """
    existing = read_stored(spark, warehouse, table)
    fresh = candidates.where(f"NOT ({known})") if known else new_rows(candidates, existing, keys)
    if key_column:
        start = 0
        if existing is not None:
            # One scalar: the largest key stored so far.
            start = existing.agg(F.max(key_column)).first()[0] or 0
        fresh = with_surrogate_keys(fresh, key_column, key_order or [f"`{k}`" for k in keys],
                                    start_after=int(start), bucket=key_bucket)
    return fresh


def insert_if_absent(spark: SparkSession, candidates: DataFrame, warehouse: str, table: str,
                     keys: Sequence[str], key_column: str | None = None,
                     key_order: Sequence[str] | None = None,
                     key_bucket: str | None = None,
                     columns: Sequence[str] | None = None) -> int:
    """Append rows whose ``keys`` are not stored yet; never update a stored row.

    When ``key_column`` is given, new rows get surrogate keys continuing from the largest
    stored key, in ``key_order``, so stored keys never change.  Returns rows inserted.
    """
    fresh = absent_rows(spark, candidates, warehouse, table, keys, key_column, key_order, key_bucket)
    if columns:
        fresh = fresh.select(*columns)
    return write_counted(fresh, table_path(warehouse, table), "append")


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
