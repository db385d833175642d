"""Ingest raw tables delivered as CSV exports and verify them against a reference copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators.storage import overwrite_table, table_path
from shopstar.schemas import RAW_SCHEMAS
from shopstar.sources.csv_io import read_csv_table


def mismatched_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows in one table and not the other, counting repeats (a distributed multiset diff)."""
    cols = left.columns
    return left.exceptAll(right.select(*cols)).count() + right.select(*cols).exceptAll(left).count()


def ingest_csv_exports(spark: SparkSession, folder: str, expected: dict[str, DataFrame],
                       target: str) -> DataFrame:
    """Read ``folder/<table>.csv`` for each expected table with its declared schema, store it
    as ``target/<table>`` and check that its rows equal the expected copy as a multiset.

    Returns table_name and row_count per table; raises if any table differs.
    """
    counts = []
    for table, reference in expected.items():
        rows = overwrite_table(read_csv_table(spark, f"{folder}/{table}.csv", RAW_SCHEMAS[table]), target, table)
        diff = mismatched_rows(spark.read.parquet(table_path(target, table)), reference)
        if diff:
            raise ValueError(f"{table}: {diff} rows differ after the CSV round trip")
        counts.append((table, rows))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
