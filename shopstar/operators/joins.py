"""Joins with keys that hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of a task's fair share of rows is spread.
HOT_SHARE = 0.5
#: Copies of a hot key's row per task that its rows would fill.
COPIES_PER_TASK = 32


def join_spreading_hot_keys(rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str],
                            how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table on ``key``, with the rows of hot keys dealt to all tasks.

    Rows per key are counted first, from the key column alone.  Rows of a hot key are split by a hash
    of ``spread_by``, columns that tell them apart, and its lookup row is copied for each part.
    Only hot keys are collected: two for each shuffle partition at most.  Where ``rows`` come from
    joins, ``counted`` can name the table that holds their keys, so that counting repeats no join.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows if counted is None else counted
    counts = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = {row[key]: max(2, round(COPIES_PER_TASK * tasks * row["n"] / total))
           for row in counts.where(F.col("n") > HOT_SHARE * total / tasks).collect()}
    if not hot:
        return rows.join(lookup, key, how)
    parts = F.coalesce(F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])[F.col(key)], F.lit(1))
    return (rows.withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts).cast("int"))
                .join(lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))), [key, "_part"], how)
                .drop("_part"))
