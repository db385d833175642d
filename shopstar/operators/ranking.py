"""Positions and running sums over a global order, without a single-partition window.

A plain ``Window.orderBy`` with no partition sends every row to one task.  Here rows are cut
into ordered buckets, numbered inside each bucket in parallel, and shifted by the row count of
all earlier buckets.  The per-bucket totals have one row per bucket, so they are a bounded
broadcast however large the input grows.

Buckets are either

* a caller-supplied expression that preserves the order (for example the first characters of
  a text key), which is deterministic and needs no extra pass; or
* Spark's range partitioning of the sort key, whose sampled boundaries are frozen with a
  reliable ``checkpoint`` so both uses of the bucketed rows agree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import checkpoint_root


def prefix_bucket(col: str, length: int = 3) -> str:
    """Order-preserving bucket of a text key: its first ``length`` characters."""
    return f"substring(coalesce({col}, ''), 1, {length})"


def log_bucket(col: str, steps_per_doubling: int = 16) -> str:
    """Order-preserving bucket of a number on a signed log scale.

    ``sign(v) * floor(log2(1 + |v|) * steps)`` never decreases as ``v`` grows, and any double
    falls in one of about 2 * 1024 * steps buckets, so per-bucket totals stay bounded.
    """
    v = f"CAST({col} AS DOUBLE)"
    return f"CAST(signum({v}) * floor(log2(abs({v}) + 1) * {steps_per_doubling}) AS BIGINT)"


def number_rows(df: DataFrame, order: Sequence[str], *, position: str = "position",
                partition_by: Sequence[str] = (), running: Mapping[str, str] | None = None,
                bucket: str | None = None, ranges: int | None = None,
                few_groups: bool = False) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (SQL sort terms) and optional running sums.

    ``order`` must be a total order (end with a unique key) for the result to be
    repeatable.  With ``partition_by`` (columns that must not be NULL) positions and running
    sums restart in every group.  ``running`` maps an output name to a numeric SQL
    expression whose sum over this and all earlier rows is added.  ``bucket`` (SQL) must be
    monotone in ``partition_by`` + ``order``; when omitted the rows are range partitioned
    into ``ranges`` buckets (default: the shuffle partition count).  ``few_groups`` promises that
    ``partition_by`` has few values, such as states: each group's start is then broadcast, and no
    row is shuffled on them.
    """
    spark = df.sparkSession
    running = dict(running or {})
    columns = df.columns
    sort_sql = ", ".join([f"`{c}`" for c in partition_by] + list(order))
    extra = [f"{expr} AS `_v_{name}`" for name, expr in running.items()]
    base = df.selectExpr("*", *extra) if extra else df
    if bucket is None:
        checkpoint_root(spark)
        count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
        sort_cols = [F.expr(t) for t in ([f"`{c}`" for c in partition_by] + list(order))]
        # The id holds the partition in its high bits and the row's place in it in the low 33.
        staged = (base.repartitionByRange(count, *sort_cols).sortWithinPartitions(*sort_cols)
                      .withColumn("_id", F.monotonically_increasing_id())
                      .selectExpr("*", "shiftright(_id, 33) AS _bucket",
                                  f"(_id & {(1 << 33) - 1}) + 1 AS _local")
                      .drop("_id").checkpoint(eager=True))
    else:
        staged = base.selectExpr("*", f"{bucket} AS _bucket")

    window = f"PARTITION BY _bucket ORDER BY {sort_sql}"
    place = [] if bucket is None else [f"row_number() OVER ({window}) AS _local"]
    local = staged.selectExpr(
        "*", *place,
        *[f"sum(`_v_{n}`) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
          f" AS `_c_{n}`" for n in running])
    # Per-bucket totals: a partial aggregation, combined map-side; one row per bucket.
    totals = staged.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in running])
    earlier = "OVER (ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = totals.selectExpr(
        "_bucket", f"coalesce(sum(_n) {earlier}, 0) AS _off",
        *[f"coalesce(sum(`_t_{n}`) {earlier}, 0) AS `_o_{n}`" for n in running])

    out = local.join(F.broadcast(offsets), "_bucket").selectExpr(
        *[f"`{c}`" for c in columns], f"CAST(_off + _local AS BIGINT) AS `{position}`",
        *[f"`_o_{n}` + `_c_{n}` AS `{n}`" for n in running],
        *[f"`_v_{n}`" for n in running])
    if partition_by:
        starts = out.groupBy(*partition_by).agg(
            F.min(position).alias("_start"),
            *[F.expr(f"min_by(`{n}` - `_v_{n}`, `{position}`)").alias(f"_b_{n}")
              for n in running])
        out = out.join(F.broadcast(starts) if few_groups else starts, list(partition_by)).selectExpr(
            *[f"`{c}`" for c in columns], *[f"`_v_{n}`" for n in running],
            f"`{position}` - _start + 1 AS `{position}`",
            *[f"`{n}` - `_b_{n}` AS `{n}`" for n in running])
    return out.select(*columns, position, *running)


def quantile_bucket_sql(position: str, total: str, buckets: int = 5) -> str:
    """Bucket 1..k of position r among n: max(1, ceil(k(r-1)/(n-1))), 1 when n is 1.

    This is how value-quantile binning labels ranked data: the first rank is bucket 1,
    the last is bucket k, and the rest fall in proportion.
    """
    r, n = f"CAST({position} AS BIGINT)", f"CAST({total} AS BIGINT)"
    ceil_div = f"(({buckets} * ({r} - 1) + {n} - 2) div greatest({n} - 1, 1))"
    return f"CAST(CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, {ceil_div}) END AS INT)"


def ntile_bucket_sql(position: str, total: str, buckets: int = 4) -> str:
    """SQL ``NTILE(k)`` from a position r among n: the first n mod k tiles take one extra row."""
    r, n = f"CAST({position} AS BIGINT)", f"CAST({total} AS BIGINT)"
    q, m = f"({n} div {buckets})", f"({n} % {buckets})"
    big = f"({m} * ({q} + 1))"
    return (f"CAST(CASE WHEN {r} <= {big} THEN ({r} - 1) div ({q} + 1) + 1 "
            f"ELSE {m} + ({r} - 1 - {big}) div greatest({q}, 1) + 1 END AS INT)")
