"""Keep one row per key by an explicit total order.

The choice is made with ``min_by`` inside an aggregation rather than a ``row_number`` window:
the aggregate is combined map-side, so a key repeated millions of times (a hot group of
copies) is reduced in every partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(col: str) -> list[str]:
    """Sort terms (SQL) for ascending order with NULLs last."""
    return [f"({col}) IS NULL", col]


def desc_nulls_last(col: str) -> list[str]:
    """Sort terms (SQL) for descending order of a number with NULLs last."""
    return [f"({col}) IS NULL", f"-({col})"]


def quote(name: str) -> str:
    return f"`{name}`"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (SQL terms, left to right).

    ``order`` should make a total order within a key (end with a unique tie-breaker) so the
    kept row does not depend on input order; rows identical in every column are
    interchangeable.  Column order of ``df`` is kept.
    """
    keys = list(keys)
    columns = df.columns
    others = [c for c in columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    payload = ", ".join(quote(c) for c in others)
    kept = F.expr(f"min_by(struct({payload}), struct({', '.join(order)}))").alias("_kept")
    return df.groupBy(*keys).agg(kept).selectExpr(
        *[quote(c) if c in keys else f"_kept.{quote(c)} AS {quote(c)}" for c in columns])
