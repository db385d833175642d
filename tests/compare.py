"""Compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(values):
    return sorted([tuple(_norm(v) for v in row) for row in values], key=_key)


def assert_same_rows(spark_df, duck_rel, tol: float = 1e-9, columns: list[str] | None = None):
    """Spark DataFrame and DuckDB relation hold the same rows (order ignored)."""
    columns = columns or spark_df.columns
    ref_cols = list(duck_rel.columns)
    assert list(spark_df.columns) == ref_cols, (spark_df.columns, ref_cols)
    got = rows_of([tuple(r[c] for c in columns) for r in spark_df.collect()])
    want = rows_of(duck_rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
