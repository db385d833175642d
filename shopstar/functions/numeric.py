"""Rounding and ratios with explicit, engine-independent semantics (Spark SQL text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_sql(x: str, places: int = 2) -> str:
    """Round a double to ``places`` with halves to even on the scaled value."""
    scale = float(10 ** places)
    return f"(rint(CAST({x} AS DOUBLE) * {scale}) / {scale})"


def round_half_even(x: str, places: int = 2) -> Column:
    return F.expr(half_even_sql(x, places))


def ratio_sql(numerator: str, denominator: str) -> str:
    """numerator / denominator as a double; NULL for a zero or NULL denominator."""
    return f"try_divide(CAST({numerator} AS DOUBLE), nullif(CAST({denominator} AS DOUBLE), 0.0))"


def safe_ratio(numerator: str, denominator: str) -> Column:
    return F.expr(ratio_sql(numerator, denominator))


def ratio_half_up_sql(numerator: str, denominator: str, places: int = 2, factor: int = 1) -> str:
    """factor * numerator / denominator rounded exactly to ``places``, halves away from zero.

    Inputs must be integers or decimals with at most two places.  The rounding is done in
    integer arithmetic on hundredths, so no intermediate value is rounded first:
    sign * ((2|n| + |d|) div 2|d|) with n = 100 * numerator * factor * 10^places and
    d = 100 * denominator.
    """
    n = f"(CAST(({numerator}) * 100 AS DECIMAL(38,0)) * {factor * 10 ** places})"
    d = f"CAST(({denominator}) * 100 AS DECIMAL(38,0))"
    twice_n = f"CAST(abs({n}) * 2 + abs({d}) AS DECIMAL(38,0))"
    twice_d = f"CAST(abs({d}) * 2 AS DECIMAL(38,0))"
    quotient = f"CAST(({twice_n} - pmod({twice_n}, {twice_d})) / {twice_d} AS DECIMAL(38,0))"
    return (f"CASE WHEN {d} <> 0 THEN CAST(signum({n}) * signum({d}) * {quotient} AS DOUBLE)"
            f" / {float(10 ** places)} END")


def ratio_half_up(numerator: str, denominator: str, places: int = 2, factor: int = 1) -> Column:
    return F.expr(ratio_half_up_sql(numerator, denominator, places, factor))


def pct_change_half_up(current: str, previous: str, places: int = 2) -> Column:
    """(current - previous) / previous * 100, exact, rounded half away from zero; NULL on 0."""
    return F.expr(ratio_half_up_sql(f"({current}) - ({previous})", previous, places, 100))
