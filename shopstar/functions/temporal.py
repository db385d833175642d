"""Timestamp parsing and calendar fields, as Spark SQL expressions.

Helpers take and return SQL expression text so a whole derived column is sent to the JVM
in one piece; the ``*_sql`` forms nest, the plain forms return a :class:`Column`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted layout of timestamp text: yyyy-MM-dd HH:mm:ss.
INSTANT_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def instant_sql(text: str) -> str:
    """Text of the exact form yyyy-MM-dd HH:mm:ss naming a real instant, as timestamp_ntz.

    Anything else (NULL, empty, 2018-02-30, 0000-00-00, other layouts, words) is NULL.
    """
    # The length rules out a line break at the end, which "$" lets through.
    return f"CASE WHEN length({text}) = 19 AND {text} RLIKE '{INSTANT_TEXT}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def parse_instant(text: str) -> Column:
    return F.expr(instant_sql(text))


def epoch_seconds_sql(ts: str) -> str:
    """Whole seconds from 1970-01-01 00:00 to a timestamp_ntz.

    Built from calendar fields, so no time-zone conversion (and no daylight-saving gap) can
    shift the value whatever the session time zone is.
    """
    return (f"(CAST(datediff(to_date({ts}), DATE'1970-01-01') AS BIGINT) * 86400"
            f" + hour({ts}) * 3600 + minute({ts}) * 60 + CAST(floor(second({ts})) AS BIGINT))")


def seconds_since_epoch(ts: str) -> Column:
    return F.expr(epoch_seconds_sql(ts))


def elapsed_days_sql(later: str, earlier: str) -> str:
    """Whole days between two instants, floored: 6 hours early is -1, 18 hours late is 0."""
    return (f"CAST(floor(({epoch_seconds_sql(later)} - {epoch_seconds_sql(earlier)})"
            f" / 86400) AS INT)")


def elapsed_days(later: str, earlier: str) -> Column:
    return F.expr(elapsed_days_sql(later, earlier))


def month_name(col: str) -> Column:
    """Full English month name (January)."""
    return F.expr(f"date_format({col}, 'MMMM')")


def weekday_name(col: str) -> Column:
    """Full English weekday name (Monday)."""
    return F.expr(f"date_format({col}, 'EEEE')")


def weekday_number_sql(col: str) -> str:
    """Day of the week with Monday 1 and Sunday 7."""
    return f"(weekday({col}) + 1)"


def weekday_number(col: str) -> Column:
    return F.expr(weekday_number_sql(col))


def week_of_year_monday(col: str) -> Column:
    """Week of the year with Monday as first day; days before the first Monday are week 0."""
    return F.expr(f"CAST(floor((dayofyear({col}) + 6 - weekday({col})) / 7) AS INT)")


def date_key(col: str) -> Column:
    """Calendar key yyyyMMdd as an integer."""
    return F.expr(f"CAST(year({col}) * 10000 + month({col}) * 100 + dayofmonth({col}) AS INT)")
