"""Reusable DataFrame operators: dedup, distributed ranking, exact medians, table storage."""

from shopstar.operators.dedup import asc_nulls_last, desc_nulls_last, keep_first
from shopstar.operators.ranking import (log_bucket, ntile_bucket_sql, number_rows,
                                        prefix_bucket, quantile_bucket_sql)
from shopstar.operators.stats import exact_medians

__all__ = ["asc_nulls_last", "desc_nulls_last", "exact_medians", "keep_first", "log_bucket",
           "ntile_bucket_sql", "number_rows", "prefix_bucket", "quantile_bucket_sql"]
