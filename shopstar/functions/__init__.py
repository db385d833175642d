"""Column expressions (JVM-side, codegen-friendly) used across the jobs.

Helpers build Spark SQL expression text: a derived column reaches the JVM as one
expression instead of one call per operator.
"""

from shopstar.functions.numeric import (half_even_sql, pct_change_half_up, ratio_half_up,
                                        ratio_half_up_sql, ratio_sql, round_half_even,
                                        safe_ratio)
from shopstar.functions.temporal import (date_key, elapsed_days, elapsed_days_sql,
                                         epoch_seconds_sql, instant_sql, month_name,
                                         parse_instant, seconds_since_epoch,
                                         week_of_year_monday, weekday_name, weekday_number)
from shopstar.functions.text import (category_label_sql, clean_location, clean_location_sql,
                                     packed_id, strip_unicode, title_case, unpacked_id, unpacked_id_sql)

__all__ = [
    "category_label_sql", "clean_location", "clean_location_sql", "date_key", "elapsed_days",
    "elapsed_days_sql", "epoch_seconds_sql", "half_even_sql", "instant_sql", "month_name",
    "packed_id", "parse_instant", "pct_change_half_up", "ratio_half_up", "ratio_half_up_sql", "ratio_sql",
    "round_half_even", "safe_ratio", "seconds_since_epoch", "strip_unicode", "title_case",
    "unpacked_id", "unpacked_id_sql", "week_of_year_monday", "weekday_name", "weekday_number",
]
