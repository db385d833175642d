"""Text cleaning for location and category names, as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Python's ``str.isspace`` treats as white space, as a regex class usable by both
#: Java and RE2: tab, line feed, vertical tab, form feed, carriage return, the four ASCII
#: separators, space, next line, no-break space, ogham space, the en quad to hair space
#: range, line and paragraph separators, narrow no-break space, medium mathematical space
#: and ideographic space.
UNICODE_SPACE_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

#: Runs of letters or of non-letters; each run is title-cased on its own.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _sql_string(value: str) -> str:
    """A Spark SQL string literal (raw, so backslashes reach the regex engine)."""
    return "r'" + value.replace("'", "\\'") + "'"


def strip_unicode_sql(text: str) -> str:
    """Remove leading and trailing white space of any Unicode kind (tabs included)."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return f"regexp_replace({text}, {_sql_string(pattern)}, '')"


def title_case_sql(text: str) -> str:
    """Capitalise the first letter of every run of letters and lower-case the rest.

    ``santa barbara d'oeste`` gives ``Santa Barbara D'Oeste`` and ``4th street`` gives
    ``4Th Street``; unlike ``initcap`` any non-letter starts a new word.
    """
    runs = f"regexp_extract_all({text}, {_sql_string(LETTER_RUNS)}, 1)"
    cased = f"transform({runs}, r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2))))"
    return f"CASE WHEN {text} IS NOT NULL THEN array_join({cased}, '') END"


def strip_unicode(text: str) -> Column:
    return F.expr(strip_unicode_sql(text))


def title_case(text: str) -> Column:
    return F.expr(title_case_sql(text))


def clean_location_sql(text: str, upper: bool = False, missing: str = "unknown") -> str:
    """City or state text as stored in a dimension: trimmed, title- or upper-cased, filled."""
    trimmed = strip_unicode_sql(text)
    cased = f"upper({trimmed})" if upper else title_case_sql(trimmed)
    return f"coalesce({cased}, '{missing}')"


def clean_location(text: str, *, upper: bool = False, missing: str = "unknown") -> Column:
    return F.expr(clean_location_sql(text, upper, missing))


def packed_id_sql(text: str) -> str:
    """An id as bytes, so that joins and sorts move fewer of them.

    Lower-case hexadecimal digits take half a byte each, any other text its own bytes; the first
    byte tells which.  Different ids stay different, but only ids of one kind keep their order.
    """
    digits = f"unhex({text})"
    return (f"CASE WHEN lower(hex({digits})) = {text} THEN concat(X'00', {digits})"
            f" ELSE concat(X'01', CAST({text} AS BINARY)) END")


def unpacked_id_sql(packed: str) -> str:
    """The id that :func:`packed_id_sql` packed."""
    rest = f"substring({packed}, 2)"
    return (f"CASE WHEN substring({packed}, 1, 1) = X'00' THEN lower(hex({rest}))"
            f" ELSE CAST({rest} AS STRING) END")


def packed_id(text: str) -> Column:
    return F.expr(packed_id_sql(text))


def unpacked_id(packed: str) -> Column:
    return F.expr(unpacked_id_sql(packed))


def category_label_sql(text: str) -> str:
    """Category shown in reports: underscores to spaces, runs title-cased, outer space removed."""
    return strip_unicode_sql(title_case_sql(f"replace({text}, '_', ' ')"))
