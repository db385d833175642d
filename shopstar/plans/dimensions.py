"""Conformed dimensions: calendar, customers, products and sellers.

Each entity dimension has one row per natural id (the first in table order), cleaned
location or category text and a long surrogate key.  Keys are numbered in natural-id order
from the largest stored key, so a fresh build is repeatable and a reload never changes a
stored key (see :mod:`shopstar.plans.warehouse` for the insert-only load).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import category_label_sql, clean_location_sql, half_even_sql, packed_id, unpacked_id
from shopstar.operators import exact_medians, keep_first
from shopstar.sources.raw import RawTables

#: Default calendar range of the date dimension (inclusive).
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)
CALENDAR = (CALENDAR_START, CALENDAR_END)

DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "month", "month_name", "quarter",
                    "week_of_year", "day_of_month", "day_of_week", "weekday_name", "is_weekend"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_city", "customer_state",
                        "customer_zip"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_category", "product_weight_g",
                       "product_length_cm", "product_height_cm", "product_width_cm",
                       "product_volume_cm3"]
DIM_SELLER_COLUMNS = ["seller_key", "seller_id", "seller_city", "seller_state", "seller_zip"]

PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm", "product_volume_cm3"]


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of an inclusive range with calendar fields.

    The calendar is bounded by its range (about 365 rows a year), so it is generated from a
    single sequence and is small enough to broadcast in every join.
    """
    days = spark.range(1).selectExpr(
        f"explode(sequence(DATE'{start.isoformat()}', DATE'{end.isoformat()}')) AS full_date")
    return days.selectExpr(
        "CAST(year(full_date) * 10000 + month(full_date) * 100 + dayofmonth(full_date) AS INT)"
        " AS date_key",
        "full_date", "year(full_date) AS year", "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name", "quarter(full_date) AS quarter",
        "CAST(floor((dayofyear(full_date) + 6 - weekday(full_date)) / 7) AS INT) AS week_of_year",
        "dayofmonth(full_date) AS day_of_month", "weekday(full_date) + 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS weekday_name",
        "weekday(full_date) + 1 IN (6, 7) AS is_weekend")


def _first_in_table_order(df: DataFrame, key: str) -> DataFrame:
    first = keep_first(df.withColumn(key, packed_id(key)), [key], ["_file", "_row"])
    return first.withColumn(key, unpacked_id(key)).drop("_file", "_row")


def customer_rows(raw: RawTables) -> DataFrame:
    """Conformed customer rows (no key yet): first row per id in table order."""
    src = raw.table("customers", with_position=True).select(
        "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix",
        "_file", "_row")
    first = _first_in_table_order(src, "customer_id")
    return first.selectExpr(
        "customer_id",
        f"{clean_location_sql('customer_city')} AS customer_city",
        f"{clean_location_sql('customer_state', upper=True)} AS customer_state",
        "customer_zip_code_prefix AS customer_zip")


def seller_rows(raw: RawTables) -> DataFrame:
    """Conformed seller rows (no key yet): first row per id in table order."""
    src = raw.table("sellers", with_position=True).select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix", "_file", "_row")
    first = _first_in_table_order(src, "seller_id")
    return first.selectExpr(
        "seller_id",
        f"{clean_location_sql('seller_city')} AS seller_city",
        f"{clean_location_sql('seller_state', upper=True)} AS seller_state",
        "seller_zip_code_prefix AS seller_zip")


def product_rows(raw: RawTables) -> DataFrame:
    """Conformed product rows (no key yet).

    Category: English name when the lookup has the exact text, else the original, else
    ``unknown``; underscores become spaces, runs of letters are title-cased, outer space is
    removed.  Volume is length x height x width rounded to 2 places before any fill; then
    each measure's NULLs take its exact median over the distinct products kept.
    """
    src = raw.table("products", with_position=True).select(
        "product_id", "product_category_name", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "_file", "_row")
    first = _first_in_table_order(src, "product_id")
    lookup = raw.categories.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    named = first.join(lookup, "product_category_name", "left")
    category = "coalesce(product_category_name_english, product_category_name, 'unknown')"
    shaped = named.selectExpr(
        "product_id", f"{category_label_sql(category)} AS product_category",
        *[f"CAST({c} AS DOUBLE) AS {c}" for c in PRODUCT_MEASURES[:-1]],
        f"{half_even_sql('product_length_cm * product_height_cm * product_width_cm')}"
        " AS product_volume_cm3")
    medians = exact_medians(shaped, PRODUCT_MEASURES)

    def fill(c: str) -> str:
        value = "CAST(NULL AS DOUBLE)" if medians[c] is None else repr(float(medians[c]))
        return f"coalesce({c}, {value}) AS {c}"

    return shaped.selectExpr("product_id", "product_category", *[fill(c) for c in PRODUCT_MEASURES])


def dim_date(spark: SparkSession, raw_dir: str | None = None) -> DataFrame:
    """The calendar dimension over the default range."""
    return date_dimension(spark)
