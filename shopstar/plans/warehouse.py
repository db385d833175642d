"""Stored-warehouse jobs: the full refresh, the gold refresh, table counts, CSV export.

A warehouse is a folder with one Parquet table per name.  Dimensions and the fact are
insert-only: a run appends rows whose natural key is not stored yet and numbers their
surrogate keys after the largest stored key, so re-running changes nothing and a run stopped
part way (Spark commits each write whole or not at all) ends, when re-run, exactly like an
uninterrupted one.  Gold tables are rewritten in full from the stored star view.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators.storage import overwrite_table, read_stored, table_path
from shopstar.plans import audits, dimensions as dims, gold
from shopstar.plans.load import load_warehouse
from shopstar.plans.master import MASTER_COLUMNS
from shopstar.plans.star import Warehouse, warehouse_folder, warehouse_for
from shopstar.plans.warehouse_sql import with_warehouse
from shopstar.schemas import GOLD_TABLES, WAREHOUSE_TABLES
from shopstar.session import scratch_folder
from shopstar.sources.csv_io import read_master_csv, write_master_csv
from shopstar.sources.raw import RawTables

#: Gold table builders, by table name.
GOLD_BUILDERS = {
    "gold_monthly_revenue": gold.gold_monthly_revenue_from,
    "gold_category_performance": gold.gold_category_performance_from,
    "gold_seller_performance": gold.gold_seller_performance_from,
    "gold_customer_segments": gold.gold_customer_segments_from,
}

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("rows_written", T.LongType(), False)])
REFRESH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                               T.StructField("inserted", T.LongType(), False),
                               T.StructField("total_rows", T.LongType(), False)])


def refresh_gold(spark: SparkSession, star: DataFrame, warehouse_dir: str) -> dict[str, int]:
    """Rewrite the four gold tables from ``star``; returns the rows now stored per table."""
    return {name: overwrite_table(build(star), warehouse_dir, name)
            for name, build in GOLD_BUILDERS.items()}


def table_counts(spark: SparkSession, warehouse_dir: str,
                 tables: list[str] | None = None) -> DataFrame:
    """Rows and columns of each stored table (0 and 0 for one not written yet), counted in
    one job over all tables."""
    tables = tables or WAREHOUSE_TABLES + GOLD_TABLES
    parts, missing = [], []
    for name in tables:
        df = read_stored(spark, warehouse_dir, name)
        if df is None:
            missing.append(name)
            continue
        parts.append(df.select(F.lit(name).alias("table_name"))
                       .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
                       .withColumn("column_count", F.lit(len(df.columns))))
    empty = spark.createDataFrame([(n, 0, 0) for n in tables],
                                  "table_name string, row_count bigint, column_count int")
    counted = reduce(DataFrame.unionByName, parts) if parts else None
    if counted is None:
        return empty
    return (empty.join(counted.select("table_name"), "table_name", "left_anti")
                 .unionByName(counted.select("table_name", F.col("row_count").cast("long"),
                                             F.col("column_count").cast("int"))))


def refresh_warehouse(spark: SparkSession, raw_dir: str, warehouse_dir: str, fmt: str = "parquet",
                      calendar: tuple[dt.date, dt.date] = dims.CALENDAR) -> DataFrame:
    """Run the whole warehouse job: dimensions, fact, gold tables, then the audits.

    Returns one row per warehouse and gold table: rows inserted by this run (rows written
    for gold tables) and rows stored after it.  The fact and orphan audits are stored as
    ``audit_fact`` and ``audit_orphans``.  ``fmt`` is ``parquet`` or ``csv``.  Days of
    ``calendar`` (first, last) that are not stored yet are added; sales outside the stored
    calendar wait until a later run extends it.
    """
    inserted = load_warehouse(spark, RawTables(spark, raw_dir, fmt), warehouse_dir, calendar)
    stored = Warehouse.load(spark, warehouse_dir)
    inserted.update(refresh_gold(spark, stored.star, warehouse_dir))
    overwrite_table(audits.fact_audit_from(stored.fact_orders), warehouse_dir, "audit_fact")
    overwrite_table(audits.orphan_audit_from(stored), warehouse_dir, "audit_orphans")
    totals = {r["table_name"]: r["row_count"]
              for r in table_counts(spark, warehouse_dir).collect()}
    return spark.createDataFrame(
        [(t, int(inserted.get(t, 0)), int(totals.get(t, 0))) for t in WAREHOUSE_TABLES + GOLD_TABLES],
        REFRESH_SCHEMA)


def warehouse_refresh(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh a warehouse from ``raw_dir``; without ``warehouse_dir``, a new one on scratch."""
    return refresh_warehouse(spark, raw_dir, warehouse_dir or scratch_folder(spark, "warehouse"))


def gold_refresh(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rewrite the gold tables from the star view of ``raw_dir``; rows written per table."""
    target = warehouse_dir or scratch_folder(spark, "gold")
    counts = refresh_gold(spark, warehouse_for(spark, raw_dir).star, target)
    return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)


def complete_warehouse(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the stored warehouse of ``raw_dir``, with its gold tables."""
    folder = warehouse_folder(spark, raw_dir)
    if read_stored(spark, folder, GOLD_TABLES[-1]) is None:
        refresh_gold(spark, Warehouse.load(spark, folder).star, folder)
    return folder


def table_row_counts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows and columns of every warehouse and gold table; without ``warehouse_dir``, of the
    stored warehouse of ``raw_dir``."""
    return table_counts(spark, warehouse_dir or complete_warehouse(spark, raw_dir))


def sales_by_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stored fact rows and their revenue per year of purchase."""
    return (read_stored(spark, warehouse_dir, "fact_orders")
            .groupBy(F.expr("CAST(date_key DIV 10000 AS INT)").alias("year"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("total_revenue").alias("revenue")))


def calendar_extension(spark: SparkSession, raw_dir: str, first_year: int = 2015,
                       last_year: int = 2019) -> DataFrame:
    """Load a warehouse with the default calendar, extend it to whole years and load again.

    Returns, per year, the calendar's days, the fact rows before and after, and the revenue
    after.  The second load adds missing days and sales only, and rewrites the gold tables.
    """
    folder = scratch_folder(spark, "warehouse")
    refresh_warehouse(spark, raw_dir, folder)
    overwrite_table(sales_by_year(spark, folder), folder, "sales_before")
    refresh_warehouse(spark, raw_dir, folder,
                      calendar=(dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)))
    days = (read_stored(spark, folder, "dim_date").where(F.col("year").between(first_year, last_year))
            .groupBy("year").agg(F.count(F.lit(1)).cast("int").alias("calendar_days")))
    before = read_stored(spark, folder, "sales_before").selectExpr("year", "items AS items_before")
    return (days.join(before, "year", "left").join(sales_by_year(spark, folder), "year", "left")
            .selectExpr("year", "calendar_days", "coalesce(items_before, 0) AS items_before",
                        "coalesce(items, 0) AS items_after",
                        "CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue_after"))


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Name the stored tables, so that SQL text can query them as ``fact_orders`` and so on."""
    for name in WAREHOUSE_TABLES + GOLD_TABLES:
        table = read_stored(spark, warehouse_dir, name)
        if table is not None:
            table.createOrReplaceTempView(name)


#: Master columns returned after the CSV round trip.
EXPORT_CHECK_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price",
                        "freight_value", "delivery_days", "is_late"]


def export_master_csv(master: DataFrame, folder: str) -> DataFrame:
    """Write the master table as CSV (replacing ``folder``) and read it back with its schema."""
    write_master_csv(master, folder)
    return read_master_csv(master.sparkSession, folder, master.schema)


def master_csv_export(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Export the master table of ``raw_dir`` to CSV and return the rows read back."""
    master = warehouse_for(spark, raw_dir).master.select(*MASTER_COLUMNS)
    target = folder or table_path(scratch_folder(spark, "export"), "master_csv")
    return export_master_csv(master, target).select(*EXPORT_CHECK_COLUMNS)


# Reference SQL (DuckDB) for the outputs of a first refresh into an empty folder.

_TABLE_SIZES = """
, sizes AS (
  SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date), 11),
    ('dim_customers', (SELECT count(*) FROM dim_customers), 5),
    ('dim_products', (SELECT count(*) FROM dim_products), 8),
    ('dim_sellers', (SELECT count(*) FROM dim_sellers), 5),
    ('fact_orders', (SELECT count(*) FROM fact), 20),
    ('gold_monthly_revenue',
     (SELECT count(*) FROM (SELECT DISTINCT purchase_year, purchase_month FROM star)), 10),
    ('gold_category_performance',
     (SELECT count(DISTINCT product_category) FROM star), 8),
    ('gold_seller_performance', (SELECT count(DISTINCT seller_id) FROM star), 9),
    ('gold_customer_segments', (SELECT count(DISTINCT customer_id) FROM star), 12))
    AS t(table_name, row_count, column_count))"""

TABLE_ROW_COUNTS_SQL = with_warehouse(_TABLE_SIZES + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count,
       CAST(column_count AS INTEGER) AS column_count
FROM sizes""")

WAREHOUSE_REFRESH_SQL = with_warehouse(_TABLE_SIZES + """
SELECT table_name, CAST(row_count AS BIGINT) AS inserted, CAST(row_count AS BIGINT) AS total_rows
FROM sizes""")

GOLD_REFRESH_SQL = with_warehouse(_TABLE_SIZES + """
SELECT table_name, CAST(row_count AS BIGINT) AS rows_written
FROM sizes WHERE table_name LIKE 'gold_%'""")

MASTER_CSV_EXPORT_SQL = with_warehouse("SELECT " + ", ".join(EXPORT_CHECK_COLUMNS) + " FROM master")
