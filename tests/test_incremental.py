"""Later batches: late and re-sent rows, the star view's growth, and reports as SQL text."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstar.operators import number_rows
from shopstar.plans import analytics, star
from shopstar.plans.load import extend_star, load_warehouse
from shopstar.plans.sql_reports import STATEMENTS, run_sql_reports
from shopstar.plans.star import STAR_COLUMNS, Warehouse, star_schema, star_view
from shopstar.plans.warehouse import complete_warehouse
from shopstar.sources.raw import RawTables


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def batches(spark, tiny):
    """The raw tables, and a first batch that lacks every third order with its items."""
    folder = tempfile.mkdtemp(prefix="batch-")
    for name in os.listdir(tiny):
        table = spark.read.parquet(f"{tiny}/{name}")
        if "order_id" in table.columns:
            table = table.where(F.crc32(F.col("order_id").cast("binary")) % 3 != 0)
        if name.split(".")[0] in ("shop_orders", "order_lines", "order_payments", "order_reviews", "shoppers",
                                  "catalog_products", "merchants", "category_names"):
            table.write.parquet(f"{folder}/{name}")
    return folder, tiny


def test_later_batches_add_only_what_is_new(spark, batches):
    first, whole = batches
    folder = tempfile.mkdtemp(prefix="grown-")
    before = load_warehouse(spark, RawTables(spark, first), folder)
    stored = spark.read.parquet(f"{folder}/fact_orders").collect()
    added = load_warehouse(spark, RawTables(spark, whole), folder)
    grown = Warehouse.load(spark, folder)
    # Late orders are there once, and rows sent again have changed nothing.
    assert before["fact_orders"] > 0 and added["fact_orders"] > 0 and added["dim_customers"] == 0
    assert set(map(tuple, stored)) <= set(map(tuple, grown.fact_orders.collect()))
    facts = ["order_id", "order_item_id", "price", "total_revenue", "delivery_days", "review_score"]
    assert same(grown.fact_orders.select(*facts), star_view(spark, whole).select(*facts))
    assert same(grown.star, star_schema(grown)) and grown.star.columns == STAR_COLUMNS
    # A load of the same rows writes no star rows.
    files = sorted(os.listdir(f"{folder}/star"))
    assert load_warehouse(spark, RawTables(spark, whole), folder)["fact_orders"] == 0
    assert sorted(os.listdir(f"{folder}/star")) == files


def test_the_star_view_catches_up_after_a_stop(spark, batches):
    folder = tempfile.mkdtemp(prefix="stopped-")
    load_warehouse(spark, RawTables(spark, batches[0]), folder)
    facts = spark.read.parquet(f"{folder}/fact_orders")
    last = facts.agg(F.max("order_item_key")).first()[0]
    # A made-up fact row that was written just before the stop.
    late = facts.where("order_item_key = 1").withColumn("order_item_key", F.lit(last + 1)).withColumn("order_id", F.lit("late"))
    spark.createDataFrame(late.collect(), facts.schema).write.mode("append").parquet(f"{folder}/fact_orders")
    assert extend_star(spark, folder) == 1 and extend_star(spark, folder) == 0
    assert spark.read.parquet(f"{folder}/star").where("order_id = 'late'").count() == 1


def test_a_load_joins_customers_and_products_once(spark, batches, monkeypatch):
    """The star view gets its rows from the joins of the master table, late items of an order too."""
    first, whole = tempfile.mkdtemp(prefix="single-items-"), batches[1]
    for name in os.listdir(batches[0]):
        table = spark.read.parquet(f"{whole}/{name}")
        table.where("order_item_id = 1" if name.startswith("order_lines") else "true").write.parquet(f"{first}/{name}")
    folder = tempfile.mkdtemp(prefix="late-items-")
    with monkeypatch.context() as patched:
        patched.setattr(star, "star_schema", None)
        before = load_warehouse(spark, RawTables(spark, first), folder)
        added = load_warehouse(spark, RawTables(spark, whole), folder)
    grown = Warehouse.load(spark, folder)
    assert min(before["fact_orders"], added["fact_orders"]) > 0
    items = ["order_id", "order_item_id", "price", "customer_id", "product_id", "seller_id"]
    assert same(grown.star.select(*items), star_view(spark, whole).select(*items))
    assert same(grown.star, star_schema(grown))


@pytest.mark.parametrize("size", ["tiny", "odd"])
def test_sql_text_gives_the_reports(spark, request, size):
    raw = request.getfixturevalue(size)
    target = tempfile.mkdtemp(prefix="sql-reports-")
    warehouse = complete_warehouse(spark, raw)
    for _ in range(2):
        done = run_sql_reports(spark, warehouse, target).collect()
    total = star_view(spark, raw).agg(F.sum("total_revenue")).first()[0]
    assert [row.report_name for row in done] == list(STATEMENTS)
    for row in done:
        report = getattr(analytics, row.report_name)(spark, raw)
        stored = spark.read.parquet(f"{target}/{row.report_name}")
        assert stored.dtypes == report.dtypes and same(stored, report) and stored.count() == row.row_count
        assert row.revenue_total == total or row.report_name == "category_qoq_growth"


def test_few_groups_are_numbered_without_a_shuffle_on_them(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS state")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_rows(rows, ["-id"], partition_by=["state"], few_groups=True)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert joins and all("BroadcastHashJoin" in line for line in joins)
        assert numbered.where("position <> (999 - id) div 3 + 1").isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
