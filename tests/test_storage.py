"""Insert-only loads, reloads, restarts, orphans, CSV quirks and approximate bounds."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstar.operators.storage import insert_if_absent, read_stored
from shopstar.plans import approx, star
from shopstar.plans.star import warehouse_for
from shopstar.plans.warehouse import refresh_warehouse
from shopstar.schemas import RAW_SCHEMAS
from shopstar.sources.csv_io import read_csv_table
from shopstar.sources.raw import RawTables


def test_reload_keeps_rows_and_keys(spark):
    folder = tempfile.mkdtemp(prefix="wh-")
    first = spark.createDataFrame([("a", "Recife"), ("b", "Natal")], "cid string, city string")
    assert insert_if_absent(spark, first, folder, "dim", ["cid"], key_column="k",
                            columns=["k", "cid", "city"]) == 2
    again = spark.createDataFrame([("a", "Olinda"), ("c", "Belem")], "cid string, city string")
    assert insert_if_absent(spark, again, folder, "dim", ["cid"], key_column="k",
                            columns=["k", "cid", "city"]) == 1
    stored = sorted(tuple(r) for r in read_stored(spark, folder, "dim").collect())
    assert stored == [(1, "a", "Recife"), (2, "b", "Natal"), (3, "c", "Belem")]


def test_csv_quirks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "category_names.csv")
    # Made-up lookup rows: a quoted line break, a doubled quote, an unquoted NA.
    text = ('\ufeffproduct_category_name,product_category_name_english\n'
            '"cama_mesa","bed ""and"" table"\n'
            '"linha\nnova",NA\n')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv_table(spark, path, RAW_SCHEMAS["category_names"])
    assert df.columns == ["product_category_name", "product_category_name_english"]
    assert sorted(tuple(r) for r in df.collect()) == [("cama_mesa", 'bed "and" table'),
                                                      ("linha\nnova", None)]


def test_approximate_reports_within_bounds(spark, sf001):
    raw = RawTables(spark, sf001)
    est = {(r.purchase_year, r.purchase_month): r.approx_customers
           for r in approx.approx_distinct_customers_by_month_from(raw.orders).collect()}
    exact = {(r[0], r[1]): r[2] for r in raw.orders.selectExpr(
        "try_cast(order_purchase_timestamp AS TIMESTAMP_NTZ) AS p", "customer_id")
        .where("order_purchase_timestamp RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
               " AND p IS NOT NULL")
        .groupBy(F.year("p"), F.month("p")).agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    s = star.star_view(spark, sf001)
    for row in approx.approx_delivery_quantiles_by_state_from(s).collect():
        values = sorted(r[0] for r in s.where(F.col("seller_state") == row.seller_state)
                        .select("delivery_days").collect())
        n = len(values)
        for q, got in [(0.5, row.p50_delivery_days), (0.9, row.p90_delivery_days)]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]

    items = raw.items
    top = {r.seller_id: r.approx_items for r in approx.approx_top_sellers_from(items).collect()}
    deduped = items.dropDuplicates(["order_id", "order_item_id"])
    total = deduped.count()
    exact_items = {r[0]: r[1] for r in deduped.groupBy("seller_id").count().collect()}
    for seller, count in exact_items.items():
        if count >= 0.01 * total:
            assert seller in top and abs(top[seller] - count) <= 0.001 * total
        if count < 0.009 * total:
            assert seller not in top


@pytest.mark.parametrize("table", ["shop_orders", "merchants"])
def test_catalog_scan_reports_missing_tables(spark, tiny, table):
    from shopstar.sources.raw import raw_catalog_scan
    folder = tempfile.mkdtemp(prefix="catalog-")
    spark.read.parquet(f"{tiny}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    rows = {r.table_name: r for r in raw_catalog_scan(spark, folder).collect()}
    assert rows[table].present and rows[table].row_count > 0
    assert not rows["zip_geo"].present and rows["zip_geo"].row_count == 0


def test_refresh_records_cleaning_and_lookup_reports(spark, tiny):
    folder = tempfile.mkdtemp(prefix="reports-")
    refresh_warehouse(spark, tiny, folder)
    stages = {r.stage: r for r in spark.read.parquet(f"{folder}/audit_key_lookups").collect()}
    expected = {r.stage: r for r in star.key_lookup_loss_report(spark, tiny).collect()}
    assert {k: (v.rows_remaining, v.rows_lost) for k, v in stages.items()} == \
        {k: (v.rows_remaining, v.rows_lost) for k, v in expected.items()}
    report = {r.measure: r.value for r in spark.read.parquet(f"{folder}/audit_master").collect()}
    assert report["rows_after_dedup"] == stages["master"].rows_remaining
    assert report["rows_after_filter"] - report["removed_by_dedup"] == report["rows_after_dedup"]
    assert report["rows_before_filter"] >= report["rows_after_filter"]
