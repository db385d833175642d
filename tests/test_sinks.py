"""Sinks: the master CSV export, the gold refresh and the raw catalog over CSV exports."""

import tempfile

from shopstar.plans import star
from shopstar.plans.master import MASTER_COLUMNS
from shopstar.plans.warehouse import GOLD_BUILDERS, export_master_csv, refresh_gold
from shopstar.schemas import RAW_SCHEMAS
from shopstar.sources.csv_io import write_raw_csv
from shopstar.sources.raw import raw_catalog_scan


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_master_csv_round_trip_is_exact(spark, odd):
    master = star.warehouse_for(spark, odd).master.select(*MASTER_COLUMNS)
    folder = tempfile.mkdtemp(prefix="export-") + "/master"
    back = export_master_csv(master, folder)
    assert _same(master, back)
    # A second export replaces the first.
    assert _same(master, export_master_csv(master, folder))


def test_master_csv_keeps_awkward_text(spark):
    # Made-up rows: commas, quotes, a line break, accents, an empty text and a NULL.
    rows = [("a,b", 'say "hi"'), ("linha\nnova", "São Paulo"), ("", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    back = export_master_csv(df, tempfile.mkdtemp(prefix="awkward-") + "/t")
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(rows, key=repr)


def test_gold_refresh_replaces_tables(spark, sf001):
    s = star.star_view(spark, sf001)
    folder = tempfile.mkdtemp(prefix="gold-")
    first = refresh_gold(spark, s, folder)
    second = refresh_gold(spark, s, folder)
    assert first == second
    for name, build in GOLD_BUILDERS.items():
        stored = spark.read.parquet(f"{folder}/{name}")
        assert stored.count() == first[name]
        assert _same(stored, build(s))


def test_catalog_scan_over_csv_exports(spark, tiny):
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    for name, schema in RAW_SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{tiny}/{name}.parquet")
        write_raw_csv(df, f"{folder}/{name}.csv")
    rows = {r.table_name: r for r in raw_catalog_scan(spark, folder, fmt="csv").collect()}
    for name, schema in RAW_SCHEMAS.items():
        expected = spark.read.parquet(f"{tiny}/{name}.parquet").count()
        assert rows[name].present and rows[name].row_count == expected
        assert rows[name].column_count == len(schema.fields)
