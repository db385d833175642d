"""The warehouse build (master, dimensions, fact, star) against the reference SQL."""

import pytest

from shopstar.plans import dimensions, load, master, star
from shopstar.plans.warehouse_sql import with_warehouse
from shopstar.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("table, build", [
    ("master", master.master_orders),
    ("dim_customers", load.dim_customers),
    ("dim_products", load.dim_products),
    ("dim_sellers", load.dim_sellers),
    ("dim_date", dimensions.dim_date),
    ("fact", star.fact_orders),
    ("star", star.star_view),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, table, build):
    path = request.getfixturevalue(folder)
    con = duck_for(path)
    assert_same_rows(build(spark, path), con.sql(with_warehouse(f"SELECT * FROM {table}")))


def test_repeated_items_leave_the_master_without_a_shuffle(spark, tiny, capsys):
    master.build_master(RawTables(spark, tiny)).table.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
