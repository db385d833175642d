"""Hot sellers, frequent items and medians on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from shopstar.operators.joins import join_spreading_hot_keys
from shopstar.operators.stats import grouped_medians
from shopstar.plans.approx import approx_top_sellers_from


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_spread_over_all_tasks(spark, how):
    rows = spark.range(60_000).selectExpr("id", "IF(id % 2 = 0, 7, IF(id % 101 = 0, NULL, id)) AS seller")
    sellers = spark.range(50_000).selectExpr("id AS seller", "concat('s', id) AS name")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = join_spreading_hot_keys(rows, sellers, "seller", ["id"], how)
        sizes = sorted(row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect())
        assert joined.exceptAll(rows.join(sellers, "seller", how).select(joined.columns)).isEmpty()
        assert joined.count() == rows.join(sellers, "seller", how).count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sizes[-1] <= 2 * median(sizes)


def test_frequent_sellers_among_many_small_ones(spark):
    rnd = random.Random(1)
    sellers = ["big"] * 9000 + ["mid"] * 1600 + ["edge"] * 700 + [f"s{rnd.randrange(60_000)}" for _ in range(88_700)]
    rows = [(str(i), 1, "p", seller) for i, seller in enumerate(sellers)]
    items = spark.createDataFrame(rows + rows[:50], "order_id string, order_item_id int, product_id string, seller_id string")
    items = items.selectExpr("*", "'2018-01-01 00:00:00' AS shipping_limit_date", "1D AS price", "1D AS freight_value").repartition(16)
    found = {row.seller_id: row.approx_items for row in approx_top_sellers_from(items).collect()}
    assert found.keys() == {"big", "mid"}
    assert all(abs(count - Counter(sellers)[seller]) <= 100 for seller, count in found.items())


def test_medians_of_groups(spark):
    rnd = random.Random(2)
    values = {g: [rnd.randint(-50, 10 ** (g + 1)) for _ in range(rnd.randint(1, 900))] for g in range(6)}
    counts = [(g, v, n) for g, some in values.items() for v, n in Counter(some).items()]
    hist = spark.createDataFrame(counts, "month int, seconds long, n long")
    found = {row.month: (row.rows, row.total, row.median) for row in grouped_medians(hist, ["month"], "seconds", "n").collect()}
    assert found == {g: (len(some), sum(some), median(some)) for g, some in values.items()}
