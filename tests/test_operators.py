"""Distributed ranking, bins and dedup against brute-force versions."""

import random

import pandas as pd
import pytest

from shopstar.functions import packed_id, unpacked_id
from shopstar.operators import (exact_medians, keep_first, log_bucket,
                                ntile_bucket_sql, number_rows, prefix_bucket,
                                quantile_bucket_sql)


def _rows(n, seed):
    rnd = random.Random(seed)
    # Made-up keys and values; a hot value and NULLs are included on purpose.
    out = []
    for i in range(n):
        value = None if i % 17 == 0 else (5 if i % 3 == 0 else rnd.randint(-50, 500))
        out.append((f"{rnd.getrandbits(64):016x}", rnd.choice(["a", "b", "c"]), value))
    return out


@pytest.mark.parametrize("mode", ["ranges", "prefix"])
def test_number_rows_matches_a_global_sort(spark, mode):
    rows = _rows(3000, 7)
    df = spark.createDataFrame(rows, "id string, grp string, v int")
    if mode == "ranges":
        got = number_rows(df, ["v IS NULL", "-v", "id"], partition_by=["grp"],
                          running={"cum": "coalesce(v, 0)"}, ranges=5)
        frame = pd.DataFrame(rows, columns=["id", "grp", "v"])
        frame["null"] = frame.v.isna()
        frame["neg"] = -frame.v
        frame = frame.sort_values(["grp", "null", "neg", "id"])
        frame["position"] = frame.groupby("grp").cumcount() + 1
        frame["cum"] = frame.v.fillna(0).groupby(frame.grp).cumsum()
    else:
        got = number_rows(df, ["id"], bucket=prefix_bucket("id", 2))
        frame = pd.DataFrame(rows, columns=["id", "grp", "v"]).sort_values("id")
        frame["position"] = range(1, len(frame) + 1)
    result = {r.id: r for r in got.collect()}
    assert len(result) == len(rows)
    for rec in frame.itertuples():
        assert result[rec.id].position == rec.position
        if mode == "ranges":
            assert result[rec.id].cum == rec.cum


def test_log_bucket_is_monotone(spark):
    values = sorted(random.Random(3).uniform(-1e6, 1e6) for _ in range(2000)) + [0.0]
    df = spark.createDataFrame([(v,) for v in sorted(values)], "v double")
    buckets = [r[0] for r in df.selectExpr(f"{log_bucket('v')} AS b", "v").orderBy("v").collect()]
    assert buckets == sorted(buckets)


def test_ntile_formula_matches_definition(spark):
    cases = [(r, n) for n in range(1, 40) for r in range(1, n + 1)]
    df = spark.createDataFrame(cases, "r long, n long").selectExpr(
        "r", "n", f"{ntile_bucket_sql('r', 'n')} AS t")
    for r, n, t in df.collect():
        q, m = divmod(n, 4)
        sizes = [q + 1 if i < m else q for i in range(4)]
        bounds = [sum(sizes[:i + 1]) for i in range(4)]
        assert t == next(i + 1 for i, b in enumerate(bounds) if r <= b)


def test_quantile_bucket_matches_qcut_on_ranks(spark):
    cases = [(r, n) for n in range(2, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(cases, "r long, n long").selectExpr(
        "r", "n", f"{quantile_bucket_sql('r', 'n')} AS b")
    got = {(r, n): b for r, n, b in df.collect()}
    for n in range(2, 60):
        bins = pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5])
        assert [got[(r, n)] for r in range(1, n + 1)] == [int(b) for b in bins]


def test_keep_first_prefers_order_and_survives_hot_keys(spark):
    rows = [("k", i, None if i == 3 else float(i % 7)) for i in range(5000)]
    rows += [("other", 1, 2.0)]
    df = spark.createDataFrame(rows, "k string, i int, price double")
    got = {r.k: (r.i, r.price) for r in keep_first(
        df, ["k"], ["price IS NULL", "price", "i"]).collect()}
    assert got == {"k": (0, 0.0), "other": (1, 2.0)}


def test_ids_with_a_common_prefix_are_numbered_in_order(spark):
    # Made-up ids sharing a long prefix, as some source systems issue them.
    skewed = spark.createDataFrame([(f"CUST{i:08d}",) for i in range(4000)], "id string")
    numbered = number_rows(skewed, ["id"], ranges=4)
    assert [r.position for r in numbered.orderBy("id").collect()] == list(range(1, 4001))


def test_medians_take_the_mean_of_the_two_middle_values(spark):
    df = spark.createDataFrame([(1.0, 5.0), (10.0, None), (2.0, -3.0), (4.0, 7.0), (2.0, None)],
                               "a double, b double").union(
        spark.createDataFrame([(9.0, None)], "a double, b double"))
    # a: 1 2 2 4 9 10; b: -3 5 7.
    assert exact_medians(df, ["a", "b"]) == {"a": 3.0, "b": 5.0}
    assert exact_medians(df.where("a > 100"), ["a"]) == {"a": None}


def test_packed_ids_are_shorter_and_come_back(spark):
    ids = ["00ff" * 8, "00FF" * 8, "abc", "ab", "", "\0", "\x01a", "não", "0" * 31, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id("id"))
    got = rows.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [r.back for r in got] == ids
    assert len({bytes(r.packed) for r in got[:-1]}) == len(ids) - 1 and len(got[0].packed) == 17
