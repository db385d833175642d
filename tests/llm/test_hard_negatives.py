"""Hard negatives against brute force on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import hard_negatives as module
from shopstar.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, score string, list string"


@pytest.mark.parametrize("limit", [3, 300, 1 << 20, 1 << 27])
def test_packed_scores_are_exact(limit):
    rnd = np.random.default_rng(limit)
    anchors, candidates = (rnd.integers(-limit, limit + 1, (n, 33)) for n in (7, 50))
    for a, c in ((anchors, candidates), (anchors * 0, candidates), (np.abs(anchors), -np.abs(candidates))):
        found = np.concatenate([scores for _, scores in packed_scores(a, c, 3)])
        assert (found == a @ c.T).all()


def plain_negatives(rows: list[tuple], step: int) -> set[tuple]:
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[2] for row in rows])
    whole = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 256).astype(int)
    found = set()
    for anchor in np.flatnonzero(ids % step == 0):
        score = whole @ whole[anchor]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found |= {tuple(map(int, (ids[anchor], ids[positive], rank, ids[i], score[positive], score[i])))
                      for rank, i in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("at_once", [8192, 10])
def test_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", at_once)
    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(900, 12)) + rnd.normal(size=(30, 12))[rnd.integers(0, 30, 900)]
    vectors[300:500] = vectors[299]  # many equal vectors, so many ties
    vectors[7], vectors[40] = 0, -vectors[41]
    rows = [(i, v.tolist(), int(rnd.integers(0, 4)), "s", "l") for i, v in enumerate(vectors)]
    odd = [(920, None, 1), (940, rows[0][1], None), (960, [float("nan")] * 12, 1), (980, [None] * 12, 1),
           (None, rows[0][1], 1), (1000, [1.0], 1), (1020, [], 1), (1040, [3e38] * 12, 1)]
    df = spark.createDataFrame(rows + [(*row, "s", "l") for row in odd], SCHEMA).repartition(5)
    found = mine_hard_negatives(df, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == plain_negatives(rows, 20)


def test_tables_without_anchors_have_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
    one = spark.createDataFrame([(2, [0.5], 1, "s", "l")], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") % 2 == 0).count() == 0
