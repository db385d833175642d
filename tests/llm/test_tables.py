"""URL verdicts and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.url_filter import judge_urls
from shopstar.llm.vector_search import nearest_vectors


def test_longest_rule_decides(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/2#top": ("a.net", "/es/2", "net/es/", "block"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, None),
        "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "http://a.org/de/5": ("a.org", "/de/5", None, None),
    }
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = {row.page_id: row for row in judge_urls(pages).collect()}
    assert len(found) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or (verdict is None and found[i].verdict in ("allow", "block"))


def test_urls_without_any_rule_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, None)], "page_id long, url string")
    assert [row.verdict for row in judge_urls(pages).collect()] == ["allow", "allow"]


def test_neighbours_against_brute_force(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(20, 16))
    vectors = (centres[rnd.integers(0, 20, 1500)] + 0.4 * rnd.normal(size=(1500, 16))).astype(np.float32)
    vectors[200:260] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, rows[0][1]), (2200, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = (unit @ unit[query]).round(9)
        order = [i for i in np.lexsort((np.arange(1500), -score)).tolist() if i != query][:5]
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
        hits += len({i for i, _ in found[query].values()} & set(order))
    assert len(found) == 30 and hits >= 0.9 * 150
    assert [found[200][rank][0] for rank in range(1, 6)] == [100, 201, 202, 203, 204]
