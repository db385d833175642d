"""The similarity join against brute force on small corpora made up for the test."""

from __future__ import annotations

import random

import pytest

from shopstar.llm.set_similarity import similar_documents
from tests.llm.rows import SCHEMA, corpus, made_up_texts


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    if len(words) < 3:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def plain_components(texts: list) -> list[tuple]:
    sets = [shingles(text) for text in texts]
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and first[a] != first[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
    return [(i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, first))]


def edited_copies(count: int, edits: int) -> list[str]:
    """Copies of one text with some words replaced, each close to some others but not to all."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    found = []
    for i in range(count):
        for _ in range(rnd.randint(0, edits)):
            words[rnd.randrange(300)] = f"new{rnd.randrange(10**6)}"
        found.append(" ".join(words))
    rnd.shuffle(found)
    return found


@pytest.mark.parametrize("small_node", [4096, 8])
def test_components_equal_brute_force(spark, small_node):
    """Nodes of eight sets at most make the trees grow several levels."""
    texts = made_up_texts(250) + edited_copies(120, 6) + ["A b", "a  B", "a b c", "same words here"] * 3
    found = similar_documents(corpus(spark, texts), small_node=small_node).collect()
    assert sorted(tuple(row) for row in found) == plain_components(texts)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (3, text), (3, text), (4, text + " end"), (None, None), (None, "alone here now")]
    df = spark.createDataFrame([(*row, "en", "s", 1, "k", 1) for row in rows], SCHEMA)
    found = {tuple(row) for row in similar_documents(df).collect()}
    assert found == {(None, 48, 3, False), (3, 48, 3, True), (4, 49, 3, False), (None, 0, None, True), (None, 1, None, True)}
    assert similar_documents(df.limit(0)).count() == 0
