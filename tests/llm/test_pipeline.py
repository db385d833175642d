"""Pipeline stages and odd inputs on small corpora made up for the test."""

from __future__ import annotations

import json
import os
import random
import unicodedata

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from shopstar.llm.language import identify_languages, learn_languages
from shopstar.llm.token_counts import WORD_PATTERN, count_tokens
from shopstar.llm.vector_search import nearest_vectors
from tests.llm.rows import SCHEMA, corpus, made_up_texts


def plain_pieces(text: str, pieces: dict) -> int:
    """Greedy longest pieces under the vocabulary; only the last one of a word has its end mark."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(visible))
    char = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    count = 0
    for word in regex.findall(WORD_PATTERN, unicodedata.normalize("NFC", text).lower()):
        word = "".join(char[b] for b in word.encode())
        while word:
            size = next(n for n in range(len(word), 0, -1) if word[:n] + "</w>" * (n == len(word)) in pieces)
            word, count = word[size:], count + 1
    return count


def test_token_counts_follow_the_vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(["the", "ing", "un", "é", "1", " ", "!", "ß", "work", "中", "'s"]) for _ in range(40))
             for _ in range(200)]
    found = {row.doc_id: row.n_tokens for row in count_tokens(corpus(spark, texts), path).collect()}
    assert found == {i: plain_pieces(text, pieces) for i, text in enumerate(texts)}


@pytest.mark.parametrize("exact", [False, True])
def test_vectors_far_from_all_others_have_neighbours(spark, exact):
    rnd = np.random.default_rng(1)
    vectors = np.abs(rnd.normal(size=(6000, 16))) + 3 * np.eye(16)[rnd.integers(0, 16, 6000)]
    vectors[:200:50] = -np.abs(rnd.normal(size=(4, 16))) * np.eye(16)[:4] - 0.01
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(df.withColumn("embedding", F.col("embedding").cast("array<float>")),
                               F.col("vec_id") % 50 == 0, exact=exact).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        score = unit @ unit[query]
        score[query] = -2
        assert len(found[query]) == 5
        hits += len(found[query] & set(np.argsort(-score)[:5].tolist()))
    assert hits == 600 if exact else hits >= 540


def test_without_labels_no_language_is_found(spark):
    docs = corpus(spark, ["some words", None]).withColumn("lang", F.lit(None).cast("string"))
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in found] == [("und", 0.0, [])] * 2
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_one_of_each_group_of_copies_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = [long, long, long + " end", "quite another text", None, ""]
    docs = corpus(spark, texts, [5, 3, 4, 8, 9, 7]).union(corpus(spark, [long], [3]))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [3, 7, 8]


def test_texts_are_not_shuffled_to_find_the_few_copies(spark):
    texts = [" ".join(f"{word}{i}" for word in "these words are made up".split()) for i in range(3000)]
    docs = corpus(spark, [*texts, texts[7], texts[8]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
        plan = kept._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan


def test_leaks_go_and_passages_are_cut(spark, scratch_dir):
    passage = "these ten words stand for a passage of some benchmark item here"
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.mode("overwrite").parquet(
        f"{scratch_dir}/benchmark.parquet")
    docs = corpus(spark, ["clean text", f"before {passage} after", None])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()) == [0, 2]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(
        spark, corpus(spark, [passage, passage, f"é{passage}!", None]), "").collect()}
    assert {i: row.text for i, row in cut.items()} == {0: passage, 2: "é!", 3: None} and cut[2].n_chars == 2


def test_the_pipeline_runs_on_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([("a", "one two")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    corpus(spark, made_up_texts(60)).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("offset + length > 1024").isEmpty() and packed.count() > 0
