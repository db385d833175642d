"""Choose documents that resemble good ones, by importance resampling.

Two generative models over hashed word n-grams are counted: one of the target texts, one of the
whole corpus.  A document's weight is the ratio of its probabilities under the two.  Adding
Gumbel noise to the logarithms and taking the largest sums draws documents without replacement
in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import slices, texts
from shopstar.session import checkpoint_root

BUCKETS = 10_000
#: Labelled target documents that the target model is counted from; the corpus model counts all.
TARGET_DOCS = 10_000
KEPT_SHARE = 0.5
#: Boundary rows that are ordered exactly once the threshold is that narrow.
BOUNDARY_ROWS = 10_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")


def hashed_grams(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of a text's words, marks and pairs of neighbours."""
    hashes = np.array(list(map(crc32, _WORD.findall(text.encode().lower()))), np.uint64)
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    pairs ^= pairs >> np.uint64(32)
    return (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int64)


def gram_counts(docs: DataFrame, targets: DataFrame, buckets: int = BUCKETS,
                target_docs: int = TARGET_DOCS) -> np.ndarray:
    """Counts per bucket over a bounded set of target documents, and over all documents."""
    ids = (targets.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs))
    chosen = docs.sparkSession.sparkContext.broadcast({row["doc_id"] for row in ids.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                found = np.bincount(hashed_grams(text, buckets), minlength=buckets)
                counts[1] += found
                if doc in chosen.value:
                    counts[0] += found
        yield pa.record_batch({"bucket": pa.array(np.arange(buckets)),
                               "target": pa.array(counts[0]), "corpus": pa.array(counts[1])})

    totals = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(run, "bucket long, target long, corpus long")
                  .groupBy("bucket").agg(F.sum("target"), F.sum("corpus")))
    counts = np.zeros((2, buckets), np.int64)
    for bucket, target, corpus in totals.collect():
        counts[:, bucket] = target, corpus
    return counts


def importance_weights(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_grams`` and ``log_weight``: the mean log ratio per n-gram times its root count.

    Dividing by the root of the count keeps long texts from deciding by their length alone.
    Texts without words have weight zero in logarithms.
    """
    shares = (counts + 1) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    sent = docs.sparkSession.sparkContext.broadcast(np.log(shares[0] / shares[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = sent.value
        for batch in slices(batches):
            grams = [hashed_grams(text, len(ratios)) for text in texts(batch)]
            weights = [float(ratios[found].sum()) / max(1, len(found)) ** 0.5 for found in grams]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "n_grams": pa.array([len(found) for found in grams], pa.int64()),
                                   "log_weight": pa.array(weights, pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_grams long, log_weight double")


def top_threshold(values: DataFrame, column: str, count: int) -> float | None:
    """The ``count``-th largest value, found by narrowing histograms instead of a global sort."""
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if count <= 0 or not total:
        return None
    inside, above = F.lit(True), 0
    while total > BOUNDARY_ROWS and low < high:
        width = (high - low) / 1024
        if not low + width > low:
            break
        place = F.least(F.lit(1023), F.floor((F.col(column) - low) / width)).cast("int")
        found = (values.where(inside).groupBy(place.alias("place"))
                       .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                       .orderBy(F.desc("place")).collect())
        for row in found:
            if above + row["n"] >= count:
                low, high, total = row["low"], row["high"], row["n"]
                break
            above += row["n"]
        inside = F.col(column).between(low, high)
    if low == high:
        return low
    boundary = values.where(inside).select(column).orderBy(F.desc(column)).limit(count - above)
    return boundary.agg(F.min(column)).first()[0]


def resample(weights: DataFrame, share: float = KEPT_SHARE, seed: int = 42) -> DataFrame:
    """Add ``draw`` (log weight plus Gumbel noise) and ``selected`` for the largest draws.

    The noise follows from ``doc_id`` and the seed, so a repeated run draws the same documents.
    Rows that tie with the last one selected are selected too.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    threshold = top_threshold(drawn, "draw", round(share * drawn.count()))
    selected = F.lit(False) if threshold is None else F.col("draw") >= threshold
    return drawn.withColumn("selected", selected)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its importance for a corpus of good documents, and whether it is drawn."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1")
    checkpoint_root(spark)
    return resample(importance_weights(docs, gram_counts(docs, good)).checkpoint())
