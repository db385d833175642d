"""Hard negatives: vectors of another label that score almost as high as a true match.

Vectors are scored by exact whole-number inner products.  Several candidates share one wide
number per component: each one's value, made non-negative, fills a field of bits broad enough for
the whole sum.  One multiplication per anchor component then serves all of them, and their scores
are cut out of the fields at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import run_starts, slices
from shopstar.session import scratch_folder

SCALE = 256
#: Scaled components up to this size have scores that fit in 64 bits, for up to 128 of them.
LARGEST = 1 << 28
#: Anchors sent to the tasks at a time, and handled against this many candidates at once.
ANCHORS_AT_ONCE = 8192
ANCHORS_IN_STEP, CANDIDATES_IN_STEP = 256, 2048
#: Whole numbers up to 2 ** 53 are exact in double precision.
EXACT_BITS = 53
_NO_SCORE, _NO_ID = -(2**63 - 1), 2**63 - 1
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
           "negative_score long")


class Wanted(NamedTuple):
    """Lists to fill: for each the anchor's place, the range of scores, and whether labels agree."""

    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool


def packed_scores(anchors: np.ndarray, candidates: np.ndarray,
                  rows: int = ANCHORS_IN_STEP) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of whole-number vectors for ``rows`` anchors at a time, with the first's place."""
    least_a, least_c = int(anchors.min()), int(candidates.min())
    a, c = anchors - least_a, candidates - least_c
    bits = max(1, (a.shape[1] * int(a.max()) * int(c.max())).bit_length())
    fields, kind = EXACT_BITS // bits, np.float64
    if not fields:
        # Too wide for a double: Python's own numbers have room for any field.
        fields, kind = 4, object
    width = -(-len(c) // fields)
    parts = np.zeros((fields * width, c.shape[1]), np.int64 if kind is np.float64 else object)
    parts[: len(c)] = c
    packed = sum(part * (1 << bits * field) for field, part in enumerate(parts.reshape(fields, width, -1)))
    packed = packed.T.astype(kind)
    rest = least_a * c.sum(axis=1) + a.shape[1] * least_a * least_c
    for start in range(0, len(a), rows):
        some = a[start : start + rows]
        wide = some.astype(kind) @ packed
        if kind is np.float64:
            wide = wide.astype(np.int64)
        scores = np.concatenate([wide >> bits * field & (1 << bits) - 1 for field in range(fields)], axis=1)
        scores = scores[:, : len(c)] + (least_c * some.sum(axis=1)[:, None] + rest)
        yield start, scores.astype(np.int64)


def _keep_best(lists: np.ndarray, scores: np.ndarray, ids: np.ndarray,
               keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``keep`` entries of each list by falling score, then by id."""
    order = np.lexsort((ids, -scores, lists))
    lists = lists[order]
    starts = run_starts(lists)
    place = np.arange(len(lists)) - np.repeat(starts, np.diff(np.append(starts, len(lists))))
    return lists[place < keep], scores[order][place < keep], ids[order][place < keep]


def _fill_lists(sent, keep: int):
    """Each task fills the wanted lists from its own rows and returns them once, at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, wanted = sent.value
        best = (np.zeros(0, np.int64),) * 3
        least = wanted.least.copy()
        for batch in slices(batches, CANDIDATES_IN_STEP):
            if not batch.num_rows:
                continue
            vec_ids, vec_labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            found = [best]
            for start, scores in packed_scores(anchors, _vectors(batch)):
                some = slice(*np.searchsorted(wanted.anchor, [start, start + len(scores)]))
                places = wanted.anchor[some]
                scores = scores[places - start]
                fits = (scores >= least[some, None]) & (scores <= wanted.most[some, None])
                fits &= (labels[places, None] == vec_labels) == wanted.same_label
                fits &= ids[places, None] != vec_ids
                lists, columns = np.nonzero(fits)
                found.append((lists + some.start, scores[lists, columns], vec_ids[columns]))
            best = _keep_best(*map(np.concatenate, zip(*found)), keep)
            # A full list takes no lower score than its last one.
            full, count = np.unique(best[0], return_counts=True)
            ends = np.cumsum(count) - 1
            least[full[count == keep]] = best[1][ends[count == keep]]
        yield pa.record_batch({"list": pa.array(best[0]), "score": pa.array(best[1]), "vec_id": pa.array(best[2])})
    return run


def _vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Whole-number components: the integer part, rounded down, of ``SCALE`` times each one."""
    column = batch.column("embedding")
    values = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return np.floor(values.to_numpy().astype(np.float64) * SCALE).astype(np.int64).reshape(batch.num_rows, -1)


def _best_lists(rows: DataFrame, anchors: tuple, wanted: Wanted, keep: int) -> DataFrame:
    """``list``, ``rank``, ``vec_id`` and ``score`` of the best rows for each wanted list."""
    sent = rows.sparkSession.sparkContext.broadcast((*anchors, wanted))
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(_fill_lists(sent, keep), "list long, score long, vec_id long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Given (vec_id, embedding, label), an anchor's positives are the other rows of its label with
    the highest scores.  A positive's negatives are the best rows of other labels that score at
    least ``least_percent`` of the positive's score and at most as much.  Equal scores are ordered
    by ``vec_id``.  Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, with NULL, non-finite or very large components, or with
    another number of components than most rows take no part.  A row never matches its own id.  An
    anchor id that repeats is used once, with its smallest label; other repeated rows all count.

    Anchors are compared with all rows, some thousand at a time, so no task holds more of them.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                           F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"))
                   .where(F.coalesce(fits, F.lit(False)) & (F.size("embedding") > 0))
                   .where("vec_id IS NOT NULL AND label IS NOT NULL"))
    usual = (rows.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"))
                 .orderBy(F.desc("rows"), "n").first())
    if usual is None or not usual["anchors"]:
        return spark.createDataFrame([], _RESULT)
    rows = rows.where(F.size("embedding") == usual["n"])
    first = F.min(F.struct("label", "embedding")).alias("row")
    anchors = (rows.where("is_anchor").groupBy("vec_id").agg(first)
                   .select("vec_id", "row.label", "row.embedding"))
    rows = rows.select("vec_id", "embedding", "label")
    blocks = -(-usual["anchors"] // ANCHORS_AT_ONCE)
    folder = scratch_folder(spark, "negatives")
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not chosen.num_rows:
            continue
        ids, labels = (chosen.column(c).to_numpy() for c in ("vec_id", "label"))
        sent = ids, labels, _vectors(chosen)
        everything = Wanted(np.arange(len(ids)), np.full(len(ids), _NO_SCORE), np.full(len(ids), _NO_ID), True)
        matches = _best_lists(rows, sent, everything, positives).orderBy("list", "rank").toArrow()
        anchor, positive, score = (matches.column(c).to_numpy() for c in ("list", "vec_id", "score"))
        # Rounded up in Python's numbers, which have room for the product.
        least = np.array([-(-least_percent * s // 100) for s in score.tolist()], np.int64)
        found = _best_lists(rows, sent, Wanted(anchor, least, score, False), negatives)
        pairs = spark.createDataFrame(pa.table({"list": np.arange(len(anchor)), "anchor_id": ids[anchor],
                                                "positive_id": positive, "positive_score": score}))
        (found.join(pairs, "list")
              .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                      "positive_score", F.col("score").alias("negative_score"))
              .write.mode("append").parquet(folder))
    return spark.read.schema(_RESULT).parquet(folder)


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth embedding of a folder of tables."""
    return mine_hard_negatives(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
