"""Pack documents into few sequences by vector best-fit over piece lengths.

A piece takes up tokens, one document slot and attention cost (the square of its length), so
pieces of equal length are alike.  Packing therefore works on the count of pieces per length:
it fills one sequence at a time with the length that fits best, under every capacity, and
repeats that filling as often as the counts allow.  This plan has a bounded size however many
documents there are.  Each piece then finds its place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import slices
from shopstar.llm.encoding import END_ID, byte_bpe_file, word_encoder
from shopstar.session import scratch_folder

SEQUENCE_TOKENS = 1024
#: Words whose ids a worker remembers.
WORDS_REMEMBERED = 750_000

_END = np.array([END_ID], "<u4").tobytes()


class Capacity(NamedTuple):
    """What one sequence can hold; ``None`` leaves a capacity out."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None


class Filling(NamedTuple):
    """The same lengths side by side in ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def _fill(counts: np.ndarray, capacity: np.ndarray, rule: str) -> list[int]:
    """Lengths for one sequence, the longest piece left first."""
    lengths = np.arange(len(counts))
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(float)
    left, counts, chosen = capacity.copy(), counts.copy(), []
    best = int(np.flatnonzero(counts)[-1])
    while best:
        chosen.append(best)
        counts[best] -= 1
        left -= needs[:, best]
        fits = np.flatnonzero((counts > 0) & (needs <= left[:, None]).all(axis=0))
        if not len(fits):
            break
        share, room = needs[:, fits] / capacity[:, None], (left / capacity)[:, None]
        score = (share * room).sum(axis=0) if rule == "dot" else -((room - share) ** 2).sum(axis=0)
        best = int(fits[len(fits) - 1 - np.argmax(score[::-1])])
    return chosen


def plan_fillings(counts: dict[int, int], capacity: Capacity = Capacity()) -> list[Filling]:
    """Fillings that use up ``counts`` pieces of each length.

    Both ways of choosing, by weighted dot product and by the norm of what stays free, are
    tried; the one with fewer sequences is returned.
    """
    size = capacity.tokens
    limits = np.array([size, capacity.documents or size, capacity.attention or size**2], float)
    if limits[2] < size**2 and any(length**2 > limits[2] for length in counts):
        raise ValueError("a piece alone exceeds the attention capacity")
    plans = []
    for rule in ("dot", "norm"):
        left = np.zeros(size + 1, np.int64)
        for length, count in counts.items():
            left[length] = count
        plan = []
        while left.any():
            chosen = _fill(left, limits, rule)
            used = np.bincount(chosen, minlength=size + 1)
            repeats = int((left[used > 0] // used[used > 0]).min())
            left -= used * repeats
            plan.append(Filling(tuple(chosen), repeats))
        plans.append(plan)
    return min(plans, key=lambda plan: sum(filling.repeats for filling in plan))


def _slots(plan: list[Filling]) -> list[tuple[int, ...]]:
    """For each length, which ranks go to which sequences and offset."""
    rows, given, sequence = [], {}, 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            first = given.get(length, 0)
            rows.append((length, first, first + repeats, sequence - first, offset))
            given[length] = first + repeats
            offset += length
        sequence += repeats
    return rows


def _cut(tokenizer_file: str, size: int):
    """Pieces of each document and their ranks among the task's pieces of equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer_file, WORDS_REMEMBERED), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids += _END
                total = len(ids) // 4
                start, end = 0, total % size or size
                for piece in range(-(-total // size)):
                    length = end - start
                    rows.append((doc, piece, start, length, zlib.crc32(ids[start * 4 : end * 4]),
                                 task, seen[length]))
                    seen[length] += 1
                    start, end = end, end + size
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "rank")
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = zip(*rows) if rows else ([] for _ in names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Where each piece of each document goes.

    A document is its ids and an end id.  Only documents over the token capacity are cut, into
    full pieces after a first one with the rest.  Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  NULL texts are empty; rows with
    NULL or equal ids are packed like any other.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "pieces")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
         .mapInArrow(_cut(tokenizer_file, capacity.tokens),
                     "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")
         .write.parquet(folder))
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = per_task.selectExpr(
        "length", "task", "coalesce(sum(n) OVER (PARTITION BY length ORDER BY task "
                          "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier")
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(plan_fillings(counts, capacity)),
        "slot_length long, first long, last long, shift long, offset long")
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    # One row per length and filling: bounded by the token capacity, not by the documents.
    return (ranked.join(F.broadcast(slots), F.expr("length = slot_length AND rank >= first AND rank < last"))
                  .select("doc_id", "piece", "start", "length", "ids_crc32",
                          (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), byte_bpe_file(tokenizer_dir))
