"""Near-duplicate documents by SimHash fingerprints at a small Hamming distance.

A fingerprint sums up the hashes of a text's word shingles, so similar texts differ in few of
its 64 bits.  Equal fingerprints are merged first.  The others are dealt out by parts of their
bits: of ``max_bits + 2`` blocks, two at least are equal in any pair sought.  Inside each group
a binary trie over the sorted fingerprints is joined with itself: node pairs go down together,
adding up the bits in which they differ, and are dropped once these exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import run_starts, slices, texts
from shopstar.llm.components import connected_components
from shopstar.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles and node pairs handled in one array operation.
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    width = min(shingle_words, len(words))
    lasts = (ends[width - 1 :] - 1).tolist()
    starts = [0, *ends[: len(lasts) - 1].tolist()]
    joined = b" ".join(words)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(lasts), SHINGLES_AT_ONCE):
        chosen = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[chosen], lasts[chosen])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(lasts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts(batch)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "fingerprint": pa.array(found.view(np.int64))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Positions of values of one group that differ in ``max_bits`` bits at most.

    ``values`` are distinct within a group and sorted by group, then value.  A trie node is a
    range of positions that agree in all higher bits.
    """
    starts = run_starts(groups)
    ends = np.append(starts[1:], len(values))
    several = ends - starts > 1
    nodes = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, several]
    stack = [(63, nodes)]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, half:]), (bit, nodes[:, :half])]
            continue
        a, a_end, b, b_end, _ = nodes
        leaves = (a_end - a == 1) & (b_end - b == 1)
        pairs = nodes[:, leaves & (a != b)][[0, 2]]
        yield pairs[:, np.bitwise_count(values[pairs[0]] ^ values[pairs[1]]) <= max_bits]
        a, a_end, b, b_end, differing = nodes[:, ~leaves]
        if not len(a):
            continue
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = np.concatenate([
            np.stack([a, a_one, b, b_one, differing]),
            np.stack([a_one, a_end, b_one, b_end, differing]),
            np.stack([a, a_one, b_one, b_end, differing + 1]),
            np.stack([a_one, a_end, b, b_one, differing + 1])[:, other],
        ], axis=1)
        alive = ((children[0] < children[1]) & (children[2] < children[3])
                 & (children[4] <= max_bits))
        stack.append((bit - 1, children[:, alive]))


def _linked(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each value that is not the first of its component within its group."""
    first = np.arange(len(values))
    for pairs in close_pairs(values, groups, max_bits):
        a, b = np.concatenate([pairs, np.stack([np.arange(len(first)), first])], axis=1)
        while True:
            low = np.minimum(first[a], first[b])
            if (first[a] == low).all() and (first[b] == low).all():
                break
            np.minimum.at(first, a, low)
            np.minimum.at(first, b, low)
            first = first[first]
    linked = first != np.arange(len(first))
    return values[linked], values[first[linked]]


def _join_groups(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; the last group of a batch waits for the next one."""
        waiting = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is None:
                whole = waiting
            else:
                rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False)
                                 for c in ("bits", "fingerprint")])
                rows = np.concatenate([waiting, rows], axis=1)
                cut = run_starts(rows[0])[-1] if rows.shape[1] else 0
                whole, waiting = rows[:, :cut], rows[:, cut:]
            if not whole.shape[1]:
                continue
            groups, values = whole[0], whole[1].view(np.uint64)
            run_no = np.cumsum(np.concatenate(([0], groups[1:] != groups[:-1])))
            order = np.lexsort((values, run_no))
            a, b = _linked(values[order], run_no[order], max_bits)
            yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _shared_blocks(max_bits: int) -> Column:
    """For each choice of two blocks, the number of the choice and those blocks' bits."""
    count = max_bits + 2
    cuts = [64 * i // count for i in range(count + 1)]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]
    block = [F.shiftrightunsigned("fingerprint", cut).bitwiseAND((1 << width) - 1)
             for cut, width in zip(cuts, widths)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(count), 2)):
        bits = F.shiftleft(block[i], widths[j]).bitwiseOR(block[j])
        keys.append(bits.bitwiseOR(F.lit(number << 2 * max(widths))))
    return F.array(*keys)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other.

    Links that follow from others of their group may be left out.
    """
    rows = distinct.select("fingerprint", F.explode(_shared_blocks(max_bits)).alias("bits"))
    return (rows.repartition("bits").sortWithinPartitions("bits")
                .mapInArrow(_join_groups(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id among the documents that chains of close fingerprints
    reach.  Texts without words, NULL included, have the fingerprint zero and are linked like
    any other.  Rows with a NULL id take part; the id of a component of such rows only is NULL.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle_words).checkpoint()
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(first.select("fingerprint"), max_bits))
    members = (first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("fingerprint", "component_id")
    return (found.join(named, "fingerprint")
                 .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
