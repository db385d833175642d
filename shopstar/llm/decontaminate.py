"""Find benchmark passages in documents with Wu-Manber search over words.

Each run of ``window`` words of a benchmark item is a pattern; an item of fewer words is one
pattern.  A table tells, for the two words at the end of the current stretch, how far the
search may jump without missing a pattern.  Where it may not jump, the patterns that end in
these words are compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import slices, texts
from shopstar.session import checkpoint_root

WINDOW = 10
#: Benchmark text searched for in one pass.  Its tables take about 100 times as much memory in
#: every worker; a larger benchmark takes several passes.
BYTES_PER_PASS = 2 << 20

#: Runs of ASCII digits, ASCII letters and non-ASCII characters, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


class PatternSearch:
    """Patterns of one length: jump distances by word pair, and patterns by their last words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block : end]
                self.jumps[pair] = min(self.jumps.get(pair, length), length - end)
            self.ending.setdefault(words[-self.block :], []).append((words, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of each occurrence."""
        length, block, jumps = self.length, self.block, self.jumps
        furthest = length - block + 1
        end, total = length, len(words)
        while end <= total:
            last = tuple(words[end - block : end])
            jump = jumps.get(last, furthest)
            if jump:
                end += jump
                continue
            start = end - length
            for pattern, items in self.ending[last]:
                if words[start] == pattern[0] and tuple(words[start:end]) == pattern:
                    yield start, items
            end += 1


def compile_patterns(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSearch]:
    """Searches for (item id, text) pairs, one for each pattern length."""
    lengths: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            found = lengths.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set())
            if item_id is not None:
                found.add(item_id)
    return [PatternSearch(length, patterns) for length, patterns in sorted(lengths.items())]


def _search(searches_sent, last_pass: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = searches_sent.value
        for batch in slices(batches):
            n_words, hits, ids = [], [], []
            earlier = zip(batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist())
            for text, (hit, items) in zip(texts(batch), earlier):
                words, hit, items = words_of(text), set(hit), set(items)
                for search in searches:
                    for start, found in search.find(words):
                        hit.update(range(start, start + search.length))
                        items |= found
                n_words.append(len(words))
                hits.append(sorted(hit))
                ids.append(sorted(items))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "text": pa.nulls(len(ids), pa.string()) if last_pass else batch.column("text"),
                "n_words": pa.array(n_words, pa.int64()),
                "hit_words": pa.array(hits, pa.list_(pa.int32())),
                "item_ids": pa.array(ids, pa.list_(pa.string()))})
    return run


def _searches(benchmark: DataFrame, window: int) -> Iterator[tuple[list[PatternSearch], bool]]:
    """Searches for one part of the benchmark after the other, and whether it is the last."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text IS NOT NULL")
    size = items.agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0
    passes = int(size // BYTES_PER_PASS) + 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        yield compile_patterns([tuple(row) for row in part.collect()], window), number == passes - 1


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows, with all their columns, whose text holds no passage of the benchmark."""
    def clean(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words = map(words_of, texts(batch))
                yield batch.filter(pa.array([not any(next(search.find(w), None) for search in sent.value)
                                             for w in words], pa.bool_()))
        return run

    for searches, last_pass in _searches(benchmark, window):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(searches)), docs.schema)
        if not last_pass:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
    return docs


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` of every document.

    ``hit_words`` are the positions of words inside any benchmark passage, ``item_ids`` the
    items found, as sorted text.  NULL texts have no words.  Items whose id is NULL mark words
    but name no item.  Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read.
    """
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("item_ids"))
    for searches, last_pass in _searches(benchmark, window):
        sent = docs.sparkSession.sparkContext.broadcast(searches)
        found = found.mapInArrow(_search(sent, last_pass),
                                 "doc_id long, text string, n_words long, hit_words array<int>, item_ids array<string>")
        if not last_pass:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
    return found.drop("text")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words that repeat a passage of the benchmark, and the items concerned."""
    found = find_benchmark_text(spark.read.parquet(f"{tables}/documents.parquet"),
                                spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
