"""Approximate nearest neighbours from balanced posting lists.

Clusters of a bounded sample are split until they are small, which gives lists of even length.
Every vector is stored in its nearest list; one near a border is stored in the lists across it
too.  The lists' centroids form a small in-memory graph.  A query walks it to the closest
centroids, keeps those whose distance is within a ratio of the nearest, and compares itself
with all vectors of these lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.batches import slices
from shopstar.session import checkpoint_root

NEIGHBOURS = 5
#: Vectors, chosen by a hash, that the lists are laid out from.
SAMPLE_VECTORS = 20_000
#: Sampled vectors in a list, at most.
SAMPLE_PER_LIST = 256
LINKS = 16
STORE_RATIO, STORE_LISTS = 1.1, 4
SEARCH_RATIO, SEARCH_LISTS = 1.5, 48
#: Queries that an exact search sends to the tasks at a time.
QUERIES_AT_ONCE = 4096


class Centroids(NamedTuple):
    """Unit centroids, their nearest others, the order in which walks start, and sampled vectors in each."""

    vectors: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    sizes: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, per_list: int = SAMPLE_PER_LIST, seed: int = 42) -> Centroids:
    """Split clusters by k-means until none holds more than ``per_list`` distinct vectors."""
    random = np.random.default_rng(seed)
    waiting, found, held = [_unit(np.unique(sample, axis=0))], [], []
    while waiting:
        members = waiting.pop()
        if len(members) <= per_list:
            found.append(members.mean(axis=0))
            held.append(len(members))
            continue
        count = min(16, -(-len(members) // per_list) + 1)
        centres = members[random.choice(len(members), count, replace=False)]
        for _ in range(8):
            nearest = (members @ centres.T).argmax(axis=1)
            centres = np.stack([members[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                                for i in range(count)])
        sizes = np.bincount(nearest, minlength=count)
        if sizes.max() == len(members):
            nearest = np.arange(len(members)) % count
        waiting += [members[nearest == i] for i in range(count) if (nearest == i).any()]
    vectors = np.stack(found)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.where(lengths > 0, lengths, 1)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    links = np.argsort(-near, axis=1)[:, : min(LINKS, max(1, len(vectors) - 1))]
    # A few random links per centroid keep the graph in one piece.
    links = np.concatenate([links, random.integers(0, len(vectors), (len(vectors), 4))], axis=1)
    return Centroids(vectors, links, random.permutation(len(vectors)), np.array(held))


def nearest_lists(queries: np.ndarray, centroids: Centroids, count: int) -> tuple[np.ndarray, np.ndarray]:
    """About the ``count`` nearest lists of each query, nearest first, and their distances.

    A walk keeps the best lists seen so far in view, and ends when all of them were visited.
    """
    view = min(count + 12, len(centroids.vectors))
    vectors, links, entries = centroids.vectors, centroids.links, centroids.entries[:view]
    rows = np.arange(len(queries))[:, None]
    seen = np.tile(entries, (len(queries), 1))
    near = queries @ vectors[entries].T
    done = np.zeros(seen.shape, bool)
    while not done.all():
        step = np.where(done, -3, near).argmax(axis=1)[:, None]
        others = links[seen[rows, step][:, 0]]
        done[rows, step] = True
        score = np.einsum("qld,qd->ql", vectors[others], queries)
        # A list already in view, or named twice, is not new.
        known = (others[:, :, None] == seen[:, None, :]).any(axis=2)
        order = np.argsort(others, axis=1, kind="stable")
        ordered = np.take_along_axis(others, order, axis=1)
        twice = np.zeros(others.shape, bool)
        np.put_along_axis(twice, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
        score = np.where(known | twice, -3, score)
        seen, near = np.concatenate([seen, others], axis=1), np.concatenate([near, score], axis=1)
        done = np.concatenate([done, score == -3], axis=1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :view]
        seen, near, done = (np.take_along_axis(x, best, axis=1) for x in (seen, near, done))
    return seen[:, :count], np.sqrt(np.maximum(0, 2 - 2 * near[:, :count]))


def _usable(vector: str = "embedding") -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _assign(centroids_sent, ratio: float, most: int, needed: int = 1):
    """One row per vector and list.

    Lists are kept by their distance against that of the first one that, with all nearer ones,
    held ``needed`` sampled vectors.  A vector far from all others thus looks beyond its own list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            vectors = np.array(batch.column("embedding").to_pylist(), np.float64)
            if not len(vectors):
                continue
            lists, distances = nearest_lists(_unit(vectors), centroids_sent.value, most)
            enough = (np.cumsum(centroids_sent.value.sizes[lists], axis=1) >= needed).argmax(axis=1)[:, None]
            chosen = distances <= ratio * np.take_along_axis(distances, enough, axis=1) + 1e-9
            rows, places = np.nonzero(chosen)
            yield pa.record_batch({"list_id": pa.array(lists[rows, places].astype(np.int32)),
                                   "vec_id": batch.column("vec_id").take(pa.array(rows)),
                                   "embedding": batch.column("embedding").take(pa.array(rows))})
    return run


def _scan(queries_sent, count: int):
    """The nearest vectors to each query in every stretch of all vectors."""
    compare = _compare(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            yield from compare(pa.Table.from_batches([batch]), queries_sent.value).to_batches()
    return run


def _compare_with_all(stored: DataFrame, queries: DataFrame, count: int) -> DataFrame | None:
    """An exact search for (``vec_id``, ``embedding``) queries, some thousand at a time."""
    queries = queries.select("vec_id", "embedding").checkpoint()
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        sent = stored.sparkSession.sparkContext.broadcast(some)
        part = stored.mapInArrow(_scan(sent, count), "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    return found


def _compare(count: int):
    """The nearest vectors of a list to each query that searches it."""
    def run(stored: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if stored.num_rows and queries.num_rows:
            ids = stored.column("vec_id").to_numpy()
            vectors = np.array(stored.column("embedding").to_pylist(), np.float64)
            lengths = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
            for query_id, query in zip(queries.column("vec_id").to_pylist(), queries.column("embedding").to_pylist()):
                query = np.array(query, np.float64)
                # Summed row by row, so equal vectors have equal scores.
                score = np.einsum("nd,d->n", vectors, query) / (lengths * np.sqrt(np.einsum("d,d->", query, query)))
                best = np.lexsort((ids, -score))[:count]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[best].tolist()
                found["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()),
                         "vec_id": pa.array(found["vec_id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS,
                    exact: bool = False) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's nearest vectors.

    Queries are the rows where ``is_query`` holds; their own ``vec_id`` is no candidate.
    Ties go to the smaller id.  Vectors that are NULL or zero, hold NULL or non-finite
    components, have no id or another length than most take no part.  Of equal vectors only
    those with the smallest ids can be among the nearest, so the others are not stored, and
    equal queries are searched once.

    Queries whose lists hold too few vectors are compared with all.  With ``exact``, every query is.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
                     .where(_usable() & F.col("vec_id").isNotNull()))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], empty)
    checkpoint_root(spark)
    usable = usable.where(F.size("embedding") == length["n"])
    sample = (usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id")
                    .limit(SAMPLE_VECTORS).toArrow().column("embedding").to_pylist())
    centroids = spark.sparkContext.broadcast(balanced_centroids(np.array(sample, np.float64)))

    among_equals = Window.partitionBy("embedding").orderBy("vec_id")
    stored = (usable.select("vec_id", "embedding").distinct()
                    .withColumn("place", F.row_number().over(among_equals))
                    .where(F.col("place") <= neighbours + 1).select("vec_id", "embedding"))
    queries = usable.where("is_query").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    kind = "list_id int, vec_id long, embedding array<float>"
    in_lists = stored.mapInArrow(_assign(centroids, STORE_RATIO, STORE_LISTS), kind)
    searching = (queries.select("vec_id", "embedding")
                        .mapInArrow(_assign(centroids, SEARCH_RATIO, SEARCH_LISTS, 4 * neighbours), kind))
    if exact:
        found, short = None, queries
    else:
        found = (in_lists.groupBy("list_id").cogroup(searching.groupBy("list_id"))
                         .applyInArrow(_compare(neighbours + 1), "query_id long, vec_id long, score double")
                         .distinct().checkpoint())
        answered = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > neighbours)
        short = queries.join(answered.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti")
    more = _compare_with_all(stored, short, neighbours + 1)
    if more is not None:
        found = more if found is None else found.union(more).distinct()
    if found is None:
        return spark.createDataFrame([], empty)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = (found.withColumn("place", F.row_number().over(nearest_first))
                  .where(F.col("place") <= neighbours + 1)
                  .select(F.col("query_id").alias("searched"), "vec_id", "score"))
    named = (usable.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
                   .join(queries.withColumnRenamed("vec_id", "searched"), "embedding")
                   .select("query_id", "searched"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (named.join(found, "searched").where("query_id <> vec_id")
                 .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
