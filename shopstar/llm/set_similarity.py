"""Near-duplicate documents: a similarity join of their shingle sets along chosen paths.

Each document's set of word shingles is summed up by the smallest shingles under many hash orders.
A tree starts with all sets in one node.  A node picks one or two of the orders at random and
deals its sets out to child nodes by their smallest shingle there, so similar sets tend to stay
together while others part.  Small nodes are compared exhaustively; in large ones, sets much like
the first are settled at once and the others go down.  Several trees that pick independently make
a missed pair unlikely.

This only suggests groups of sets that may be similar.  Links are then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import row_key, run_starts, slices, texts
from shopstar.llm.components import connected_components
from shopstar.session import checkpoint_root

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
TREES = 10
#: Hash orders.  The share that two sets agree on estimates their similarity.
ORDERS = 128
#: How far an estimate may lie below the similarity sought: over five standard deviations.
SLACK = 0.17
#: Sets this much like a node's first one need no other partner in it.
SETTLED = 0.96
#: Sets in a node that are compared exhaustively.
SMALL_NODE = 4096
#: Documents that one task compares with a group's first, and with each other.
BESIDE_FIRST, BLOCK = 2000, 256
_HASHES_AT_ONCE = 4096
_FACTORS = np.random.default_rng(42).integers(0, 1 << 63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    lasts = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    starts = [0, *ends[: len(lasts) - 1].tolist()]
    joined = b" ".join(words)
    return np.unique(np.fromiter((xxh64_intdigest(joined[a:b]) for a, b in zip(starts, lasts)), np.uint64, len(lasts)))


def smallest_shingles(shingles: np.ndarray) -> np.ndarray:
    """For each hash order, 32 bits of the lowest place, which name the shingle that has it."""
    lowest = np.full(ORDERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _HASHES_AT_ONCE):
        places = _FACTORS[:, None] * shingles[start : start + _HASHES_AT_ONCE]
        lowest = np.minimum(lowest, places.min(axis=1))
    return lowest.astype(np.uint32)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in slices(batches):
            sizes, names, sketches = [], [], []
            for text in texts(batch):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                names.append(xxh64_intdigest(shingles.tobytes()))
                sketches.append(smallest_shingles(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                                   "n_shingles": pa.array(sizes, pa.int64()),
                                   "set_id": pa.array(np.array(names, np.uint64).view(np.int64)),
                                   "sketch": pa.array(sketches, pa.binary())})
    return run


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that nodes can draw from them as from a random source."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def child_nodes(nodes: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of each row's node and the rows' places; 1 / similarity of them on average."""
    drawn = _mix(nodes)
    order = (drawn % np.uint64(ORDERS)).astype(np.int64)
    other = (order + 1 + (_mix(drawn) % np.uint64(ORDERS - 1)).astype(np.int64)) % ORDERS
    twice = np.flatnonzero((drawn >> np.uint64(40)) / (1 << 24) < 1 / similarity - 1)
    places = np.concatenate([np.arange(len(nodes)), twice])
    order = np.concatenate([order, other[twice]])
    token = sketches[places, order].astype(np.uint64) | order.astype(np.uint64) << np.uint64(32)
    return _mix(nodes[places] ^ _mix(token)), places


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, ORDERS)


def _plant_trees(trees: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            sketches = _matrix(batch.column("sketch"))
            for tree in range(trees):
                nodes, places = child_nodes(np.full(len(sketches), tree, np.uint64), sketches, similarity)
                yield pa.record_batch({"node": pa.array(nodes.view(np.int64)),
                                       "set_id": batch.column("set_id").take(pa.array(places))})
    return run


def _settle(similarity: float):
    """Link rows with their node's first set, and send those unlike it to child nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            if not batch.num_rows:
                continue
            sketches = _matrix(batch.column("sketch"))
            alike = (sketches == _matrix(batch.column("first_sketch"))).mean(axis=1)
            names, firsts, nodes = (batch.column(c).to_numpy() for c in ("set_id", "first", "node"))
            near = alike >= similarity - SLACK
            down = np.flatnonzero(alike < SETTLED)
            children, places = child_nodes(nodes[down].view(np.uint64), sketches[down], similarity)
            yield pa.record_batch({
                "is_link": pa.array(np.arange(near.sum() + len(children)) < near.sum()),
                "node": pa.array(np.concatenate([firsts[near], children.view(np.int64)])),
                "set_id": pa.array(np.concatenate([names[near], names[down][places]]))})
    return run


def alike_groups(sketches: np.ndarray, least: float) -> np.ndarray:
    """For each row the first one that chains of similar rows reach."""
    first = np.arange(len(sketches))
    for start in range(0, len(sketches), 32):
        some = sketches[start : start + 32]
        alike = np.count_nonzero(some[:, None] == sketches[None, start:], axis=2) >= least * ORDERS
        for row in alike:
            groups = np.unique(first[start:][row])
            if len(groups) > 1:
                first[np.isin(first, groups)] = groups[0]
    return first


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in their first ``keys`` columns, from rows sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        starts = np.unique(np.concatenate([run_starts(column) for column in columns])).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            key = tuple(column[start] for column in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            last = key
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _compare_small(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 1):
            names = rows.column("set_id").to_numpy()
            first = alike_groups(_matrix(rows.column("sketch")), similarity - SLACK)
            linked = first != np.arange(len(first))
            yield pa.record_batch({"a": pa.array(names[linked]), "b": pa.array(names[first[linked]])})
    return run


def suggested_links(sets: DataFrame, similarity: float, trees: int = TREES,
                    small_node: int = SMALL_NODE) -> DataFrame:
    """Links ``a``, ``b`` that join sets (``set_id``, ``sketch``) which seem similar enough."""
    rows = sets.mapInArrow(_plant_trees(trees, similarity), "node long, set_id long").checkpoint()
    small, links = [], []
    while True:
        nodes = (rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first"),
                                          F.bit_xor(F.xxhash64("set_id")).alias("members")).where("n > 1"))
        # Trees often agree on a node's sets; comparing them once is enough.
        once = nodes.where(F.col("n") <= small_node).groupBy("members", "n").agg(F.min("node").alias("node"))
        small.append(rows.join(once.select("node"), "node"))
        large = nodes.where(F.col("n") > small_node).select("node", "first")
        if large.isEmpty():
            break
        first = sets.select(F.col("set_id").alias("first"), F.col("sketch").alias("first_sketch"))
        found = (rows.join(large.join(first, "first"), "node").join(sets, "set_id")
                     .select("node", "set_id", "first", "sketch", "first_sketch")
                     .mapInArrow(_settle(similarity), "is_link boolean, node long, set_id long").checkpoint())
        links.append(found.where("is_link AND node <> set_id").select(F.col("node").alias("a"), F.col("set_id").alias("b")))
        rows = found.where("NOT is_link").select("node", "set_id")
    members = small[0]
    for more in small[1:]:
        members = members.union(more)
    found = (members.join(sets, "set_id").select("node", "set_id", "sketch")
                    .repartition("node").sortWithinPartitions("node")
                    .mapInArrow(_compare_small(similarity), "a long, b long"))
    for more in links:
        found = found.union(more)
    return found


def _compare_with_first(width: int):
    """Shared and united shingles of each document and its group's first, which comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, None
        for batch in slices(batches):
            found = []
            for root, part, name, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                shingles = shingle_set(text, width)
                if (root, part) != group:
                    group, first = (root, part), shingles
                if name != root:
                    both = len(np.intersect1d(first, shingles, assume_unique=True))
                    found.append((root, name, both, len(first) + len(shingles) - both))
            columns = list(zip(*found)) or [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["root", "set_id", "both", "either"])
    return run


def _compare_block(width: int, least_percent: int):
    """Links among documents of one or two blocks of a group, of which some are not linked yet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, 3):
            names, distance = rows.column("set_id").to_numpy(), rows.column("distance").to_numpy()
            linked = rows.column("linked").to_numpy()
            sets = [shingle_set(text, width) for text in rows.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            first = np.arange(len(sets))
            first[linked] = np.flatnonzero(linked)[0] if linked.any() else 0
            found = []
            for at in np.flatnonzero(~linked).tolist():
                # Similar sets have similar sizes and similar distances from the group's first.
                near = np.abs(distance - distance[at]) <= 1 - least_percent / 100 + 1e-9
                near &= 100 * np.minimum(sizes, sizes[at]) >= least_percent * np.maximum(sizes, sizes[at])
                near[at] = False
                for other in np.flatnonzero(near).tolist():
                    if first[other] == first[at]:
                        continue
                    both = len(np.intersect1d(sets[at], sets[other], assume_unique=True))
                    if 100 * both >= least_percent * (sizes[at] + sizes[other] - both):
                        found.append((names[at], names[other]))
                        first[first == first[at]] = first[other]
            a, b = zip(*found) if found else ((), ())
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def confirmed_links(members: DataFrame, width: int, least_percent: int) -> DataFrame:
    """Links that join all similar sets of each group, given (``root``, ``set_id``, ``text``).

    All documents of a group are compared with its first one.  Linked ones have found their
    component.  The rest are compared with each other, and with those linked ones that are far
    enough from the first to be near them: one minus the similarity is a distance, so two
    documents are no closer than their distances from the first differ.  Large groups are compared
    in pairs of blocks.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BESIDE_FIRST).cast("int").alias("parts"))
    rows = members.join(sizes, "root")
    is_first = F.col("set_id") == F.col("root")
    part = F.when(is_first, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")))
    compared = (rows.select("root", F.explode(part).alias("part"), "set_id", "text")
                    .repartition("root", "part").sortWithinPartitions("root", "part", F.col("set_id") != F.col("root"))
                    .mapInArrow(_compare_with_first(width), "root long, set_id long, both long, either long")
                    .withColumn("linked", F.col("both") * 100 >= F.col("either") * least_percent)
                    .withColumn("distance", 1 - F.col("both") / F.col("either")).checkpoint())
    open_groups = (compared.where("NOT linked").groupBy("root")
                           .agg((F.min("distance") - (1 - least_percent / 100) - 1e-9).alias("from")))
    rest = compared.join(open_groups, "root").where("NOT linked OR distance >= from")
    blocks = rest.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = blocks.select("root", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    block_pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                              lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    more = (rest.join(blocks, "root").select("root", "set_id", "linked", "distance", F.explode(block_pairs).alias("pair"))
                .join(members, ["root", "set_id"])
                .select("root", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"), "set_id", "linked", "distance", "text")
                .repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
                .mapInArrow(_compare_block(width, least_percent), "a long, b long"))
    return compared.where("linked").select(F.col("root").alias("a"), F.col("set_id").alias("b")).union(more)


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT,
                      trees: int = TREES, small_node: int = SMALL_NODE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked if their sets of distinct word shingles share at least ``least_percent``
    of their union.  ``component_id`` is the smallest id that chains of links reach, and ``kept``
    marks the documents that have it.  Texts without words, NULL included, are linked with
    nothing.  Rows with a NULL id take part; a component of such rows only has no id and keeps all
    its rows, as rows do that repeat the smallest id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row_key"))
    found = rows.mapInArrow(_sketch(shingle_words), "doc_id long, row_key long, n_shingles long, set_id long, "
                                                    "sketch binary").checkpoint()
    sets = (found.where("n_shingles > 0").groupBy("set_id")
                 .agg(F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key"),
                      F.min("doc_id").alias("first_id")).checkpoint())
    suggested = connected_components(suggested_links(sets.select("set_id", "sketch"), least_percent / 100, trees, small_node))
    groups = suggested.union(suggested.select("root", "root").distinct()).toDF("set_id", "root")
    members = (rows.select("row_key", "text").join(groups.join(sets.select("set_id", "row_key"), "set_id"), "row_key")
                   .dropDuplicates(["row_key"]).select("root", "set_id", "text").checkpoint())
    links = connected_components(confirmed_links(members, shingle_words, least_percent))
    named = (sets.select("set_id", "first_id").join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
                 .withColumn("root", F.coalesce("root", "set_id")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("set_id", "component_id")
    linked = found.drop("sketch").where("n_shingles > 0").join(named, "set_id")
    alone = found.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    return linked.select(*columns).union(alone.select(*columns))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate documents of a folder of tables."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
