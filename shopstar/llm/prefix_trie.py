"""The trie of conversations by their first turns, as a table of nodes.

A turn becomes an id of fixed width: its text's length and a hash of role and text, both
big-endian.  A conversation is the string of its turns' ids.  Equal conversations are merged
first, then the distinct strings are sorted over all tasks.  Each task puts its strings, some
thousand at a time, in an adaptive radix tree and reads the nodes off at whole turns.  All
figures of a node are sums or minima over these trees, so a final aggregation joins the parts of
nodes that several trees hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.radix_tree import Node, shared_bytes, insert
from shopstar.session import checkpoint_root

#: Bytes of a turn id: 4 for the length of the text, 16 for the hash.
TURN_BYTES = 20
#: A tree is read off and dropped once its keys have this many bytes.
TREE_BYTES = 4 << 20
#: Ids of equal conversations are first joined in stretches of this many consecutive ids.
IDS_TOGETHER = 1024
#: Parts that the children of one node are dealt out to.
SALTS = 16

_PARTS = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shared boolean")


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order, joined.

    Turns are ordered by ``turn``, NULL first, then by role and a hash of the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.concat(F.lpad(F.hex(F.char_length(text)), 8, "0"), digest).alias("id")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(said.alias("said"))
                .select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key")))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct key from rows sorted by its hash and then by their stretch of ids."""
    names = ["key", "n_convs", "conv_id", "ends_sha256"]
    current, row, ids = None, None, None

    def closed(rows: list) -> pa.RecordBatch:
        types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        done = []
        for node, key, count, lowest, joined in zip(*(c.to_pylist() for c in batch.columns)):
            if node == current:
                row[1] += count
                ids.update(b",")
            else:
                if row:
                    done.append([*row, ids.hexdigest()])
                current, row, ids = node, [key, count, lowest], hashlib.sha256()
            ids.update(joined.encode())
        yield closed(done)
    if row:
        yield closed([[*row, ids.hexdigest()]])


def distinct_keys(keyed: DataFrame) -> DataFrame:
    """``key``, its conversations' number and smallest id, and the hash of their ids in order.

    Ids of very many equal conversations are joined in short stretches before they meet in one
    task, which only ever holds one stretch.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    stretches = (keyed.groupBy(F.unhex(F.md5("key")).alias("node"),
                               F.floor(F.col("conv_id") / IDS_TOGETHER).alias("stretch"))
                      .agg(F.first("key").alias("key"), F.count(F.lit(1)).alias("n"),
                           F.min("conv_id").alias("conv_id"),
                           F.array_join(ids.cast("array<string>"), ",").alias("ids")))
    return (stretches.repartition("node").sortWithinPartitions("node", "stretch")
                     .select("node", "key", "n", "conv_id", "ids")
                     .mapInArrow(_merge_equal, "key binary, n_convs long, conv_id long, ends_sha256 string"))


def tree_nodes(entries: list[tuple], before: bytes | None) -> dict[str, list]:
    """Nodes of the trie over sorted ``entries`` (key, conversations, smallest id, hash of ids).

    ``before`` is the key that comes before them in the whole sorted table.  Nodes on the way to
    it were already counted as new, and it was counted as a leaf.
    """
    root = Node()
    for key, *entry in entries:
        insert(root, key, entry)
    parent, depth, digest, chars = [-1], [0], [hashlib.md5()], [0]
    found: dict[int, list] = {}
    stack = [(root, 0, b"")]
    while stack:
        node, at, rest = stack.pop()
        rest += node.path
        while len(rest) >= TURN_BYTES:
            turn, rest = rest[:TURN_BYTES], rest[TURN_BYTES:]
            deeper = digest[at].copy()
            deeper.update(turn)
            parent.append(at)
            depth.append(depth[at] + 1)
            digest.append(deeper)
            chars.append(int.from_bytes(turn[:4]))
            at = len(parent) - 1
        if node.entry is not None:
            found[at] = node.entry
        stack += [(child, at, rest) for child in reversed(list(node.children))]

    size = len(parent)
    # Nodes are in sorted order, so those of the first key come first, one for each depth.
    known = shared_bytes(before, entries[0][0]) // TURN_BYTES if before is not None else -1
    convs, lowest = [0] * size, [None] * size
    children, leaves, saved, inner = [0] * size, [0] * size, [0] * size, [False] * size
    if before is not None and known == len(before) // TURN_BYTES:
        leaves[known] = -1
    for at in range(size - 1, -1, -1):
        count, smallest, _ = found.get(at, (0, None, None))
        convs[at] += count
        lowest[at] = min(x for x in (smallest, lowest[at]) if x is not None)
        new = at > known
        leaves[at] += not inner[at]
        saved[at] += (convs[at] - new) * chars[at]
        if at:
            up = parent[at]
            convs[up] += convs[at]
            lowest[up] = lowest[at] if lowest[up] is None else min(lowest[up], lowest[at])
            children[up] += new
            leaves[up] += leaves[at]
            saved[up] += saved[at]
            inner[up] = True
    # Other trees may hold parts of the nodes on the way to the first and the last key.
    shared = [at <= len(entries[0][0]) // TURN_BYTES for at in range(size)]
    at = size - 1
    while at >= 0:
        shared[at] = True
        at = parent[at]
    names = [x.digest() for x in digest]
    return {"node": names, "parent": [names[up] if up >= 0 else None for up in parent], "depth": depth,
            "conv_id": lowest, "parent_conv_id": [lowest[up] if up >= 0 else None for up in parent],
            "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends_sha256": [found[at][2] if at in found else None for at in range(size)], "shared": shared}


def _grow_trees(tree_bytes: int):
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.bool_()]

    def nodes(entries: list[tuple], before: bytes | None) -> pa.RecordBatch:
        columns = tree_nodes(entries, before)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns.values(), kinds)], names=list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, before, first = [], 0, None, True
        for batch in batches:
            for *entry, earlier in zip(*(c.to_pylist() for c in batch.columns)):
                if first:
                    before, first = earlier, False
                waiting.append(entry)
                size += len(entry[0]) + TURN_BYTES
                if size > tree_bytes:
                    yield nodes(waiting, before)
                    waiting, size, before = [], 0, entry[0]
        if waiting:
            yield nodes(waiting, before)
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row per distinct start of conversations, given turns (conv_id, turn, role, text).

    A node is named by ``conv_id``, the smallest id among the conversations that begin with it,
    and ``depth``, its turns.  ``n_convs`` counts these conversations, ``n_children`` and
    ``n_leaves`` the nodes right below and the childless ones in its subtree.  ``saved_tokens``
    sums up (n_convs - 1) times the characters of the last turn over the subtree: text that a
    shared store need not repeat.  ``ends_sha256`` is a hash of the ids that end at the node.

    ``conversations`` may name further ids (``conv_id``) that have no turns and end at the root.
    NULL roles and texts count as empty, turns of equal number all stay, rows without an id have
    no conversation, and no conversations make an empty trie.  Other columns are ignored.  A task
    must be able to hold the turn ids of one conversation, 20 bytes each.
    """
    checkpoint_root(turns.sparkSession)
    keys = (distinct_keys(conversation_keys(turns, conversations))
            .repartitionByRange("key").sortWithinPartitions("key")
            .withColumn("part", F.spark_partition_id()).checkpoint())
    # The last key before each part: one row per part.
    ends = keys.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ends = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("earlier"))
    parts = (keys.join(F.broadcast(ends), "part")
                 .select("key", "n_convs", "conv_id", "ends_sha256", F.expr("IF(key = first, earlier, NULL)"))
                 .mapInArrow(_grow_trees(tree_bytes), _PARTS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
        F.max("shared").alias("shared")).checkpoint()
    # A shared node's smallest id may come from another tree than its child.
    above = (nodes.where("shared").select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
                  .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return (nodes.withColumn("salt", F.pmod(F.hash("node"), F.lit(SALTS))).join(above, ["parent", "salt"], "left")
                 .select("conv_id", "depth", F.coalesce("above_id", "parent_conv_id").alias("parent_conv_id"),
                         "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations of a folder of tables."""
    return prefix_trie(spark.read.parquet(f"{tables}/conversations.parquet"))
