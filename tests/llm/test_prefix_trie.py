"""The conversation trie against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from shopstar.llm.prefix_trie import prefix_trie
from shopstar.llm.radix_tree import Direct, Indexed, Node, insert

SCHEMA = "conv_id long, turn long, role string, text string, key string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    inner, rows = {node[:-1] for node in members if node}, set()
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                  sum(len(b) == len(node) + 1 for b in below), sum(b not in inner for b in below),
                  sum((len(members[b]) - 1) * len(b[-1][1]) for b in below if b),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_keeps_entries_in_order_through_all_layouts():
    root, keys = Node(), [bytes([a, b]) + b"tail" * (a % 3) for a in range(256) for b in (0, 7)]
    random.Random(1).shuffle(keys)
    layouts = set()
    for key in [*keys, b"", b"\x05"]:
        insert(root, key, key)
        layouts.add(type(root.children))
    assert {Indexed, Direct} < layouts
    found, stack = [], [(root, b"")]
    while stack:
        node, key = stack.pop()
        key += node.path
        if node.entry is not None:
            assert node.entry == key
            found.append(key)
        stack += [(child, key) for child in reversed(list(node.children))]
    assert found == sorted([*keys, b"", b"\x05"])


@pytest.mark.parametrize("tree_bytes", [30, 4 << 20])
def test_nodes_equal_a_plain_trie(spark, tree_bytes):
    """Small trees share many nodes, so that their parts must add up."""
    rnd = random.Random(3)
    said = [("user", ""), ("user", "hé"), ("assistant", "a b"), ("", "x" * 40), ("user", "ok")]
    conversations = {c: [rnd.choice(said) for _ in range(rnd.randint(0, 5))] for c in range(-20, 150)}
    conversations |= {c: [("user", "same"), ("user", "again")] for c in range(5000, 7100)}
    conversations[9000] = [("user", "long")] * 300
    rows = [(c, i or None, role or None, text or None, "k", "n")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", "k", "n"))
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, tree_bytes).collect()
    assert len(found) == len({(row.conv_id, row.depth) for row in found})
    assert {tuple(row) for row in found} == plain_trie(conversations)


def test_no_conversations_make_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
