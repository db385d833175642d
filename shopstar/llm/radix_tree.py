"""An adaptive radix tree over byte keys: its nodes change layout as they gain children.

Bytes that lead to a single child are kept on that child as a path, so a chain costs one node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Beside:
    """Up to 16 children beside their sorted bytes."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Beside | Indexed:
        at = bisect_left(self.keys, byte)
        if at < len(self.keys) and self.keys[at] == byte:
            self.nodes[at] = node
        elif len(self.keys) == 16:
            return Indexed(self).put(byte, node)
        else:
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children; a table gives the place of each byte's child, counted from 1."""

    __slots__ = ("places", "nodes")

    def __init__(self, smaller: Beside):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, byte in enumerate(smaller.keys, 1):
            self.places[byte] = place

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
        elif len(self.nodes) == 48:
            return Direct(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Direct:
    """A slot for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: Indexed):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes that lead here from the parent, what is stored for the key that ends here, and children."""

    __slots__ = ("path", "entry", "children")

    def __init__(self, path: bytes = b"", entry=None):
        self.path, self.entry, self.children = path, entry, Beside()


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, entry) -> None:
    """Store ``entry``, which is not None, under ``key``."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], entry))
            return
        if not key.startswith(child.path, at):
            shared = shared_bytes(child.path, key[at : at + len(child.path)])
            upper = Node(child.path[:shared])
            child.path = child.path[shared:]
            upper.children = upper.children.put(child.path[0], child)
            node.children = node.children.put(key[at], upper)
            child = upper
        at += len(child.path)
        node = child
    node.entry = entry
