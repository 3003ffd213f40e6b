"""An adaptive radix tree (Leis et al., 2013), built by each task over its key range.

Each node branches on one byte and stores its children in the smallest of four layouts that fits.
Paths are compressed: a sequence of non-branching bytes is stored as a single edge.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class SortedChildren:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel array of sorted key bytes."""

    __slots__ = ("capacity", "_bytes", "_nodes")

    def __init__(self, capacity: int = 4) -> None:
        self.capacity = capacity
        self._bytes = bytearray()
        self._nodes = []

    def __len__(self) -> int:
        return len(self._nodes)

    def get(self, byte: int) -> Node | None:
        slot = self._bytes.find(byte)
        return self._nodes[slot] if slot >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        slot = bisect_left(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._nodes.insert(slot, node)

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self._bytes, self._nodes)

    def larger(self) -> Children:
        return SortedChildren(16) if self.capacity == 4 else IndexedChildren()


class IndexedChildren:
    """Node48 layout: up to 48 children, accessed through a byte-to-slot lookup table."""

    __slots__ = ("_slots", "_nodes")
    capacity = 48

    def __init__(self) -> None:
        self._slots, self._nodes = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self._nodes) - 1

    def get(self, byte: int) -> Node | None:
        return self._nodes[self._slots[byte]]

    def add(self, byte: int, node: Node) -> None:
        self._slots[byte] = len(self._nodes)
        self._nodes.append(node)

    def items(self) -> Iterator[tuple[int, Node]]:
        return (
            (byte, self._nodes[slot]) for byte, slot in enumerate(self._slots) if slot
        )

    def larger(self) -> Children:
        return DirectChildren()


class DirectChildren:
    """Node256 layout: an array of children indexed directly by byte value."""

    __slots__ = ("_nodes", "_count")
    capacity = 256

    def __init__(self) -> None:
        self._nodes, self._count = [None] * 256, 0

    def __len__(self) -> int:
        return self._count

    def get(self, byte: int) -> Node | None:
        return self._nodes[byte]

    def add(self, byte: int, node: Node) -> None:
        self._nodes[byte] = node
        self._count += 1

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self._nodes) if node)


Children = SortedChildren | IndexedChildren | DirectChildren


class Node:
    """A node for the prefix `key[:length]`. `value` is set if that prefix is an inserted key."""

    __slots__ = ("key", "length", "value", "children")

    def __init__(self, key: bytes, length: int, value: Any = None) -> None:
        self.key = key
        self.length = length
        self.value = value
        self.children: Children = SortedChildren()

    def adopt(self, child: Node) -> None:
        if len(self.children) == self.children.capacity:
            resized = self.children.larger()
            for byte, node in self.children.items():
                resized.add(byte, node)
            self.children = resized
        self.children.add(child.key[self.length], child)

    def split(self, length: int) -> None:
        """Truncate this node's prefix to `length`, moving its value and children to a new child."""
        child = Node(self.key, self.length, self.value)
        child.children, self.children = self.children, child.children
        self.length, self.value = length, None
        self.adopt(child)


class RadixTree:
    """A mapping from byte strings to values. A key may be a prefix of another key."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        node = self.root
        while node.length < len(key):
            child = node.children.get(key[node.length])
            if child is None:
                node.adopt(child := Node(key, len(key)))
            else:
                edge = slice(node.length, child.length)
                match_length = node.length + common_prefix_length(
                    key[edge], child.key[edge]
                )
                if match_length < child.length:
                    child.split(match_length)
            node = child
        node.value = value

    def walk(self) -> Iterator[tuple[Node, Node | None]]:
        """Yield (node, parent) pairs in key order using a pre-order traversal."""
        stack: list[tuple[Node, Node | None]] = [(self.root, None)]
        while stack:
            node, parent = stack.pop()
            yield node, parent
            stack += reversed([(child, node) for _, child in node.children.items()])


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8
