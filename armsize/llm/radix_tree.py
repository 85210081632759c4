"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, ICDE 2013), for use in tasks.

A node branches on one byte, and changes its layout as it gains children: sorted arrays of 4 and of
16, then an index into 48 slots, then 256 slots. A path without forks is compressed into one node.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class SortedLayout:
    """Up to ``capacity`` children, beside their bytes in order."""

    __slots__ = ("bytes", "capacity", "slots")

    def __init__(self, capacity: int = 4) -> None:
        self.capacity = capacity
        self.bytes = bytearray()
        self.slots = []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.slots[at] if at >= 0 else None

    def put(self, byte: int, child: Node) -> bool:
        """Set or add a child, and say whether there was room."""
        at = bisect_left(self.bytes, byte)
        if byte in self.bytes:
            self.slots[at] = child
        elif len(self.slots) < self.capacity:
            self.bytes.insert(at, byte)
            self.slots.insert(at, child)
        else:
            return False
        return True

    def items(self) -> list[tuple[int, Node]]:
        return list(zip(self.bytes, self.slots, strict=True))

    def larger(self) -> SortedLayout | IndexedLayout:
        return SortedLayout(16) if self.capacity < 16 else IndexedLayout()


class IndexedLayout:
    """Up to 48 children, and for each of the 256 bytes the number of its slot, from 1."""

    __slots__ = ("index", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.index, self.slots = bytearray(256), [None]

    def get(self, byte: int) -> Node | None:
        return self.slots[self.index[byte]]

    def put(self, byte: int, child: Node) -> bool:
        if self.index[byte]:
            self.slots[self.index[byte]] = child
        elif len(self.slots) <= self.capacity:
            self.index[byte] = len(self.slots)
            self.slots.append(child)
        else:
            return False
        return True

    def items(self) -> list[tuple[int, Node]]:
        return [
            (byte, self.slots[slot]) for byte, slot in enumerate(self.index) if slot
        ]

    def larger(self) -> DirectLayout:
        return DirectLayout()


class DirectLayout:
    """A slot for every byte."""

    __slots__ = ("slots",)
    capacity = 256

    def __init__(self) -> None:
        self.slots = [None] * self.capacity

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, child: Node) -> bool:
        self.slots[byte] = child
        return True

    def items(self) -> list[tuple[int, Node]]:
        return [
            (byte, child) for byte, child in enumerate(self.slots) if child is not None
        ]


class Node:
    """Stands for ``key[:depth]``. The key is any one below it, so paths take no extra room."""

    __slots__ = ("children", "depth", "key", "value")

    def __init__(self, key: bytes, depth: int) -> None:
        self.key = key
        self.depth = depth
        self.value = None
        self.children = SortedLayout()

    def attach(self, child: Node) -> Node:
        while not self.children.put(child.key[self.depth], child):
            crowded, self.children = self.children, self.children.larger()
            for byte, other in crowded.items():
                self.children.put(byte, other)
        return child


class RadixTree:
    """Maps byte strings to values other than None. A key may be empty, or a prefix of another."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        node = self.root
        while node.depth < len(key):
            child = node.children.get(key[node.depth]) or node.attach(
                Node(key, len(key))
            )
            path = slice(node.depth, child.depth)
            parting = node.depth + common_prefix_length(key[path], child.key[path])
            if parting < child.depth:
                fork = node.attach(Node(key, parting))
                fork.attach(child)
                child = fork
            node = child
        node.value = value

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, Any]]:
        """Every prefix of whole units of ``width`` bytes, in order and before its extensions.

        Gives its number of units, a key that starts with it, and its value if it is a key itself.
        A fork inside a unit gives nothing, and a compressed path one prefix per unit that it ends.
        """
        pending = [(self.root, -1)]
        while pending:
            node, above = pending.pop()
            for units in range(above // width + 1, node.depth // width + 1):
                yield units, node.key, (
                    node.value if units * width == node.depth else None
                )
            pending += [
                (child, node.depth) for _, child in reversed(node.children.items())
            ]


def common_prefix_length(a: bytes, b: bytes) -> int:
    """The number of bytes that two strings start with alike."""
    shorter = min(len(a), len(b))
    difference = int.from_bytes(a[:shorter], "big") ^ int.from_bytes(b[:shorter], "big")
    return shorter - (difference.bit_length() + 7) // 8
