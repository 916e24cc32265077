"""Adaptive radix trees over keys made of fixed-width ids, and the figures of their nodes at whole ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import md5

ID_BYTES = 16
LIST_CHILDREN = 16
INDEX_CHILDREN = 48


@dataclass(slots=True)
class Sequence:
    """A distinct sequence of ids: its key, a weight for each id, how many members have it, the smallest, and a digest of all."""

    key: bytes
    weights: list[int]
    n: int
    first: int
    digest: str


class Node:
    """A tree node, reached over the bytes of ``path``; ``end`` is the sequence that ends here, if any.

    The layout follows the number of children. Few have their first bytes in a
    short list, more lie behind an index of 256 bytes, and from there on each
    byte has a slot of its own.
    """

    __slots__ = ("path", "firsts", "slots", "end", "sample")

    def __init__(self, path: bytes, sample: Sequence, end: Sequence | None = None):
        self.path, self.sample, self.end = path, sample, end
        self.firsts: bytearray | None = bytearray()
        self.slots: list[Node | None] = []

    def _slot(self, byte: int) -> int:
        """Where the child of ``byte`` lies, or -1."""
        if self.firsts is None:
            return byte if self.slots[byte] else -1
        if len(self.firsts) <= LIST_CHILDREN:
            return self.firsts.find(byte)
        return self.firsts[byte] - 1

    def child(self, byte: int) -> Node | None:
        at = self._slot(byte)
        return None if at < 0 else self.slots[at]

    def put(self, node: Node) -> None:
        """Add ``node``, or put it in the place of the child with the same first byte."""
        byte = node.path[0]
        if (at := self._slot(byte)) >= 0:
            self.slots[at] = node
            return
        if self.firsts is not None and len(self.slots) == LIST_CHILDREN:
            index = bytearray(256)
            for i, b in enumerate(self.firsts):
                index[b] = i + 1
            self.firsts = index
        elif self.firsts is not None and len(self.slots) == INDEX_CHILDREN:
            self.slots = [self.slots[i - 1] if i else None for i in self.firsts]
            self.firsts = None
        if self.firsts is None:
            self.slots[byte] = node
            return
        self.slots.append(node)
        if len(self.slots) <= LIST_CHILDREN:
            self.firsts.append(byte)
        else:
            self.firsts[byte] = len(self.slots)

    def children(self) -> list[Node]:
        """All children in the order of their bytes."""
        return sorted(filter(None, self.slots), key=lambda c: c.path[0])


def _common(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def build(sequences: Iterable[Sequence]) -> Node:
    """The tree of ``sequences``, which has at least one; keys are distinct and may come in any order."""
    root = None
    for s in sequences:
        root = root or Node(b"", s)
        node, at = root, 0
        while at < len(s.key):
            below = node.child(s.key[at])
            if below is None:
                node.put(Node(s.key[at:], s, s))
                break
            if not s.key.startswith(below.path, at):
                same = _common(below.path, s.key[at : at + len(below.path)])
                upper = Node(below.path[:same], below.sample)
                below.path = below.path[same:]
                upper.put(below)
                node.put(upper)
                below = upper
            node, at = below, at + len(below.path)
        else:
            node.end = s
    return root


def shared_ids(a: bytes, b: bytes) -> int:
    """How many whole ids two keys have in common at their beginning."""
    n = min(len(a), len(b)) // ID_BYTES
    return next((i for i in range(n) if a[i * ID_BYTES : (i + 1) * ID_BYTES] != b[i * ID_BYTES : (i + 1) * ID_BYTES]), n)


def _prefix_digests(key: bytes, depth: int) -> list[bytes]:
    """A digest for each of the first ``depth`` prefixes of ``key``, the empty one included."""
    running = md5()
    digests = [running.digest()]
    for i in range(depth):
        running.update(key[i * ID_BYTES : (i + 1) * ID_BYTES])
        digests.append(running.digest())
    return digests


def node_rows(sequences: list[Sequence], before: int, after: int) -> Iterator[tuple]:
    """Rows ``(node_key, parent_key, first, depth, parent_first, n, n_children, n_leaves, saved, digest)`` for each node at a whole id.

    ``sequences`` is one stretch of all sequences in the order of their keys.
    ``before`` and ``after`` tell how many ids its first and last key share with the
    neighbouring stretches, -1 where there is none. Nodes on shared ids have
    members elsewhere as well. They carry a ``node_key``, by which their figures must be
    added up, and their children a ``parent_key`` instead of ``parent_first``. A node
    counts as a child or as one saved copy only in the first stretch that has it.
    """
    first_key, last_key = sequences[0].key, sequences[-1].key
    digests_before, digests_after = _prefix_digests(first_key, before), _prefix_digests(last_key, after)
    goes_on = after == len(last_key) // ID_BYTES

    def shared(on_first: bool, on_last: bool, depth: int) -> bytes | None:
        if on_first and depth <= before:
            return digests_before[depth]
        return digests_after[depth] if on_last and depth <= after else None

    # Every node with its lowest and highest depth at a whole id, its parent, and the nearest node above that has such a depth.
    nodes, waiting = [], [(build(sequences), 0, -1, -1, True, True)]
    while waiting:
        node, start, parent, above, on_first, on_last = waiting.pop()
        end = start + len(node.path)
        low, high = (start // ID_BYTES + 1 if parent >= 0 else 0), end // ID_BYTES
        number = len(nodes)
        nodes.append((node, low, high, end, parent, above, on_first, on_last))
        below = node.children()
        for i, child in enumerate(below):
            leads = on_first and i == 0 and node.end is None
            waiting.append((child, end, number, number if low <= high else above, leads, on_last and i == len(below) - 1))

    members, firsts = [0] * len(nodes), [None] * len(nodes)
    tops, leaves, saved, inner = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes), [False] * len(nodes)
    found = []
    for number in range(len(nodes) - 1, -1, -1):
        node, low, high, end, parent, above, on_first, on_last = nodes[number]
        if node.end:
            members[number] += node.end.n
            firsts[number] = node.end.first if firsts[number] is None else min(firsts[number], node.end.first)
        if not inner[number]:
            leaves[number] = 0 if on_last and goes_on else 1
        for depth in range(high, low - 1, -1):
            own = not (on_first and depth <= before)
            weight = node.sample.weights[depth - 1] if depth else 0
            saved[number] += (members[number] - own) * weight
            digest = node.end.digest if node.end and depth * ID_BYTES == end else None
            found.append((number, depth, tops[number], leaves[number], saved[number], digest))
            tops[number] = int(own)
        if parent >= 0:
            inner[parent] = True
            members[parent] += members[number]
            firsts[parent] = firsts[number] if firsts[parent] is None else min(firsts[parent], firsts[number])
            for figures in (tops, leaves, saved):
                figures[parent] += figures[number]

    for number, depth, n_children, n_leaves, n_saved, digest in found:
        _, low, _, _, _, above, on_first, on_last = nodes[number]
        holder = number if depth > low else above
        parent_key = shared(*nodes[holder][6:], depth - 1) if depth else None
        parent_first = firsts[holder] if depth and parent_key is None else None
        node_key = shared(on_first, on_last, depth)
        yield node_key, parent_key, firsts[number], depth, parent_first, members[number], n_children, n_leaves, n_saved, digest
