"""A tree over token sets that finds linked groups without comparing all pairs.

Every node holds the OR of its sets' bitmaps and the range of their sizes.  Two
nodes are compared from the top: the common bits bound the largest overlap that
any of their sets can have, and pairs of nodes that cannot reach the wanted
similarity are left out together.  So are nodes whose sets are all in one group
already.  What remains is compared set by set, exactly.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FAN_OUT = 8
# Sets are linked when PERCENT * union <= 100 * intersection.
PERCENT = 75


class Node:
    __slots__ = ("bits", "children", "excess", "largest", "one", "sets", "smallest")

    def __init__(self, bits: np.ndarray, smallest: int, largest: int, excess: int, sets: int, children: list[Node]):
        self.bits, self.smallest, self.largest, self.excess = bits, smallest, largest, excess
        self.sets, self.children, self.one = sets, children, not children


def _leaf(i: int, tokens: np.ndarray) -> Node:
    flags = np.zeros(BITS, np.uint8)
    flags[(tokens & np.uint64(BITS - 1)).astype(np.int64)] = 1
    size = len(tokens)
    return Node(np.packbits(flags).view(np.uint64), size, size, size - int(flags.sum()), i, [])


def _parent(children: list[Node]) -> Node:
    bits = np.bitwise_or.reduce([c.bits for c in children])
    return Node(
        bits, min(c.smallest for c in children), max(c.largest for c in children), max(c.excess for c in children),
        children[0].sets, children,
    )


def build(sets: list[np.ndarray], members: list[int]) -> Node | None:
    """A tree over some of ``sets``, each a sorted array of hashed tokens."""
    # Sets with the same smallest tokens are probably alike and become neighbours.
    level = [_leaf(i, sets[i]) for i in sorted(members, key=lambda i: (int(sets[i][0]), len(sets[i])))]
    while len(level) > 1:
        level = [_parent(level[i : i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
    return level[0] if level else None


def overlap_suffices(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


class Groups:
    """Linked groups of sets, joined as links are found."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.root = sets, list(range(len(sets)))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def _whole(self, node: Node) -> bool:
        """Whether all sets of a node are in one group."""
        if not node.one:
            top = self.find(node.sets)
            node.one = all(self._whole(c) and self.find(c.sets) == top for c in node.children)
        return node.one

    def _apart(self, a: Node, b: Node) -> bool:
        """Whether no set of one can be similar enough to one of the other."""
        if 100 * a.largest < PERCENT * b.smallest or 100 * b.largest < PERCENT * a.smallest:
            return True
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.excess, b.excess)
        return (100 + PERCENT) * most < PERCENT * (a.smallest + b.smallest)

    def link(self, a: Node, b: Node) -> None:
        """Find the links between the sets of two nodes."""
        if self._whole(a) and self._whole(b) and self.find(a.sets) == self.find(b.sets) or self._apart(a, b):
            return
        if not a.children and not b.children:
            if overlap_suffices(self.sets[a.sets], self.sets[b.sets]):
                self.root[self.find(a.sets)] = self.find(b.sets)
            return
        split, other = (a, b) if len(a.children) >= len(b.children) else (b, a)
        for child in split.children:
            self.link(child, other)

    def link_within(self, node: Node) -> None:
        """Find the links among the sets of one node."""
        for child in node.children:
            self.link_within(child)
        for i, a in enumerate(node.children):
            for b in node.children[i + 1 :]:
                self.link(a, b)
