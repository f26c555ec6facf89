"""Set similarity join using a signature tree and dual-tree traversal.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. The bits two nodes share give
an upper bound on the overlap between any set under one and any set under the other, while their minimum sizes determine
the overlap required for a match. Node pairs that cannot reach it are pruned along with their subtrees.

Only tokens that occur in at least two sets are assigned a bit, and each gets its own, so the bound is the exact overlap
at the leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np


@dataclass(slots=True)
class Node:
    """A tree node. ``member`` indexes a representative set; ``united`` means all its sets are known to be connected."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    united: bool = True
    children: tuple["Node", ...] = ()
    count: int = 1


def build_token_bitmaps(sets: Sequence[np.ndarray]) -> list[int]:
    """Return an integer bitmap per set, with one bit for each of its tokens that also occurs in another set."""
    _, token_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    bit_positions = np.cumsum(is_shared) - 1
    width = np.count_nonzero(is_shared)
    bitmaps = []
    for set_token_ids in np.split(
        token_ids, np.cumsum([len(tokens) for tokens in sets[:-1]], dtype=np.int64)
    ):
        bits = np.zeros(width, bool)
        bits[bit_positions[set_token_ids[is_shared[set_token_ids]]]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))
    return bitmaps


class Traversal:
    """Finds similar pairs (links) among non-empty sorted ``sets``, each as two indices and their Jaccard similarity.

    If ``labels`` is given, sets with equal labels start out connected and only a spanning forest of links is emitted.
    Node pairs already in the same component are then pruned like dissimilar ones, so a cluster of near-duplicates
    produces one link per set instead of one per pair.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        threshold: Fraction,
        labels: Sequence[int] | None = None,
    ):
        self._sets = sets
        self._bitmaps = build_token_bitmaps(sets)
        self._shared, self._whole = threshold.as_integer_ratio()
        self._connects = labels is not None
        label_roots = {}
        self._parent = [
            label_roots.setdefault(label, index)
            for index, label in enumerate(labels or range(len(sets)))
        ]
        self.visited = 0

    def tree(self, members: Sequence[int]) -> Node:
        """Build a balanced tree. Sorting by minimum hash, then size, groups similar sets and keeps bitmaps sparse."""
        sorted_members = sorted(
            members,
            key=lambda member: (int(self._sets[member][0]), len(self._sets[member])),
        )
        sizes = (len(self._sets[member]) for member in sorted_members)
        level = [
            Node(self._bitmaps[member], size, size, member)
            for member, size in zip(sorted_members, sizes)
        ]
        while len(level) > 1:
            level = [
                *map(_merge_nodes, level[::2], level[1::2]),
                *level[len(level) // 2 * 2 :],
            ]
        return level[0]

    def links_within(self, node: Node) -> Iterator[tuple[int, int, float]]:
        """Yield the similar pairs within one tree."""
        if not self._is_united(node):
            for child in node.children:
                yield from self.links_within(child)
            yield from self.links_between(*node.children)

    def links_between(
        self, left: Node, right: Node
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the similar pairs that have one set in each tree."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            self.visited += 1
            overlap, union = _jaccard_bounds(left, right)
            if self._whole * overlap < self._shared * union:
                continue
            if (
                self._root(left.member) == self._root(right.member)
                and self._is_united(left)
                and self._is_united(right)
            ):
                continue
            if left.count < right.count:
                left, right = right, left
            if left.children:
                stack += [(child, right) for child in left.children]
                continue
            if self._connects:
                self._parent[self._root(left.member)] = self._root(right.member)
            yield left.member, right.member, overlap / union

    def groups(self) -> list[list[int]]:
        """Return the connected components found so far, as lists of set indices."""
        return [
            list(group)
            for _, group in groupby(
                sorted(range(len(self._sets)), key=self._root), key=self._root
            )
        ]

    def _is_united(self, node: Node) -> bool:
        if not node.united:
            first, second = node.children
            same_component = self._root(first.member) == self._root(second.member)
            node.united = (
                same_component and self._is_united(first) and self._is_united(second)
            )
        return node.united

    def _root(self, member: int) -> int:
        parent = self._parent
        while parent[member] != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member


def _jaccard_bounds(left: Node, right: Node) -> tuple[int, int]:
    """Return the maximum overlap between sets under the two nodes, and the minimum union size at that overlap."""
    overlap = min(left.largest, right.largest, (left.bitmap & right.bitmap).bit_count())
    return overlap, max(left.smallest, overlap) + max(right.smallest, overlap) - overlap


def _merge_nodes(first: Node, second: Node) -> Node:
    return Node(
        first.bitmap | second.bitmap,
        min(first.smallest, second.smallest),
        max(first.largest, second.largest),
        first.member,
        united=False,
        children=(first, second),
        count=first.count + second.count,
    )
