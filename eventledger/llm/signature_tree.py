"""Signature trees for an exact Jaccard similarity join within a single task.

Each set is encoded as a bitmap with one bit per token. A node stores the OR of the bitmaps in its subtree and the range
of their set sizes, so the AND of two nodes bounds the overlap of any pair of sets from those subtrees. Traversing two
trees together can therefore prune whole groups of candidate pairs at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np
import pyarrow as pa

MAX_SETS_PER_LEAF = 32


@dataclass(frozen=True)
class Node:
    """A tree node holding the row indices of its sets, the OR of their bitmaps, and their min and max sizes."""

    rows: np.ndarray
    signature: np.ndarray
    smallest: int
    largest: int
    children: tuple[Self, ...]

    def may_link(self, other: Self, threshold_pct: int) -> bool:
        """Return False only if no pair of sets from the two subtrees can reach ``threshold_pct`` similarity."""
        overlap = min(
            int(_popcount(self.signature & other.signature)),
            self.largest,
            other.largest,
        )
        union = max(self.smallest, overlap) + max(other.smallest, overlap) - overlap
        return 100 * overlap >= threshold_pct * union


class Signatures:
    """Bitmap signatures of non-empty token sets, used to build and join signature trees."""

    def __init__(self, sets: pa.ListArray) -> None:
        self._bitmaps = build_bitmaps(sets)
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)

    def tree(self, rows: np.ndarray) -> Node:
        """Build a balanced tree over one or more sets, splitting by relative distance to two far-apart pivots."""
        sizes = self._sizes[rows]
        if len(rows) <= MAX_SETS_PER_LEAF:
            return Node(
                rows,
                np.bitwise_or.reduce(self._bitmaps[rows]),
                sizes.min(),
                sizes.max(),
                (),
            )
        pivot_distances = self._distances(
            rows, rows[self._distances(rows, rows[0]).argmax()]
        )
        distance_diffs = pivot_distances - self._distances(
            rows, rows[pivot_distances.argmax()]
        )
        left, right = map(
            self.tree, np.array_split(rows[np.lexsort((sizes, distance_diffs))], 2)
        )
        return Node(
            rows,
            left.signature | right.signature,
            sizes.min(),
            sizes.max(),
            (left, right),
        )

    def links(
        self, left: Node, right: Node, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs, one from each tree, with ``100 * intersection >= threshold_pct * union``.

        A self-join yields each matching pair once and never pairs a row with itself.
        """
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if not a.may_link(b, threshold_pct):
                continue
            if not (a.children or b.children):
                yield self._leaf_links(a, b, threshold_pct)
            elif a is b:
                stack += combinations_with_replacement(a.children, 2)
            else:
                stack += product(a.children or [a], b.children or [b])

    def _leaf_links(
        self, a: Node, b: Node, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        common = np.flatnonzero(a.signature & b.signature)
        overlap = _popcount(
            self._bitmaps[np.ix_(a.rows, common)][:, None]
            & self._bitmaps[np.ix_(b.rows, common)]
        )
        is_match = 100 * overlap >= threshold_pct * (
            self._sizes[a.rows, None] + self._sizes[b.rows] - overlap
        )
        a_indices, b_indices = np.nonzero(np.triu(is_match, 1) if a is b else is_match)
        return a.rows[a_indices], b.rows[b_indices]

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return _popcount(self._bitmaps[rows] ^ self._bitmaps[pivot])


def build_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a row of 64-bit words. Only tokens in multiple sets get a bit; overlaps remain exact."""
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(tokens) > 1
    shared_mask = is_shared[tokens]
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[shared_mask]
    bits = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitmaps


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
