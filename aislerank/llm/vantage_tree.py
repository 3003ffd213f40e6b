"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Random fingerprints all lie at nearly the same distance from a vantage point, so a search within
three bits visits both branches of half the nodes. However, such neighbours differ by at most one
bit in one of their halves. Two trees that each index one half therefore find the same pairs and
prune far more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aislerank.functions.arrays import batch_slices

_NUM_DISTANCES = 65
_LEAF_SIZE = 256


def bit_masks(part_count: int) -> list[np.uint64]:
    """Return disjoint masks that partition the 64 bits round-robin."""
    return [
        np.uint64(sum(1 << bit for bit in range(part, 64, part_count)))
        for part in range(part_count)
    ]


@dataclass(frozen=True)
class VantagePointTree:
    """Node n routes points within `radius[n]` of `vantage[n]` to node 2n, and the rest to 2n + 1.

    Distances are computed only over the bits in `mask`.
    """

    mask: np.uint64
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, mask: np.uint64) -> VantagePointTree:
        """Build a tree with 2^depth leaves by median splits around random vantage points."""
        tree = cls(
            mask, np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int16)
        )
        rng = np.random.default_rng(0)
        nodes = np.ones(len(points), np.int64)
        for width in (1 << level for level in range(depth)):
            permutation = rng.permutation(len(points))
            tree.vantage[nodes[permutation]] = points[permutation]
            distances = tree._distances(points, nodes)
            bins = (nodes - width) * _NUM_DISTANCES + distances
            cum_counts = (
                np.bincount(bins, minlength=width * _NUM_DISTANCES)
                .reshape(width, -1)
                .cumsum(1)
            )
            tree.radius[width : 2 * width] = np.abs(
                2 * cum_counts - cum_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > tree.radius[nodes])
        return tree

    def visits(
        self, points: np.ndarray, max_distance: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points that may have a neighbour in it.

        By the triangle inequality, neighbours' distances to a vantage point differ by at most
        `max_distance`, so branches farther than that from a point are pruned. With a
        `max_distance` of 0, each point visits only the leaf it belongs to.
        """
        leaf_count = len(self.vantage)
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node >= leaf_count:
                yield node - leaf_count, indices
            elif len(indices):
                margins = self._distances(points[indices], node) - self.radius[node]
                stack.append((2 * node, indices[margins <= max_distance]))
                stack.append((2 * node + 1, indices[margins > -max_distance]))

    def _distances(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage[nodes]) & self.mask)


class NeighbourSearch:
    """Exact radius search. The bits are split into `part_count` parts; this tree indexes `part`."""

    def __init__(
        self,
        points: np.ndarray,
        part: int = 0,
        part_count: int = 1,
        leaf_points: int = _LEAF_SIZE,
    ) -> None:
        self.points, self._parts = points, part_count
        depth = (len(points) // leaf_points).bit_length()
        self._tree = VantagePointTree.fit(points, depth, bit_masks(part_count)[part])
        self._members = dict(self._tree.visits(points))

    def pairs(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and point indices for pairs within `max_distance`, in bounded batches.

        Includes every pair whose distance in this part is at most `max_distance // part_count`.
        """
        for leaf, query_indices in self._tree.visits(
            queries, max_distance // self._parts
        ):
            members = self._members.get(leaf, query_indices[:0])
            for batch in (
                query_indices[batch_slice]
                for batch_slice in batch_slices(len(query_indices), len(members))
            ):
                distances = np.bitwise_count(
                    queries[batch, None] ^ self.points[members]
                )
                query_pos, member_pos = np.divmod(
                    np.flatnonzero(distances <= max_distance), max(1, len(members))
                )
                if len(query_pos):
                    yield batch[query_pos], members[member_pos]
