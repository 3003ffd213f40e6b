"""Task-local top-k inner product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Initial scan depth in the sorted lists. The depth doubles every round.
_INITIAL_DEPTH = 8

# The threshold combines components of different rows and could overflow an integer. It is summed in
# floating point instead, and padded by a margin larger than the rounding error.
_ROUNDING_MARGIN = 1e-12


@dataclass
class ScoreWindow:
    """The top `size` rows seen so far with scores in [`low`, `high`]. The lower index wins ties."""

    low: int
    high: int
    size: int
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def bar(self) -> int:
        """The minimum score a new row needs to enter the window."""
        return int(self.scores[-1]) if len(self.scores) == self.size else self.low

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        in_range = (scores >= self.bar) & (scores <= self.high)
        if in_range.any():
            rows = np.concatenate([self.rows, rows[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_indices = np.lexsort((rows, -scores))[: self.size]
            self.rows, self.scores = rows[top_indices], scores[top_indices]


class SortedLists:
    """An index over integer vectors, with row indices sorted by value for each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._rising = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._falling = self._rising[:, ::-1]

    def search(
        self, query: np.ndarray, eligible: np.ndarray, windows: Sequence[ScoreWindow]
    ) -> int:
        """Fill the windows with the top eligible rows and return the number of rows scored.

        Lists are scanned in descending order where the query is positive and ascending order where
        it is negative, so no unseen row can score above the threshold: the dot product of the query
        and the last components read. A row that equals a window's minimum score (`bar`) may still
        win the tie, so a window is complete only once the threshold is strictly below that score.
        """
        positive_dims = np.flatnonzero(query > 0) if query.any() else np.array([0])
        negative_dims = np.flatnonzero(query < 0)
        active_dims = np.concatenate([positive_dims, negative_dims])
        query = query.astype(np.int64)
        unseen = eligible.copy()
        depths, scored_count = slice(0, _INITIAL_DEPTH), 0
        while windows and unseen.any():
            scanned = np.vstack(
                [
                    self._falling[positive_dims, depths],
                    self._rising[negative_dims, depths],
                ]
            )
            is_scanned = np.zeros(len(unseen), bool)
            is_scanned[scanned] = True
            rows = np.flatnonzero(is_scanned & unseen)
            unseen[rows] = False
            scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            for window in windows:
                window.offer(rows, scores)
            terms = (
                query[active_dims] * self._vectors[scanned[:, -1], active_dims]
            ).astype(float)
            threshold = float(terms.sum() + _ROUNDING_MARGIN * np.abs(terms).sum())
            windows = [window for window in windows if threshold >= window.bar]
            depths = slice(depths.stop, 2 * depths.stop)
            scored_count = scored_count + len(rows)
        return scored_count
