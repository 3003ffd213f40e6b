"""Dot-product scoring of a batch of subject vectors against one product shard, inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislerank.functions.arrays import batch_slices, to_matrix


class ProductIndex(NamedTuple):
    """Products in ascending id order; product p has the vector `vectors[slots[p]]`.

    Vectors are deduplicated before scoring. Matrix multiplication may round each column
    differently, which would otherwise break exact ties arbitrarily.
    """

    ids: pa.Array
    vectors: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, products: pa.Table) -> ProductIndex:
        products = products.sort_by("product_id")
        matrix = to_matrix(products["features"]) + 0.0
        row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        unique_indices, slots = np.unique(first_indices[inverse], return_inverse=True)
        return cls(
            products["product_id"].combine_chunks(), matrix[unique_indices], slots
        )

    def scores(self, subjects: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and the dot products with every product for each subject batch."""
        for rows in batch_slices(len(subjects), len(self.slots), at_least=128):
            yield rows, (subjects[rows] @ self.vectors.T).take(self.slots, axis=1)

    def score_each(
        self, subjects: np.ndarray, product_indices: np.ndarray
    ) -> np.ndarray:
        """Score one product per subject, identically on any shard, so merging preserves ties."""
        return (subjects * self.vectors[self.slots[product_indices]]).sum(axis=1)


def best_unseen(
    index: ProductIndex,
    subjects: np.ndarray,
    seen: pa.ListArray,
    k: int,
    decimals: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and scores of each subject's top-k unseen products; padding scores -inf."""

    def round_scores(values: np.ndarray) -> np.ndarray:
        return values if decimals is None else values.round(decimals)

    top_idx = np.empty((len(subjects), k), dtype=np.int64)
    top_scores = np.empty((len(subjects), k))
    for rows, scores in index.scores(subjects):
        seen_ids = seen[rows]
        scores = round_scores(scores)
        row_idx = np.arange(len(scores))
        seen_rows = np.repeat(row_idx, pc.list_value_length(seen_ids).fill_null(0))
        seen_cols = np.asarray(
            pc.index_in(seen_ids.flatten(), value_set=index.ids).fill_null(-1)
        )
        scores[seen_rows[seen_cols >= 0], seen_cols[seen_cols >= 0]] = -np.inf
        for rank in range(k):
            # argmax returns the first maximum, so ties go to the lowest product id.
            max_idx = scores.argmax(axis=1)
            rescored = round_scores(index.score_each(subjects[rows], max_idx))
            top_idx[rows, rank] = max_idx
            top_scores[rows, rank] = np.where(
                scores[row_idx, max_idx] > -np.inf, rescored, -np.inf
            )
            scores[row_idx, max_idx] = -np.inf
    order = np.lexsort((top_idx, -top_scores))
    return np.take_along_axis(top_idx, order, axis=1), np.take_along_axis(
        top_scores, order, axis=1
    )
