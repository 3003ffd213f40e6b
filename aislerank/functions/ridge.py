"""Batched ridge regression: the inner step of alternating least squares.

An entity is a subject or a product. Its weights are its bias followed by its factors, and they
are fitted to its ratings while the weights of its partners on the other side are held fixed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from aislerank.functions.arrays import batch_slices

# A penalty below this fraction of a system's trace would be lost to rounding and leave it singular.
_MIN_RELATIVE_RIDGE = 1e-14


class RegressionBatch(NamedTuple):
    """Ratings grouped by entity: entity e has `sizes[e]` rows, starting at `starts[e]`."""

    design: np.ndarray
    partners: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def only(self, entities: np.ndarray) -> RegressionBatch:
        return self._replace(starts=self.starts[entities], sizes=self.sizes[entities])


def build_regressions(
    partner_weights: np.ndarray,
    partners: np.ndarray,
    residuals: np.ndarray,
    sizes: np.ndarray,
) -> RegressionBatch:
    """Build a batch from mean-centred ratings. `partners` indexes into `partner_weights`."""
    design = partner_weights.copy()
    design[:, 0] = 1.0
    targets = residuals - partner_weights[partners, 0]
    return RegressionBatch(design, partners, targets, np.cumsum(sizes) - sizes, sizes)


def solve(
    batch: RegressionBatch, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entity's fitted weights and residual sum of squares.

    Entities with the same rating count are solved together. Most have far fewer ratings than
    weights; for them the dual system, with one equation per rating, is smaller.
    """
    num_weights = batch.design.shape[1]
    weights = np.empty((len(batch.sizes), num_weights))
    errors = np.empty(len(batch.sizes))
    for size in np.unique(batch.sizes):
        size_group = np.flatnonzero(batch.sizes == size)
        for chunk in batch_slices(len(size_group), int(size) * num_weights):
            entities = size_group[chunk]
            rows = batch.starts[entities, None] + np.arange(size)
            x = batch.design[batch.partners[rows]]
            y = batch.targets[rows, None]
            if size < num_weights:
                solution = x.mT @ _solve_regularized(x @ x.mT, y, penalties[entities])
            else:
                solution = _solve_regularized(x.mT @ x, x.mT @ y, penalties[entities])
            weights[entities] = solution[..., 0]
            errors[entities] = np.square(y - x @ solution).sum(axis=(1, 2))
    return weights, errors


def compute_moments(batch: RegressionBatch) -> np.ndarray:
    """Compute [X y]'[X y] per entity. Moments are additive, so its ratings can span tasks."""
    dim = batch.design.shape[1] + 1
    moments = np.empty((len(batch.sizes), dim, dim))
    for entity, (start, size) in enumerate(zip(batch.starts, batch.sizes)):
        rows = slice(start, start + size)
        augmented = np.column_stack(
            [batch.design[batch.partners[rows]], batch.targets[rows]]
        )
        moments[entity] = augmented.T @ augmented
    return moments


def accumulate_packed_moments(
    packed: np.ndarray,
    entities: np.ndarray,
    partner_weights: np.ndarray,
    partners: np.ndarray,
    residuals: np.ndarray,
) -> None:
    """Accumulate ratings in place. `entities` indexes `packed`; `partners`, `partner_weights`.

    Each packed row is the upper triangle of [X y b]'[X y b], where b holds the partners' biases.
    """
    width = partner_weights.shape[1]
    triu_idx = np.ravel_multi_index(np.triu_indices(width + 2), (width + 2, width + 2))
    design = np.column_stack([partner_weights, partner_weights[:, [0, 0]]])
    design[:, 0] = 1.0
    order = np.argsort(entities, kind="stable")
    sizes = np.bincount(entities)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        size_group = np.flatnonzero(sizes == size)
        for chunk in batch_slices(
            len(size_group), 4 * (width + 2) * max(int(size), width + 2)
        ):
            rows = order[starts[size_group[chunk], None] + np.arange(size)]
            xyb = design[partners[rows]]
            xyb[..., width] = residuals[rows] - xyb[..., width]
            packed[size_group[chunk]] += (
                (xyb.mT @ xyb).reshape(len(rows), -1).take(triu_idx, axis=1)
            )


def unpack_moments(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `accumulate_packed_moments` sums into entity moments and the partners' Gram matrix."""
    dim = math.isqrt(2 * packed.shape[1])
    idx = np.empty((dim, dim), int)
    triu_idx = np.triu_indices(dim)
    idx[triu_idx] = idx.T[triu_idx] = np.arange(packed.shape[1])
    gram_cols = [0, dim - 1, *range(1, dim - 2)]
    return (
        packed.take(idx[:-1, :-1], axis=1),
        packed.sum(axis=0)[idx[np.ix_(gram_cols, gram_cols)]],
    )


def solve_moments(
    moments: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `solve`, but from each entity's summed `compute_moments` output."""
    gram = moments[:, :-1, :-1]
    xty = moments[:, :-1, -1:]
    yty = moments[:, -1, -1]
    solution = _solve_regularized(gram, xty, penalties)
    errors = yty + (solution.mT @ (gram @ solution - 2 * xty))[:, 0, 0]
    return solution[..., 0], np.maximum(errors, 0.0)


def _solve_regularized(
    gram: np.ndarray, rhs: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    ridge = np.maximum(
        penalties, _MIN_RELATIVE_RIDGE * np.trace(gram, axis1=1, axis2=2)
    )
    return np.linalg.solve(gram + ridge[:, None, None] * np.eye(gram.shape[1]), rhs)
