"""Rebalancing of subject and product factors to minimise the L2 penalty.

An affine transform of one side's factors, with a compensating change to the other side, leaves
all predictions unchanged and affects only the penalty. With weak regularisation, alternating
least squares needs hundreds of iterations to converge to the optimal transform. It can instead be
computed directly from one small Gram matrix per side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Singular values below this fraction of the largest are rounding noise.
_NOISE_TOLERANCE = 1e-13


class AffineTransform(NamedTuple):
    shift: np.ndarray
    stretch: np.ndarray

    def apply(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [weights[:, 0], (weights[:, 1:] + self.shift) @ self.stretch]
        )


def compute_gram_matrix(weights: np.ndarray, rating_counts: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of [1, bias, factors] weighted by rating count. Sums across tasks."""
    augmented = np.column_stack([np.ones(len(weights)), weights])
    augmented *= np.sqrt(rating_counts)[:, None]
    return augmented.T @ augmented


def sum_squared_weights(*grams: np.ndarray) -> float:
    """Return the unscaled L2 term (the sum of squared biases and factors) from Gram matrices."""
    return float(sum(np.trace(gram[1:, 1:]) for gram in grams))


def find_optimal_transform(gram: np.ndarray, other_gram: np.ndarray) -> AffineTransform:
    """Find the transform of one side that allows the lowest combined penalty for both sides."""
    num_ratings, factor_sums = gram[0, 0], gram[0, 2:]
    hessian = other_gram[2:, 2:] + num_ratings * np.eye(len(factor_sums))
    shift = np.linalg.solve(hessian, other_gram[1, 2:] - factor_sums)
    update = np.outer(shift, factor_sums + num_ratings * shift / 2)

    other_sqrt = _matrix_sqrt(other_gram[2:, 2:])
    _, sigma, vh = np.linalg.svd(
        _matrix_sqrt(gram[2:, 2:] + update + update.T).T @ other_sqrt
    )
    min_sigma = max(sigma[0] * _NOISE_TOLERANCE, np.finfo(float).tiny)
    return AffineTransform(
        shift, other_sqrt @ vh.T / np.sqrt(np.maximum(sigma, min_sigma))
    )


def _matrix_sqrt(matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors * np.sqrt(np.maximum(eigenvalues, 0.0))
