"""Inputs and outputs of an alternating least squares (ALS) iteration, shared by all solvers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from aislerank.functions import balance
from aislerank.model.factor_model import CompactSubjects

# Later iterations move slowly in one direction, so extrapolate by this fraction of the last step.
_MOMENTUM = 0.9

# Subject or product weights: a DataFrame when shuffled, a matrix when broadcast.
Weights = DataFrame | np.ndarray


class FactorState(NamedTuple):
    """One side's `weights` after an iteration, and their rebalancing transform (`move`)."""

    weights: Weights
    move: balance.AffineTransform | None = None


class IterationResult(NamedTuple):
    """Updated product `weights`, squared `error`, and each side's `balance.compute_gram_matrix`.

    `weights_ahead` has momentum applied and is only valid if previous weights were supplied. The
    DataFrames are built on demand: each product's bias, and each side's `rating_count`, `bias` and
    `features`.
    """

    weights: Weights
    weights_ahead: Weights | None
    error: float
    grams: np.ndarray
    product_biases: Callable[[], DataFrame]
    subjects: Callable[[], CompactSubjects]
    products: Callable[[], DataFrame]


def apply_momentum(
    weights: np.ndarray, previous: np.ndarray, transform: balance.AffineTransform
) -> np.ndarray:
    """Extrapolate `weights` along the step taken from the transformed `previous` weights."""
    return weights + _MOMENTUM * (weights - transform.apply(previous))
