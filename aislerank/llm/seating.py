"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on the seating arrangement only through each dish's table count. The sampler
therefore draws that count directly, marginalising over individual customers' table assignments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np

from aislerank.functions.arrays import batch_slices
from aislerank.llm.batches import run_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_LOGIT_RANGE = 700.0
_BISECTION_STEPS = 60


class RowRandom:
    """A random number generator with one stream per row, seeded only by the row's integer keys.

    Samples are therefore deterministic regardless of partitioning and task retries.
    """

    def __init__(self, *keys: np.ndarray | int) -> None:
        self._states = np.zeros(1, np.uint64)
        for key in keys:
            self._states = self._next() ^ np.asarray(key, np.int64).view(np.uint64)

    def _next(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        self._states[rows] += _STEP
        bits = self._states[rows]
        bits = (bits ^ (bits >> 30)) * _FIRST
        bits = (bits ^ (bits >> 27)) * _SECOND
        return bits ^ (bits >> 31)

    def uniform(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return ((self._next(rows) >> 12) + 0.5) / 2.0**52

    def normal(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.uniform(rows))) * np.cos(
            2 * np.pi * self.uniform(rows)
        )

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample gamma variates by rejection at shape + 1 and rescaling (Marsaglia and Tsang, 2000)."""
        samples = np.empty(len(shapes))
        rows = np.arange(len(shapes))
        while len(rows):
            centre = shapes[rows] + 2 / 3
            noise = self.normal(rows)
            cube = np.maximum(1 + noise / np.sqrt(9 * centre), 1e-100) ** 3
            samples[rows] = centre * cube
            log_accept_prob = noise**2 / 2 + centre * (1 - cube + np.log(cube))
            rows = rows[np.log(self.uniform(rows)) >= log_accept_prob]
        return samples * self.uniform() ** (1 / shapes)

    def inverse_gaussian(self, mean: float, shape: float) -> np.ndarray:
        """Sample inverse Gaussian variates by the two-root transformation (Michael et al., 1976)."""
        scaled_chi2 = mean * self.normal() ** 2 / (2 * shape)
        ratio = 1 + scaled_chi2 + np.sqrt(scaled_chi2 * (scaled_chi2 + 2))
        return mean * np.where(self.uniform() * (1 + ratio) < 1, ratio, 1 / ratio)

    def binomial(
        self, rows: np.ndarray, trials: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        generators = map(np.random.default_rng, self._next(rows).tolist())
        return np.array(
            [g.binomial(n, p) for g, n, p in zip(generators, trials, probs)], int
        )


def log_stirling(discount: float) -> Iterator[np.ndarray]:
    """Yield rows of log generalised Stirling numbers for 0, 1, 2, ... customers.

    Entry t is the log of the total weight of all seating arrangements with t tables.
    """
    log_weights = np.zeros(1)
    for n_customers in count():
        yield log_weights
        log_existing = log_weights[1:] + np.log(
            n_customers - discount * np.arange(1, n_customers + 1)
        )
        log_weights = np.concatenate(
            [[-np.inf], np.logaddexp(log_weights[:-1], log_existing), log_weights[-1:]]
        )


def sample_new_table_weights(
    tables: np.ndarray, discount: float, strength: float, rng: RowRandom
) -> np.ndarray:
    """Sample each restaurant's new-table weight, with mean `strength + discount * tables`.

    A restaurant's dishes are conditionally independent given this auxiliary variable, so separate
    tasks can resample them in parallel.
    """
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: RowRandom,
    max_exact_customers: int | None = None,
) -> np.ndarray:
    """Sample each dish's table count t in proportion to its Stirling number times rate^t.

    A dish's rate is its restaurant's new-table weight times its probability under the parent.
    Computing exact weights is quadratic in the largest customer count. If `max_exact_customers` is
    set, dishes with more customers use a binomial approximation with the same mean and variance.
    """
    tables = np.minimum(customers, 1)
    quantiles = rng.uniform()
    log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
    is_exact = customers <= (max_exact_customers or np.inf)
    exact_rows = np.flatnonzero((customers > 1) & is_exact)
    exact_rows, stirling = exact_rows[np.argsort(customers[exact_rows])], log_stirling(
        discount
    )
    for start, end in pairwise(
        run_offsets(customers[exact_rows]) if len(exact_rows) else ()
    ):
        n_customers = customers[exact_rows[start]]
        log_weights = next(row for row in stirling if len(row) > n_customers)[1:, None]
        for rows in (
            exact_rows[start:end][batch]
            for batch in batch_slices(end - start, n_customers)
        ):
            logits = log_weights + np.arange(n_customers)[:, None] * log_rates[rows]
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[rows] += (cum_weights < quantiles[rows] * cum_weights[-1]).sum(
                axis=0
            )
    approx_rows = np.flatnonzero(~is_exact)
    extra_tables = rng.binomial(
        approx_rows,
        *_binomial_approximation(
            customers[approx_rows] - 1, log_rates[approx_rows], discount
        ),
    )
    tables[approx_rows] = np.minimum(1 + extra_tables, customers[approx_rows])
    return tables


def _binomial_approximation(
    extra_customers: np.ndarray, log_rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return binomial parameters (n, p) for the number of tables beyond the first.

    The mean and variance are derived from the z that solves
    extra_customers = rate * z * (1 - z)^(discount - 1).
    """
    logit = np.zeros(len(extra_customers))
    step = _LOGIT_RANGE
    for _ in range(_BISECTION_STEPS):
        log_z = -np.logaddexp(0, -logit)
        log1m_z = -np.logaddexp(0, logit)
        step /= 2
        logit += step * np.sign(
            np.log(extra_customers) - log_rates - log_z + (1 - discount) * log1m_z
        )
    mean = np.minimum(
        np.exp(log_rates) * -np.expm1(discount * log1m_z) / discount, extra_customers
    )
    mean_minus_variance = (
        extra_customers * np.exp(log1m_z) / (1 - discount * np.exp(log_z))
    )
    trials = np.clip(np.round(mean**2 / mean_minus_variance), np.ceil(mean), 1e15)
    return trials.astype(np.int64), mean / trials
