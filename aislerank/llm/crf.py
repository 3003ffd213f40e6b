"""Features and inference for a word-level linear-chain CRF (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa

from aislerank.llm.batches import sizes_to_offsets, concat_ranges

# Features are hashed to weight matrix row indices of at most this many bits.
FEATURE_BITS = 17

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WordFeatures:
    """Hashed features for one or more distinct words.

    Features are prefixes and suffixes of up to four characters, the lexicon class, and character
    n-grams up to trigrams. The n-grams are normalized by word length so that one long word cannot
    dominate its neighbours.
    """

    def __init__(
        self, words: pa.Array, lexicon_classes: np.ndarray, bits: int = FEATURE_BITS
    ) -> None:
        hash_prefixes = partial(_hash_prefixes, bits)
        padded_text = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
        chars = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        boundaries = np.flatnonzero(chars == ord(" "))
        self._starts = boundaries[:-1]
        ends = boundaries[1:]
        self._lengths = np.diff(boundaries)
        self._scales = (self._lengths**-0.5).astype(np.float32)[:, None]

        positions = np.arange(ends[-1])
        limits = np.repeat(ends, self._lengths)
        affix_lengths = range(1, _MAX_AFFIX_LENGTH + 1)
        ngram_chars = (
            chars[np.minimum(positions + n, limits)] for n in range(_MAX_NGRAM_LENGTH)
        )
        self._grams = hash_prefixes(1, ngram_chars)
        self._whole = [
            *hash_prefixes(
                2, (chars[np.minimum(self._starts + n, ends)] for n in affix_lengths)
            ),
            *hash_prefixes(
                3, (chars[np.maximum(ends - n, self._starts)] for n in affix_lengths)
            ),
            *hash_prefixes(4, [lexicon_classes.astype(np.uint32)]),
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's summed feature weights, with one column per label."""
        char_scores = sum(weights.take(rows, axis=0) for rows in self._grams)
        word_scores = sum(weights.take(rows, axis=0) for rows in self._whole)
        return word_scores + self._scales * np.add.reduceat(char_scores, self._starts)

    def gradient(self, score_gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through `scores`, returning the active weight rows and their gradient."""
        active_rows, inverse = np.unique(
            np.concatenate(self._grams + self._whole), return_inverse=True
        )

        def compute_label_gradient(word_grad: np.ndarray) -> np.ndarray:
            char_grad = np.repeat(word_grad * self._scales[:, 0], self._lengths)
            values = [char_grad] * len(self._grams) + [word_grad] * len(self._whole)
            return np.bincount(inverse, np.concatenate(values))

        return (
            active_rows,
            np.stack([compute_label_gradient(column) for column in score_gradient.T]).T,
        )


def _hash_prefixes(
    bits: int, kind: int, chars: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Hash each prefix of `chars`, shortest first, to weight matrix row indices."""
    rows, state = [], np.uint32(kind << 24)
    for char in chars:
        state = (state ^ char) * _HASH_MULTIPLIER
        state ^= state >> np.uint32(15)
        rows.append((state * _HASH_MULTIPLIER) >> np.uint32(32 - bits))
    return rows


def forward_backward(
    potentials: np.ndarray,
    codes: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    `codes` holds concatenated sequences of the given `lengths` as row indices into `potentials`,
    which must be positive. Sequences are batched: words are packed by position, longest sequence
    first, so each time step is a single matrix multiplication.
    """
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    offsets = sizes_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = offsets[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    packed_codes = np.empty_like(codes)
    packed_codes[packed_idx] = codes
    bounds = offsets.tolist()
    positions = range(1, len(batch_sizes))

    def get_step_slices(position: int) -> tuple[slice, slice]:
        """Return the previous and current row slices for sequences that reach `position`."""
        start, middle, end = bounds[position - 1 : position + 2]
        return slice(start, start + end - middle), slice(middle, end)

    exp_transitions = np.exp(transitions - transitions.max()).astype(potentials.dtype)
    ones = np.ones((len(exp_transitions), 1), exp_transitions.dtype)
    emissions = potentials.take(packed_codes, axis=0)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for previous, current in map(get_step_slices, positions):
        unnormalized = (forward[previous] @ exp_transitions) * emissions[current]
        scale = unnormalized @ ones
        forward[current] = unnormalized / scale
        emissions[current] /= scale
    transition_sums = np.zeros_like(exp_transitions)
    for previous, current in map(get_step_slices, reversed(positions)):
        weighted_backward = emissions[current] * backward[current]
        backward[previous] = weighted_backward @ exp_transitions.T
        transition_sums += forward[previous].T @ weighted_backward
    forward *= backward
    forward /= forward @ ones
    return forward.take(packed_idx, axis=0), transition_sums * exp_transitions
