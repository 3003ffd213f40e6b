"""Sliding-window SimHash fingerprints, searched by multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from aislerank.llm.batches import sizes_to_offsets, concat_ranges

_FINGERPRINT_BITS = 64
_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16

# The odd multipliers from the SplitMix64 mixing function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Number of window positions fingerprinted at a time; small enough to fit in the CPU cache.
_TILE_WORDS = 8192


class WindowFingerprints:
    """Computes the SimHash of every window of a word sequence, using word bigrams as features.

    Prefix sums of the feature bits make each window O(1) regardless of length. The 64 counters are
    packed into a few machine words; overflows cancel out when the prefix sums are subtracted.
    """

    def __init__(self, word_hashes: np.ndarray, longest: int) -> None:
        hashes = word_hashes.view(np.uint64)
        features = hashes[:-1] * _HASH_MULTIPLIERS[0] + hashes[1:]
        for multiplier in _HASH_MULTIPLIERS:
            features *= multiplier
            features ^= features >> np.uint64(31)
        self._counter = np.min_scalar_type(longest)
        bits = np.zeros((len(hashes), _FINGERPRINT_BITS), self._counter)
        bits[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
        self._totals = np.cumsum(bits.view(np.uint64), axis=0)

    def of_size(self, window_size: int) -> np.ndarray:
        """Fingerprint each window of `window_size` words by a majority vote on its feature bits."""
        end_totals = self._totals[window_size - 1 :]
        bit_counts = (end_totals - self._totals[: len(end_totals)]).view(self._counter)
        return np.packbits(bit_counts.ravel() > (window_size - 1) // 2).view(np.uint64)


def block_probe_masks(radius: int) -> np.ndarray:
    """Return all possible XOR masks for the closest block of two fingerprints within `radius`."""
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _NUM_BLOCKS]


def bytes_per_fingerprint(radius: int) -> int:
    return 8 * _NUM_BLOCKS * len(block_probe_masks(radius))


class HammingIndex:
    """Finds every fingerprint within Hamming distance `radius` of a query.

    Two such fingerprints differ by at most a quarter of the radius in at least one of their four
    16-bit blocks. Each block's table indexes a fingerprint under every value within that distance,
    so a query takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        probes = block_probe_masks(radius)
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ probes).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(probes)
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of query and neighbour indices. A pair may appear once per block."""
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            starts = offsets[block[hits]]
            sizes = offsets[1:][block[hits]] - starts
            query_idx = np.repeat(hits, sizes)
            entry_idx = entries[concat_ranges(starts, sizes)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            if is_match.any():
                yield query_idx[is_match], entry_idx[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class WindowIndex:
    """Indexes the items' window fingerprints, with one Hamming index per window size."""

    def __init__(
        self,
        items: np.ndarray,
        sizes: np.ndarray,
        fingerprints: np.ndarray,
        radius: int,
    ) -> None:
        self._longest = int(sizes.max(initial=1))
        self._indexes = [
            (
                size,
                items[sizes == size],
                HammingIndex(fingerprints[sizes == size], radius),
            )
            for size in np.unique(sizes).tolist()
        ]

    def close_pairs(self, hashes: np.ndarray, counts: np.ndarray) -> list[list[int]]:
        """Return the sorted, distinct (text, item) pairs that have windows within the radius.

        `hashes` holds the flattened word hashes and `counts` the word count per text. A window
        starts at every word. It may also extend into padding at either end of its text by a quarter
        of its size, so that items truncated at a text boundary are still found.
        """
        padding = self._longest // 4
        starts = sizes_to_offsets(counts + padding)[:-1] + padding
        padded = np.empty(len(hashes) + padding * (len(counts) + 1), hashes.dtype)
        padded[concat_ranges(starts, counts)] = hashes
        padded[np.append(0, starts + counts)[:, None] + np.arange(padding)] = np.arange(
            padding
        )

        pairs = [np.empty((0, 2), np.int64)]
        for offset in range(0, len(padded), _TILE_WORDS):
            end = offset + _TILE_WORDS + self._longest
            tile = WindowFingerprints(padded[offset:end], self._longest)
            for size, items, index in self._indexes:
                for windows, entries in index.search(tile.of_size(size)[:_TILE_WORDS]):
                    begin = offset + windows + size // 4
                    end = offset + windows + size - size // 4
                    text_idx = np.searchsorted(starts, begin, side="right") - 1
                    in_bounds = (text_idx >= 0) & (
                        end <= starts[text_idx] + counts[text_idx]
                    )
                    pairs.append(np.column_stack([text_idx, items[entries]])[in_bounds])
        return np.unique(np.concatenate(pairs), axis=0).tolist()
