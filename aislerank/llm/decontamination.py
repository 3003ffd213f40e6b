"""Detect benchmark contamination and remove the affected documents.

An item-sized window slides over each text one word at a time, and its SimHash is looked up in an
index of benchmark items. On a near match, all passages of the text are compared with that item by
weighted shingle similarity. Exact search instead selects candidates from an inverted index of the
items' shingles. Both modes scan the corpus in place; only the detected leaks are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, pmod, struct, xxhash64

from aislerank.execution import (
    MeasuredFrame,
    get_broadcast_bytes,
    checkpoint_columnar,
    materialize,
)
from aislerank.functions.arrays import to_list_array
from aislerank.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
)
from aislerank.llm.frames import skew_aware_join
from aislerank.llm.hamming_index import (
    WindowFingerprints,
    WindowIndex,
    bytes_per_fingerprint,
)
from aislerank.llm.words import TokenizedTexts

# Matching ignores case, whitespace and punctuation.
_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# An odd multiplier from the SplitMix64 mixing function.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Weights are fixed-point integers (this value represents 1), so sums and ties are exact.
_WEIGHT_SCALE = 1 << 36

# Number of shingle matches between texts and items to aggregate at a time.
_MATCHES_PER_CHUNK = 1 << 20
_BYTES_PER_SHINGLE = 96
_MIN_PASS_BYTES = 1 << 18

_LEAK_DTYPE = np.dtype(
    [("text", "i8"), ("item", "i8"), ("similarity", "f8"), ("first_word", "i8")]
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A passage leaks an item if their similarity over shingles of `shingle_words` words is at least
    `min_similarity`. A passage is any run of words as long as the item, or shorter at either end of
    a text.

    If `radius` is set, candidates are selected by fingerprints within that Hamming distance.
    Verbatim copies are always found, and recall on edited copies is about 99% at 11 bits. To let
    items of similar length share a window size, a window may be shorter than its item by the
    fraction `size_slack`; all such windows of the item are then indexed. If `radius` is None, the
    search is exact.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    size_slack: float = 0.1

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"shingles need two words, and similarity must be a fraction: {self}"
            )
        if not (0 <= (self.radius or 0) <= 64 and 0 <= self.size_slack < 1):
            raise ValueError(
                f"the radius must be at most 64, and the slack a fraction: {self}"
            )

    def window_words(self, item_words: int) -> int:
        """Round an item's word count down to one of the window sizes shared by all items."""
        size = self.shingle_words
        while (next_size := math.floor(size / (1 - self.size_slack)) + 1) <= item_words:
            size = next_size
        return size


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the best `similarity` and its `first_word` for each `doc_id` and leaked `item_id`.

    Similarity is the weighted Jaccard index of distinct shingles. A shingle in the item has weight
    1 / (1 + ln(number of items containing it)), which downweights wording shared by many items. Any
    other shingle has weight 1. A benchmark over the broadcast limit is searched in multiple passes.

    Texts and items that are null or shorter than a shingle never match. Texts are never truncated.
    Items with the same words are deduplicated, keeping the smallest id. Rows with the same or a
    null `doc_id` are grouped together, and ties go to the earliest passage. Empty inputs give an
    empty result, and other columns are ignored.
    """
    indexes = _indexes(benchmark, settings)
    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()},"
        f" item_id {benchmark.schema['item_id'].dataType.simpleString()},"
        " similarity double, first_word bigint"
    )
    texts = documents.select("doc_id", "text")
    scans = (
        texts.mapInArrow(partial(_scan_batches, index, settings), schema)
        for index in indexes
    )
    leaks = reduce(DataFrame.unionByName, map(checkpoint_columnar, scans))
    sort_key = struct(-col("similarity"), "first_word")
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"),
        min_by("first_word", sort_key).alias("first_word"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows that leak a benchmark item (see `find_leaks`), filtering during the scan.

    Each row's full text is checked independently, regardless of its id. Null, empty and short texts
    are kept, all columns are preserved, and an empty input gives an empty result.
    """

    def drop_leaks(df: DataFrame, index: pa.Table) -> DataFrame:
        @arrow_udf("boolean")
        def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = _LeakFinder(index, settings)
            for texts in batches:
                clean_mask = np.ones(len(texts), bool)
                batch = pa.record_batch(
                    {"doc_id": np.arange(len(texts)), "text": texts}
                )
                for leaks in map(finder.leaks, iter_text_chunks([batch])):
                    clean_mask[leaks["doc_id"].to_numpy()] = False
                yield pa.array(clean_mask)

        return df.where(is_clean("text"))

    for pass_id, index in enumerate(_indexes(benchmark, settings)):
        documents = drop_leaks(
            checkpoint_columnar(documents) if pass_id else documents, index
        )
    return documents


def _indexes(benchmark: DataFrame, settings: LeakSettings) -> Iterator[pa.Table]:
    """Partition the weighted shingles by item into tables sized for the broadcast limit."""
    shingles = _build_weighted_shingles(benchmark, settings)
    pass_bytes = max(get_broadcast_bytes(benchmark.sparkSession), _MIN_PASS_BYTES)
    window_bytes = shingles.metrics["windows"] * bytes_per_fingerprint(
        settings.radius or 0
    )
    n_passes = (shingles.rows * _BYTES_PER_SHINGLE + window_bytes) // pass_bytes + 1
    return (
        shingles.frame.where(pmod("item", n_passes) == n).toArrow()
        for n in range(n_passes)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of `texts`, in order, and the word count per text."""
    words = TokenizedTexts.normalized(texts, _SEPARATOR_PATTERN)
    return words.hashes(), words.counts


def _shingles(
    word_hashes: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert `_hash_words` output to flattened shingle hashes and the shingle count per text."""
    hashes = word_hashes.view(np.uint64)
    mixed = hashes.copy()
    for step in range(1, size):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(31)
        mixed[:-step] += hashes[step:]
    counts = np.maximum(lengths - (size - 1), 0)
    return (
        mixed.view(np.int64)[concat_ranges(sizes_to_offsets(lengths)[:-1], counts)],
        counts,
    )


def _build_weighted_shingles(
    benchmark: DataFrame, settings: LeakSettings
) -> MeasuredFrame:
    """Compute the `weight` of each distinct `shingle` in each distinct `item`.

    `span` is the item's total shingle count. If a radius is set, the item's first row also holds
    its window fingerprints in `windows`.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(*_shingles(*_hash_words(texts), settings.shingle_words))

    def fingerprint_item(word_hashes: np.ndarray) -> np.ndarray | None:
        size = settings.window_words(len(word_hashes))
        if settings.radius is None or len(word_hashes) < size:
            return None
        return WindowFingerprints(word_hashes, size).of_size(size).view(np.int64)

    @arrow_udf("array<bigint>")
    def fingerprint_windows(texts: pa.Array) -> pa.Array:
        items = (
            hashes.values.to_numpy() for hashes in to_list_array(*_hash_words(texts))
        )
        return pa.array(map(fingerprint_item, items), pa.list_(pa.int64()))

    item_shingles = checkpoint_columnar(
        benchmark.select("item_id", hash_shingles("text"), fingerprint_windows("text"))
        .toDF("item_id", "shingles", "windows")
        .groupBy("shingles", "windows")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": xxhash64("shingles"), "span": F.size("shingles")})
        .selectExpr("*", "posexplode(array_distinct(shingles)) AS (n, shingle)")
        .selectExpr(
            "item", "item_id", "span", "shingle", "if(n = 0, windows, NULL) AS windows"
        )
    )
    counts = materialize(item_shingles.groupBy("shingle").count().where("count > 1"))
    weight = f"bigint({_WEIGHT_SCALE} / (1 + ln(coalesce(count, 1)))) AS weight"
    weighted = skew_aware_join(item_shingles, counts, "shingle").selectExpr(
        *item_shingles.columns, weight
    )
    return materialize(weighted, windows="coalesce(sum(array_size(windows)), 0)")


def _scan_batches(
    index: pa.Table, settings: LeakSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_LeakFinder(index, settings).leaks, iter_text_chunks(batches))


class _LeakFinder:
    """Finds leaks for one pass using forward and inverted shingle indexes and a window index."""

    def __init__(self, index: pa.Table, settings: LeakSettings) -> None:
        self._settings = settings
        index = index.sort_by("item")
        self._shingles = index["shingle"].to_numpy()
        self._weights = index["weight"].to_numpy()
        _, self._items, sizes = np.unique(
            index["item"].to_numpy(), return_inverse=True, return_counts=True
        )
        self._item_offsets = sizes_to_offsets(sizes)
        first_rows = index.take(self._item_offsets[:-1])
        self._ids = first_rows["item_id"].combine_chunks()
        self._spans = first_rows["span"].to_pylist()
        self._totals = np.add.reduceat(self._weights, self._item_offsets[:-1])

        self._by_shingle = np.argsort(self._shingles)
        self._known, self._uses = np.unique(self._shingles, return_counts=True)
        self._use_offsets = sizes_to_offsets(self._uses)
        # Prefilter on the low hash bits so most non-matching shingles skip the binary search.
        self._mask = (1 << max(20, (8 * len(self._known)).bit_length())) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._known & self._mask] = True

        windows = first_rows["windows"].combine_chunks()
        item_idx = windows.value_parent_indices().to_numpy()
        sizes = [
            settings.window_words(span + settings.shingle_words - 1)
            for span in self._spans
        ]
        fingerprints = windows.flatten().to_numpy().view(np.uint64)
        self._windows = WindowIndex(
            item_idx, np.array(sizes)[item_idx], fingerprints, settings.radius or 0
        )

    def leaks(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best-matching passage for each text and leaked item."""
        hashed_words = _hash_words(chunk["text"])
        shingles, counts = _shingles(*hashed_words, self._settings.shingle_words)
        offsets = sizes_to_offsets(counts)
        scored_pairs = []
        if self._settings.radius is None:
            candidates = self._sharing_enough(shingles, offsets)
        else:
            candidates = self._windows.close_pairs(*hashed_words)
        for text_idx, pairs in groupby(candidates, key=itemgetter(0)):
            matcher = _PassageMatcher(
                shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            for _, item_idx in pairs:
                rows = slice(*self._item_offsets[item_idx : item_idx + 2])
                best = matcher.best(
                    self._shingles[rows], self._weights[rows], self._spans[item_idx]
                )
                scored_pairs.append((text_idx, item_idx, *best))
        matches = np.array(scored_pairs, _LEAK_DTYPE)
        matches = matches[matches["similarity"] >= self._settings.min_similarity]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(matches["text"]),
                "item_id": self._ids.take(matches["item"]),
                "similarity": matches["similarity"],
                "first_word": matches["first_word"],
            }
        )

    def _sharing_enough(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield sorted (text, item) pairs sharing at least `min_similarity` of the item's weight.

        No other pair can leak: a passage's overlap with an item is bounded by the whole text's
        overlap, and the weight of their union is at least that of the item.
        """
        positions = np.flatnonzero(self._occupied.take(shingles & self._mask))
        codes = np.searchsorted(self._known, shingles[positions])
        is_indexed = self._known.take(codes, mode="clip") == shingles[positions]
        if not is_indexed.any():
            return
        text_idx = np.searchsorted(offsets, positions[is_indexed], side="right") - 1
        n_shingles = len(self._known)
        n_items = len(self._totals)
        text_idx, codes = np.divmod(
            np.unique(text_idx * n_shingles + codes[is_indexed]), n_shingles
        )
        starts = self._use_offsets[codes]
        sizes = self._uses[codes]
        # Assign each text to the chunk of its first match so its sums are never split.
        chunk_ids = (
            sizes_to_offsets(sizes)[np.searchsorted(text_idx, text_idx)]
            // _MATCHES_PER_CHUNK
        )
        for chunk in (
            slice(*bounds) for bounds in pairwise(run_offsets(chunk_ids).tolist())
        ):
            rows = self._by_shingle[concat_ranges(starts[chunk], sizes[chunk])]
            keys = text_idx[chunk].repeat(sizes[chunk]) * n_items + self._items[rows]
            pairs, groups = np.unique(keys, return_inverse=True)
            overlap = np.zeros(len(pairs), np.int64)
            np.add.at(overlap, groups, self._weights[rows])
            is_candidate = (
                overlap / self._totals[pairs % n_items] >= self._settings.min_similarity
            )
            yield from (divmod(pair, n_items) for pair in pairs[is_candidate].tolist())


class _PassageMatcher:
    """Indexes one text's shingles to score all its passages against an item in a single sweep."""

    def __init__(self, shingles: np.ndarray) -> None:
        self._order = np.argsort(shingles, kind="stable")
        self._sorted = shingles[self._order]
        duplicates = np.flatnonzero(self._sorted[1:] == self._sorted[:-1])
        self._previous = np.full(len(shingles), np.iinfo(np.int64).min)
        self._previous[self._order[duplicates + 1]] = self._order[duplicates]

    def best(
        self, shingles: np.ndarray, weights: np.ndarray, span: int
    ) -> tuple[float, int]:
        """Return the highest similarity to an item and the start of the first passage reaching it.

        A window of `span` shingles slides over the text. To count duplicates once, a shingle is
        added when it enters the window or its previous occurrence leaves, whichever is later, and
        is subtracted when it leaves.
        """
        starts, ends = (
            np.searchsorted(self._sorted, shingles, side) for side in ("left", "right")
        )
        hits = self._order[concat_ranges(starts, ends - starts)]
        if not len(hits):
            return 0.0, 0
        start = max(hits.min() - span + 1, 0)
        end = min(hits.max() + span, len(self._order))
        positions = np.arange(start, end)
        # Weight per position: column 0 if the shingle is in the item, column 1 otherwise.
        values = np.tile([0, _WEIGHT_SCALE], (len(positions), 1))
        values[hits - start, 0], values[hits - start, 1] = (
            weights.repeat(ends - starts),
            0,
        )
        deltas = np.pad(-values, ((span, 0), (0, 0)))
        np.add.at(
            deltas,
            np.maximum(positions, self._previous[start:end] + span) - start,
            values,
        )
        overlap, unmatched = deltas.cumsum(axis=0).T
        similarities = overlap / (weights.sum() + unmatched)
        best_step = similarities.argmax()
        return similarities[best_step], max(start + best_step - span + 1, 0)
