"""Utilities for splitting and regrouping a task's Arrow batches to bound its memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. The working arrays use about 20 times as much memory.
CHUNK_BYTES = 3 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal values in non-empty columns, then the end offset."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about `chunk_bytes` each, without splitting any string or binary value."""
    if len(values) == 0:
        return []
    starts = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text` each."""
    for batch in batches:
        yield from (batch[rows] for rows in chunk_slices(batch["text"], chunk_bytes))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream each group as batches without buffering it. Rows must be sorted by non-null keys."""

    def iter_keyed_runs():
        for batch in filter(len, batches):
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch[start:end]

    for _, runs in groupby(iter_keyed_runs(), key=itemgetter(0)):
        yield map(itemgetter(1), runs)
