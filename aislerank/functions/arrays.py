"""Vector conversions between Arrow batches and NumPy inside a task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements per working array. Work is batched to this size so that it fits in the CPU cache.
WORKING_CELLS = 1 << 19


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary(rows: np.ndarray, is_valid: np.ndarray | None = None) -> pa.Array:
    """Serialise rows of doubles to binary values, which Spark transfers far faster than arrays.

    If an `is_valid` mask is given, the rows fill its true positions and the rest are null.
    """
    is_valid = np.ones(len(rows), bool) if is_valid is None else is_valid
    offsets = np.concatenate([[0], np.cumsum(is_valid)]) * (
        8 * math.prod(rows.shape[1:])
    )
    buffers = (
        np.packbits(is_valid, bitorder="little"),
        offsets.astype(np.int32),
        rows.ravel(),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(is_valid), list(map(pa.py_buffer, buffers))
    )


def from_binary(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise the output of `to_binary`. The input must be non-empty and have no nulls."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False))).reshape(
        len(values), -1
    )


def find_indices(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, which must contain them all."""
    return np.asarray(pc.index_in(values, value_set=value_set))


def batch_slices(count: int, cells_per_item: int, at_least: int = 1) -> list[slice]:
    """Split `count` items into slices sized to fit one working array."""
    batch_size = max(at_least, WORKING_CELLS // max(1, cells_per_item))
    return [
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    ]


def to_weights(factors: pa.Table) -> np.ndarray:
    """Stack the `bias` and `features` columns into one matrix, with the bias first."""
    return np.column_stack([factors["bias"], to_matrix(factors["features"])])


def from_weights(weights: np.ndarray) -> dict[str, pa.Array]:
    return {"bias": pa.array(weights[:, 0]), "features": from_matrix(weights[:, 1:])}
