"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def logistic(x: np.ndarray) -> np.ndarray:
    """Compute the sigmoid 1 / (1 + exp(-x)), saturating to exactly 0 or 1 for extreme values."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unnest(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into (parent row indices, elements)."""
    combined = lists.combine_chunks()
    lengths = combined.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(combined)), lengths), combined.flatten().to_numpy()
