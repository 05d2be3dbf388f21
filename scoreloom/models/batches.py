"""Vectorized conversion between Arrow arrays of equal-length lists and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.ListArray, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
