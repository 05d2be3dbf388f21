"""Arrow and NumPy conversion helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


def slice_batch(
    columns: Sequence[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch into slices of about ``limit`` bytes or list elements, measured on the first column.

    A slice exceeds the limit by at most one value.
    """
    first_col = columns[0]
    sizes = (
        pc.list_value_length(first_col)
        if pa.types.is_list(first_col.type)
        else pc.binary_length(first_col)
    )
    slice_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(first_col)]):
        yield [values[start:end] for values in columns]


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_and_bytes(
    strings: pa.BinaryArray | pa.StringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string offsets and a zero-copy view of the contiguous byte buffer."""
    if not len(strings):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and bytes. This is the inverse of ``offsets_and_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)
