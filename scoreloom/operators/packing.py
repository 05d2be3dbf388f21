"""Pack each customer's sorted cells into one row, the final step in building a wide table. Runs on executors.

This uses Arrow because Spark SQL cannot build a sparse vector, and its ``pivot`` allocates a full-width
aggregation buffer per customer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def pack_cells(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack ``(id, source_no, feature_no, value, feature_no, value, ...)`` records, sorted by id, into one row per id.

    ``widths`` gives the number of features per source. Entries with a negative feature number are ignored.
    """
    for batch, offsets in _align_batches_by_customer(batches):
        row_idx = np.repeat(
            np.arange(len(offsets)), np.diff(offsets, append=len(batch))
        )
        source_nos, *pairs = (column.to_numpy() for column in batch.columns[1:])
        source_mask = np.zeros((len(offsets), len(widths)), bool)
        source_mask[row_idx, source_nos] = True

        row_idx = np.tile(row_idx, len(pairs) // 2)
        feature_idx = np.hstack(pairs[::2])
        values = np.hstack(pairs[1::2])
        nonzero_idx = np.flatnonzero((feature_idx >= 0) & (values != 0))
        nonzero_idx = nonzero_idx[
            np.argsort(row_idx[nonzero_idx] * sum(widths) + feature_idx[nonzero_idx])
        ]
        row_idx = row_idx[nonzero_idx]
        feature_idx = feature_idx[nonzero_idx]
        values = values[nonzero_idx]

        is_dense = np.zeros(len(offsets), np.int8)
        size = np.full(len(offsets), sum(widths), np.int32)
        vector_fields = [
            is_dense,
            size,
            _to_list_array(row_idx, feature_idx, len(offsets)),
            _to_list_array(row_idx, values, len(offsets)),
        ]
        columns = [
            batch["id"].take(offsets),
            _to_list_array(*source_mask.nonzero(), len(offsets)),
            pa.StructArray.from_arrays(
                vector_fields, schema.field("features").type.names
            ),
            *_compute_row_statistics(row_idx, values, source_mask @ widths),
        ]
        yield pa.record_batch(columns, schema.names).cast(schema)


def _to_list_array(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _compute_row_statistics(
    row_idx: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> list[pa.Array]:
    """Compute each row's sum, mean, sample stddev, max and min over ``counts`` features, including implicit zeros."""
    n_zeros = counts - np.bincount(row_idx, minlength=len(counts))
    sums = np.bincount(row_idx, values, len(counts))
    means = sums / counts
    sum_of_squares = (
        np.bincount(row_idx, (values - means[row_idx]) ** 2, len(counts))
        + n_zeros * means**2
    )
    maxima = np.where(n_zeros, 0, -np.inf)
    minima = np.where(n_zeros, 0, np.inf)
    np.maximum.at(maxima, row_idx, values)
    np.minimum.at(minima, row_idx, values)
    stddevs = pa.array(
        np.sqrt(sum_of_squares / np.maximum(counts - 1, 1)), mask=counts < 2
    )
    return [
        pa.array(sums),
        pa.array(means),
        stddevs,
        pa.array(maxima),
        pa.array(minima),
    ]


def _align_batches_by_customer(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to customer boundaries, along with each customer's start offset."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        ids = combined["id"].to_numpy(zero_copy_only=False)
        offsets = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        if len(offsets) > 1:
            yield combined[: offsets[-1]], offsets[:-1]
        carryover = [combined[offsets[-1] :]]
    for combined in carryover:
        yield combined, np.array([0])
