"""Sparse representation of model inputs, shared by DataFrames and wide tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions.sql import array, array_literal, literal, quoted
from scoreloom.models.inputs import MISSING, ModelInputs
from scoreloom.operators.wide import WideTable

NO_SOURCE = -1
SPARSE_COLUMNS = ("places", "values", "absent")
# Number of matrix elements per chunk when converting sparse rows to dense.
DENSE_VALUES = 2**22

Table = DataFrame | WideTable


def get_table_rows(table: Table) -> DataFrame:
    """Return the table's underlying DataFrame, for access to its keys and labels."""
    return table.rows if isinstance(table, WideTable) else table


@dataclass(frozen=True)
class SparseExamples:
    """Model inputs in a sparse format, where zero values may be omitted.

    In addition to the passthrough columns, ``rows`` contains ``places`` (input indices), ``values`` and
    ``absent`` (indices of sources whose inputs are all missing). ``source_nos`` maps each input to its source.
    """

    rows: DataFrame
    inputs: ModelInputs
    source_nos: np.ndarray

    @classmethod
    def of(
        cls,
        table: Table,
        inputs: ModelInputs,
        keep_cols: Sequence[str],
        unparseable: float | None = None,
    ) -> SparseExamples:
        """Build sparse examples, reusing a wide table's stored vectors unless the model needs a column they lack."""
        if isinstance(table, WideTable):
            stored_cols = table.layout.display_names()
            if len(inputs) and all(
                entry.source_column in stored_cols and not entry.is_flag
                for entry in inputs.inputs
            ):
                return cls._of_vectors(table, inputs, keep_cols)
            table = table.to_columns()
        numeric_indices_sql = array_literal(
            (idx for idx, entry in enumerate(inputs.inputs) if not entry.is_flag), "int"
        )
        sparse_df = inputs.numbers_and_flags(table, keep_cols, unparseable).selectExpr(
            *map(quoted, keep_cols),
            f"concat({numeric_indices_sql}, _flags) AS places",
            "concat(_numbers, array_repeat(1D, size(_flags))) AS values",
            f"{array_literal([], 'int')} AS absent",
        )
        return cls(sparse_df, inputs, np.full(len(inputs), NO_SOURCE))

    @classmethod
    def _of_vectors(
        cls, table: WideTable, inputs: ModelInputs, keep_cols: Sequence[str]
    ) -> SparseExamples:
        """Remap stored vector indices to model input indices. Features not in the model map to -1."""
        features = table.layout.features
        source_index = {name: i for i, name in enumerate(table.layout.source_widths())}
        index_by_column = {
            entry.source_column: idx for idx, entry in enumerate(inputs.inputs)
        }
        input_indices = [
            index_by_column.get(feature.column_name, -1) for feature in features
        ]
        source_by_column = {
            feature.column_name: source_index.get(feature.source, NO_SOURCE)
            for feature in features
        }
        source_nos = [source_by_column[entry.source_column] for entry in inputs.inputs]

        totals = [feature for feature in features if feature.source is None]
        indices_sql = f"concat(_vector.indices, {array_literal((total.feature_no for total in totals), 'int')})"
        totals_sql = array(
            f"coalesce({total.feature_name}, {literal(MISSING)})" for total in totals
        )
        sparse_df = table.rows.withColumn(
            "_vector", F.unwrap_udt("features")
        ).selectExpr(
            *map(quoted, keep_cols),
            f"transform({indices_sql}, no -> {array_literal(input_indices, 'int')}[no]) AS places",
            f"concat(_vector.values, CAST({totals_sql} AS array<double>)) AS values",
            f"array_except({array_literal(sorted({*source_nos} - {NO_SOURCE}), 'int')}, sources) AS absent",
        )
        return cls(sparse_df, inputs, np.array(source_nos))

    def compute(
        self, schema: str, init_task: Callable[[], Callable[[pa.RecordBatch], Sequence]]
    ) -> DataFrame:
        """Apply an Arrow UDF and return the passthrough columns plus the columns in ``schema``.

        ``init_task`` is called once per task and returns a function that maps a batch to its output columns.
        Only the sparse entries leave the JVM, and no shuffle is needed.
        """
        output_schema = StructType.fromDDL(schema)

        @F.arrow_udf(output_schema)
        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batch_fn = init_task()
            for batch in batches:
                yield pa.StructArray.from_arrays(
                    batch_fn(pa.RecordBatch.from_struct_array(batch)),
                    output_schema.names,
                )

        result_df = self.rows.withColumn(
            "_computed", process_batches(F.struct(*SPARSE_COLUMNS))
        ).drop(*SPARSE_COLUMNS)
        return result_df.selectExpr("* EXCEPT (_computed)", "_computed.*")

    def compute_dense(
        self, schema: str, init_task: Callable[[], Callable[[np.ndarray], Sequence]]
    ) -> DataFrame:
        """Like ``compute``, but pass the function dense matrices of bounded size with one column per input."""
        source_nos = self.source_nos
        chunk_size = max(1, DENSE_VALUES // len(self.source_nos))

        def init_sparse_task() -> Callable[[pa.RecordBatch], Sequence]:
            matrix_fn = init_task()
            return lambda batch: [
                pa.concat_arrays(chunks)
                for chunks in zip(
                    *(
                        matrix_fn(
                            dense_inputs(batch[start : start + chunk_size], source_nos)
                        )
                        for start in range(0, len(batch), chunk_size)
                    )
                )
            ]

        return self.compute(schema, init_sparse_task)


def sparse_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's entries in coordinate (COO) format: row indices, input indices and values."""
    row_indices = batch["places"].value_parent_indices().to_numpy()
    input_indices = batch["places"].flatten().to_numpy()
    is_used = input_indices >= 0
    return (
        row_indices[is_used],
        input_indices[is_used],
        batch["values"].flatten().to_numpy()[is_used],
    )


def absent_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and source index of each absent source in a batch."""
    return (
        batch["absent"].value_parent_indices().to_numpy(),
        batch["absent"].flatten().to_numpy(),
    )


def dense_inputs(batch: pa.RecordBatch, source_nos: np.ndarray) -> np.ndarray:
    """Convert a batch of sparse examples to a dense matrix with one column per input."""
    is_absent = np.zeros((len(batch), source_nos.max() + 2), bool)
    is_absent[absent_entries(batch)] = True
    matrix = np.where(is_absent.take(source_nos, axis=1), MISSING, 0.0)
    row_indices, input_indices, values = sparse_entries(batch)
    matrix[row_indices, input_indices] = values
    return matrix
