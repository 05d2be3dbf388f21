"""Helpers for reading operator input columns and adding output columns.

An operator reads only the specified columns. Other columns pass through unchanged, unless they
share a name with an output column, in which case they are overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreloom.functions.sql import quoted
from scoreloom.llm.arrays import SLICE_BYTES, slice_batch

# Takes one Arrow array per input column and returns the values of each output column.
BatchFunction = Callable[..., Sequence[Sequence]]


def column(name: str) -> Column:
    return F.col(quoted(name))


def sanitized_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    name = temp_column_name()
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def add_computed_columns(
    df: DataFrame,
    schema: str,
    batch_fn_factory: Callable[[], BatchFunction],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``inputs`` by an Arrow UDF without a shuffle.

    ``batch_fn_factory`` is called once per task. The function it returns receives the inputs in
    slices from ``slice_batch``, which bounds its memory usage.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for chunk in slice_batch(batch.flatten(), slice_bytes):
                arrays = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(batch_fn(*chunk), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and run it twice.
    return expand_struct(
        df,
        compute.asNondeterministic()(
            F.struct(*(c.alias(f"c{i}") for i, c in enumerate(inputs)))
        ),
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
