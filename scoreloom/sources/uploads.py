"""Load uploaded files as binary data and decode them in parallel, with per-file error isolation."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.functions.sql import literal
from scoreloom.workspace import repartition_scan, get_max_shuffle_tasks

FILE_COLUMNS = ("file_id", "folder", "file_name")
FILE_SCHEMA = "file_id bigint, folder string, file_name string"
UPLOAD_SCHEMA = f"{FILE_SCHEMA}, modified_at timestamp, file_bytes binary"
BATCH_ROWS = 10_000
# Target input size per task when decoding large files in parts.
TASK_BYTES = 2**23


def read_upload_folder(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read the files directly under ``path`` into an uploads table labelled ``folder``.

    File names are unique within a folder, so a hash of the name serves as a stable ``file_id``.
    """
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return spark.read.load(path, format="binaryFile").selectExpr(
        f"xxhash64({literal(folder)}, {file_name_expr}) AS file_id",
        f"{literal(folder)} AS folder",
        f"{file_name_expr} AS file_name",
        "modificationTime AS modified_at",
        "content AS file_bytes",
    )


def decode_by_size(
    files_df: DataFrame,
    threshold_bytes: int,
    decode_whole: Callable[[DataFrame], DataFrame],
    decode_in_parts: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Decode files of up to ``threshold_bytes`` with ``decode_whole`` and larger ones with ``decode_in_parts``.

    The partition count passed to ``decode_in_parts`` scales with the total size of the large files.
    """
    is_large = f"length(file_bytes) > {threshold_bytes}"
    decoded_df = decode_whole(files_df.where(f"NOT {is_large}"))
    large_files_df = files_df.where(is_large)
    total_bytes = large_files_df.selectExpr("sum(length(file_bytes))").first()[0]
    if not total_bytes:
        return decoded_df
    return decoded_df.union(
        decode_in_parts(
            large_files_df,
            max(
                get_max_shuffle_tasks(files_df.sparkSession), total_bytes // TASK_BYTES
            ),
        )
    )


def decode_files(
    files_df: DataFrame,
    decode: Callable[[bytes], Iterable[tuple]],
    schema: str,
    fails_early: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Apply ``decode`` to each file to produce records matching ``schema``.

    Each record is prefixed with ``FILE_COLUMNS`` and a null ``error``. If ``decode`` raises ValueError
    at any point, the file produces a single row instead, with the message in ``error``. A file's records
    are therefore buffered as Arrow batches until it is fully decoded. Set ``fails_early`` to skip this
    buffering if ``decode`` can only raise before its first record. Small inputs are first repartitioned
    across the cores, unless ``in_place`` is set.
    """
    output_schema = StructType.fromDDL(f"{FILE_SCHEMA}, error string, {schema}")
    row_type = pa.struct(to_arrow_schema(output_schema))
    null_record = (None,) * (len(output_schema) - len(FILE_COLUMNS) - 1)

    def decode_file(
        file_metadata: tuple, data: bytes
    ) -> Generator[pa.RecordBatch, None, list[tuple]]:
        """Yield full batches and return the remaining rows."""
        batches = []
        try:
            rows = ((*file_metadata, None, *record) for record in decode(data))
            while len(chunk := list(islice(rows, BATCH_ROWS))) == BATCH_ROWS:
                batches.append(to_batch(chunk, row_type))
                if fails_early:
                    yield batches.pop()
        except ValueError as error:
            return [(*file_metadata, str(error), *null_record)]
        yield from batches
        return chunk

    def decode_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows = []
        for batch in file_batches:
            metadata_rows = zip(*(batch[name].to_pylist() for name in FILE_COLUMNS))
            for file_metadata, data in zip(metadata_rows, batch["file_bytes"]):
                buffered_rows += yield from decode_file(file_metadata, data.as_py())
                if len(buffered_rows) >= BATCH_ROWS:
                    yield to_batch(buffered_rows, row_type)
                    buffered_rows = []
        if buffered_rows:
            yield to_batch(buffered_rows, row_type)

    files_df = files_df.selectExpr(*FILE_COLUMNS, "file_bytes")
    return (files_df if in_place else repartition_scan(files_df, "file_id")).mapInArrow(
        decode_partition, output_schema
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Convert Arrow batches to Python one row at a time, since a row may contain a large file."""
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def to_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
