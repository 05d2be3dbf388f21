"""Read uploaded CSV files, each of which may have a different encoding and columns.

``read_csv_uploads`` returns one row per record. ``record_no`` 0 is the header, and every record includes
the file's ``header`` alongside its ``fields``. An undecodable file produces one row with ``error`` set.
Large files are split on record boundaries and the chunks are parsed in parallel.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.functions.fields import cast_field
from scoreloom.functions.sql import literal, quoted
from scoreloom.sources.csv_chunks import (
    ENCODINGS,
    split_on_record_boundaries,
    parse_records,
)
from scoreloom.sources.uploads import (
    BATCH_ROWS,
    FILE_COLUMNS,
    FILE_SCHEMA,
    decode_by_size,
    decode_files,
    iter_rows,
    to_batch,
)

RECORD_SCHEMA = (
    "encoding string, record_no bigint, header array<string>, fields array<string>"
)
FITS_HEADER = "size(fields) <= size(header)"
# Files above this size are parsed in chunks of roughly this size.
PART_BYTES = 2**20

_PART_SCHEMA = "encoding string, header array<string>, n_before bigint, data binary"


def _detect_encoding(data: bytes) -> str:
    for encoding in ENCODINGS:
        with suppress(UnicodeDecodeError), io.TextIOWrapper(
            io.BytesIO(data), encoding, newline=""
        ) as reader:
            while reader.read(2**20):
                pass
            return encoding
    raise ValueError("neither UTF-8 nor GBK")


def _split_file(data: bytes) -> Iterator[tuple[str, list[str], int, bytes]]:
    """Split a file into ``_PART_SCHEMA`` rows.

    The only possible error, an unsupported encoding, is raised before the first row is yielded.
    """
    encoding, header = _detect_encoding(data), []
    has_bom = encoding == "utf-8" and data.startswith(codecs.BOM_UTF8)
    for record_offset, chunk in split_on_record_boundaries(
        memoryview(data)[len(codecs.BOM_UTF8) if has_bom else 0 :], PART_BYTES
    ):
        header = header or next(parse_records(chunk, encoding), [])
        yield encoding, header, record_offset, chunk


def _parse_part(
    encoding: str, header: list[str], record_offset: int, data: bytes
) -> Iterator[tuple]:
    """Parse a chunk into ``RECORD_SCHEMA`` rows. An empty file still yields a header record."""
    if not record_offset:
        yield encoding, 0, header, []
    for record_no, fields in enumerate(parse_records(data, encoding), record_offset):
        if record_no:
            yield encoding, record_no, header, fields


def _parse_file(data: bytes) -> Iterator[tuple]:
    return (record for chunk in _split_file(data) for record in _parse_part(*chunk))


def _decode_in_parts(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Decode like ``decode_files`` with ``_parse_file``, but partition each file's chunks round-robin.

    Each chunk includes its file's encoding and header and its own record offset, so no join is needed.
    """
    chunk_schema = StructType.fromDDL(
        f"{FILE_SCHEMA}, error string, part_no int, {_PART_SCHEMA}"
    )
    output_schema = StructType.fromDDL(f"{FILE_SCHEMA}, error string, {RECORD_SCHEMA}")
    chunk_type, row_type = (
        pa.struct(to_arrow_schema(schema)) for schema in (chunk_schema, output_schema)
    )

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *file_metadata, data in iter_rows(batches):
            try:
                for part_no, chunk in enumerate(_split_file(data)):
                    yield to_batch(
                        [(*file_metadata, None, part_no, *chunk)], chunk_type
                    )
            except ValueError as error:
                yield to_batch(
                    [(*file_metadata, str(error), 0, None, None, None, None)],
                    chunk_type,
                )

    def parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            *file_metadata,
            error,
            _,
            encoding,
            header,
            record_offset,
            data,
        ) in iter_rows(batches):
            records = (
                [(None, None, None, None)]
                if error
                else _parse_part(encoding, header, record_offset, data)
            )
            for batch in batched(records, BATCH_ROWS):
                yield to_batch(
                    [(*file_metadata, error, *record) for record in batch], row_type
                )

    chunks_df = files_df.select(*FILE_COLUMNS, "file_bytes").mapInArrow(
        split_files, chunk_schema
    )
    repartitioned_df = chunks_df.repartitionById(
        num_partitions,
        F.expr(f"int(pmod(xxhash64(file_id), {num_partitions})) + part_no"),
    )
    return repartitioned_df.mapInArrow(parse_chunks, output_schema)


def read_csv_uploads(files_df: DataFrame) -> DataFrame:
    """Parse the CSV files in ``files_df`` into one row per record."""
    decode_whole = partial(
        decode_files, decode=_parse_file, schema=RECORD_SCHEMA, fails_early=True
    )
    return decode_by_size(
        files_df.where("endswith(file_name, '.csv')"),
        PART_BYTES,
        decode_whole,
        _decode_in_parts,
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return undecodable files and records with more fields than their header, with a reason but no field values."""
    extra_fields_reason = (
        "concat(size(fields), ' fields under a header of ', size(header))"
    )
    rejected_df = records.where(f"error IS NOT NULL OR NOT {FITS_HEADER}")
    return rejected_df.selectExpr(
        *FILE_COLUMNS, "record_no", f"coalesce(error, {extra_fields_reason}) AS reason"
    )


def cast_records(
    records: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Cast the records of all files to a common schema.

    ``columns`` maps each output column to ``(header, type)``. Empty, missing and unparseable fields become null.
    """
    cast_exprs = (
        f"{cast_field(f'get(fields, int(array_position(header, {literal(header)})) - 1)', sql_type)} AS {quoted(alias)}"
        for alias, (header, sql_type) in columns.items()
    )
    return records.where(f"record_no > 0 AND {FITS_HEADER}").selectExpr(
        "file_id", "record_no", "encoding", *cast_exprs
    )
