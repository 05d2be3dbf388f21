"""Two strategies for decoding workbook bytes into sheet rows, with identical output.

A row is final only once its sheet's column types are inferred and the whole file has parsed without errors.
A small workbook is buffered in its task until then. A large one is split into one task per sheet, which
streams its rows followed by a status row. A join then adds sheet metadata and drops the rows of corrupt files.
"""

from __future__ import annotations

import hashlib
import marshal
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.functions.sql import window
from scoreloom.operators.joins import LookupTable
from scoreloom.sources.tables import union_all
from scoreloom.sources.uploads import FILE_COLUMNS, FILE_SCHEMA, iter_rows, to_batch
from scoreloom.sources.xlsx import read_rows, split_sheets
from scoreloom.workspace import materialize

_ROW_SCHEMA = (
    "sheet_no int, sheet_name string, columns array<string>, row_no int, "
    "cells array<struct<col_no: int, name: string, kind: string, text: string>>, texts array<string>, ordinal bigint"
)
_METADATA_FIELDS = ("layout", "text_columns", "number_columns", "names")
SHEET_ROW_SCHEMA = f"{_ROW_SCHEMA}, layout bigint, text_columns array<string>, number_columns array<string>, names array<string>"
PART_ROWS = 500


class _SheetProfiler:
    """Incrementally infers a sheet's column names and types from its rows."""

    def __init__(self):
        self.kinds = defaultdict(set)
        self.names = {}
        self.header = []
        self.ordinals = count()

    def numbered(self, rows: Iterable[tuple]) -> list[tuple]:
        """Profile rows from ``read_rows`` and return them with ``texts`` and ``ordinal`` appended."""
        result = []
        for row in rows:
            *_, self.header, row_no, cells = row
            texts = [None] * (cells[-1][0] if cells else 0)
            for col_no, name, kind, text in cells:
                texts[col_no - 1], self.names[col_no] = text, name
                self.kinds[name].add(row_no > 1 and kind)
            result.append((*row, texts, next(self.ordinals) if row_no > 1 else None))
        return result

    def description(self) -> tuple[int, list[str], list[str], list[str | None]]:
        column_kinds = {
            name: kinds - {False} for name, kinds in sorted(self.kinds.items())
        }
        text_cols = [
            name
            for name, kinds in column_kinds.items()
            if "text" in kinds or len(kinds) > 1
        ]
        number_cols = [
            name
            for name, kinds in column_kinds.items()
            if kinds in (set(), {"number"}, {"boolean"})
        ]
        names = [
            self.names.get(col_no)
            for col_no in range(1, max(self.names, default=0) + 1)
        ]
        digest = hashlib.blake2b(
            repr((self.header, names, text_cols, number_cols)).encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, signed=True), text_cols, number_cols, names


def whole_workbook(data: bytes) -> Iterator[tuple]:
    """Yield ``SHEET_ROW_SCHEMA`` rows, buffering each sheet in serialized form until it is fully read."""
    for _, rows in groupby(read_rows(data), itemgetter(0)):
        profiler = _SheetProfiler()
        serialized_batches = [
            marshal.dumps(profiler.numbered(batch))
            for batch in batched(rows, PART_ROWS)
        ]
        *sheet_metadata, names = profiler.description()
        for row in chain.from_iterable(map(marshal.loads, serialized_batches)):
            yield *row, *sheet_metadata, names if row[-1] is None else None


def stream_sheet(archive: bytes, sheet_no: int) -> Iterator[list[tuple]]:
    """Yield small batches of rows (``error`` plus ``SHEET_ROW_SCHEMA``) without buffering, then a status row.

    The sheet rows have null metadata. The status row has a null ``row_no`` and holds the metadata or the error.
    """
    profiler = _SheetProfiler()
    null_metadata = (None,) * len(_METADATA_FIELDS)
    try:
        for batch in batched(read_rows(archive, sheet_no), PART_ROWS):
            yield [(None, *row, *null_metadata) for row in profiler.numbered(batch)]
    except ValueError as error:
        yield [_build_status_row(sheet_no, str(error))]
    else:
        yield [_build_status_row(sheet_no, None, profiler.description())]


def _build_status_row(
    sheet_no: int, error: str | None, metadata: tuple = (None,) * len(_METADATA_FIELDS)
) -> tuple:
    return error, sheet_no, None, None, None, None, None, None, *metadata


def sheet_by_sheet(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Decode like ``decode_files`` with ``whole_workbook``, but distribute each file's sheets across partitions."""
    archive_schema = StructType.fromDDL(
        f"{FILE_SCHEMA}, sheet_no int, error string, archive binary"
    )
    output_schema = StructType.fromDDL(
        f"{FILE_SCHEMA}, error string, {SHEET_ROW_SCHEMA}"
    )
    archive_type, row_type = (
        pa.struct(to_arrow_schema(schema)) for schema in (archive_schema, output_schema)
    )

    def split_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *file_metadata, data in iter_rows(batches):
            sheet_no = 0
            try:
                for sheet_no, archive in enumerate(split_sheets(data), 1):
                    yield to_batch(
                        [(*file_metadata, sheet_no, None, archive)], archive_type
                    )
            except ValueError as error:
                yield to_batch(
                    [(*file_metadata, sheet_no + 1, str(error), None)], archive_type
                )

    def decode_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *file_metadata, sheet_no, error, archive in iter_rows(batches):
            for rows in (
                [[_build_status_row(sheet_no, error)]]
                if error
                else stream_sheet(archive, sheet_no)
            ):
                yield to_batch([(*file_metadata, *row) for row in rows], row_type)

    sheets_df = files_df.select(*FILE_COLUMNS, "file_bytes").mapInArrow(
        split_workbooks, archive_schema
    )
    repartitioned_df = sheets_df.repartitionById(
        num_partitions,
        F.expr(f"int(pmod(xxhash64(file_id), {num_partitions})) + sheet_no"),
    )
    decoded_df = materialize(repartitioned_df.mapInArrow(decode_sheets, output_schema))

    first_error_expr = (
        f"min(if(error IS NULL, NULL, sheet_no)) {window(['file_id'])} AS first_fault"
    )
    status_df = decoded_df.where("row_no IS NULL").selectExpr("*", first_error_expr)
    valid_sheets_df = (
        status_df.where("first_fault IS NULL")
        .select("file_id", "sheet_no", *_METADATA_FIELDS)
        .distinct()
    )
    rows_df = LookupTable(
        valid_sheets_df, ["file_id", "sheet_no"], repetitive=True
    ).join(decoded_df.where("row_no IS NOT NULL").drop(*_METADATA_FIELDS), ["row_no"])
    errors_df = status_df.where("sheet_no = first_fault").select(*FILE_COLUMNS, "error")
    return union_all(
        [rows_df.withColumn("names", F.expr("if(row_no = 1, names, NULL)")), errors_df]
    ).select(output_schema.names)
