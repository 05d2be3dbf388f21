"""Parallel reader for external CSV files, each with its own encoding, columns and line endings.

Spark's reader uses one encoding for all files, and cannot split a file across tasks if fields may contain
line breaks. Here, tasks split their byte ranges into chunks and record how each chunk affects quote parity.
A prefix sum over this metadata identifies the chunks that start inside a quoted field. Their leading bytes
are moved to the chunk where the record started, and every chunk is then parsed independently.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.errors import InputError
from scoreloom.functions import fields
from scoreloom.functions.names import make_unique
from scoreloom.functions.sql import (
    array_literal,
    aliased_columns,
    quoted,
    window,
    with_columns,
)
from scoreloom.operators.joins import LookupTable
from scoreloom.sources.csv_chunks import (
    CHUNK_SCHEMA,
    ENCODINGS,
    build_chunks,
    parse_records,
)
from scoreloom.sources.tables import collect_small
from scoreloom.workspace import LARGE_ROW_PARQUET_OPTIONS, materialize, run_concurrently

CHUNK_BYTES = 4 * 2**20
BATCH_FIELDS = 2**18


@dataclass(frozen=True)
class CsvScan:
    """A set of CSV files combined into one table of string fields.

    ``files`` lists each ``file`` with its ``encoding`` and ``header``. ``records`` has ``file``, ``encoding`` and
    ``fields``, an array aligned with ``columns``, the union of all headers. A field is null if it is empty or
    its file lacks the column.
    """

    files: DataFrame
    columns: Sequence[str]
    records: DataFrame

    def inferred_types(self) -> dict[str, str]:
        """Infer the narrowest type that fits each column. NaN counts as numeric and is read as null."""
        type_mask = f"if(lower(col) = 'nan', {fields.DOUBLE}, {fields.classify_field_type('col')})"
        by_column = self.records.selectExpr("posexplode(fields)").groupBy("pos")
        types = dict(
            by_column.agg(
                *aliased_columns(type=fields.narrowest_type(f"bit_or({type_mask})"))
            )
            .where("type != 'empty'")
            .collect()
        )
        return {name: types.get(i, "string") for i, name in enumerate(self.columns)}

    def table(self, types: Mapping[str, str], with_origin: bool = False) -> DataFrame:
        """Select and cast the columns in ``types``. If ``with_origin`` is set, prepend ``_file`` and ``_encoding``."""
        origin_exprs = ["file AS _file", "encoding AS _encoding"] if with_origin else []
        column_indices = {name: i for i, name in enumerate(self.columns)}
        return self.records.selectExpr(
            *origin_exprs,
            *(
                f"{fields.cast_field(f'get(fields, {column_indices.get(name, -1)})', sql_type)} AS {quoted(name)}"
                for name, sql_type in types.items()
            ),
        )

    def with_booleans_as_numbers(self, columns: Collection[str]) -> CsvScan:
        """Convert each of ``columns`` to 1/0 in the files where it contains only true and false."""
        column_indices = array_literal(
            (i for i, name in enumerate(self.columns) if name in columns), "int"
        )
        field_types_df = self.records.selectExpr(
            "file",
            f"inline(transform({column_indices}, no -> struct(no, {fields.classify_field_type('fields[no]')}))) AS (no, form)",
        )
        boolean_columns_df = (
            field_types_df.groupBy("file", "no")
            .agg(*aliased_columns(forms="bit_or(form)"))
            .where(f"forms = {fields.BOOLEAN}")
        )
        boolean_lookup = LookupTable(
            boolean_columns_df.groupBy("file").agg(
                *aliased_columns(booleans="collect_list(no)")
            ),
            ["file"],
            repetitive=True,
        )
        convert_expr = f"if(array_contains(booleans, no), string(int({fields.cast_field('field', 'boolean')})), field)"
        records_df = boolean_lookup.join(self.records, ["fields"], "left")
        return replace(
            self,
            records=with_columns(
                records_df, fields=f"transform(fields, (field, no) -> {convert_expr})"
            ),
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a typed table via ``scan_csv``, matching ``schema`` columns by name or inferring a schema if omitted."""
    scan = scan_csv(spark, path, names)
    declared_types = schema and {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return scan.table(declared_types or scan.inferred_types())


def scan_csv(
    spark: SparkSession, path: str, names: Mapping[str, str] | None = None
) -> CsvScan:
    """Read a CSV file or directory in a single scan, parsing each file independently.

    A file is decoded as UTF-8 if it is entirely valid UTF-8, otherwise as GBK. Its first record is the header;
    ``names`` optionally renames columns, and duplicate names are numbered. Short records are padded with nulls,
    and files without records are skipped. A file that is invalid in both encodings or has an unclosed quote
    raises ``InputError``. A record with values beyond the header's width fails lazily, when it is parsed.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "concat(binary(value), X'0A') AS line",
    )
    raw_chunks_df = lines_df.mapInArrow(
        lambda batches: build_chunks(batches, CHUNK_BYTES), CHUNK_SCHEMA
    )
    # Materialize the chunks because a rescan may produce different input splits after the cluster resizes.
    chunks_df = materialize(
        raw_chunks_df.withColumn("chunk_id", F.monotonically_increasing_id()),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    states_df = materialize(_resolve_quote_states(chunks_df.drop("data")))
    _validate_chunk_states(states_df)

    chunk_metadata_df = states_df.join(
        materialize(_get_record_continuations(chunks_df, states_df)).hint("merge"),
        "chunk_id",
        "left",
    )
    files_df = materialize(
        _extract_headers(chunk_metadata_df.where("has_header"), names or {})
    )
    parse_params_df = chunk_metadata_df.join(
        files_df.select("file", "layout").hint("merge"), "file"
    ).select("chunk_id", "encoding", "layout", "has_header", "n_skipped", "completion")
    layouts_df = files_df.groupBy("layout", "header").agg(
        *aliased_columns(first_file="min(file)")
    )
    chunk_lookup, layouts = run_concurrently(
        spark,
        lambda: LookupTable(parse_params_df, ["chunk_id"], repetitive=True),
        lambda: sorted(
            collect_small(layouts_df, "different CSV headers"),
            key=lambda layout: layout.first_file,
        ),
    )

    columns = list(
        dict.fromkeys(chain.from_iterable(layout.header for layout in layouts))
    )
    headers = {layout.layout: layout.header for layout in layouts}
    aligned_chunks_df = chunk_lookup.join(
        chunks_df.select("chunk_id", "file", "data"), []
    ).selectExpr(
        "file",
        "encoding",
        "layout",
        "has_header",
        "concat(substr(data, n_skipped + 1), nvl(completion, X'')) AS data",
    )
    records_df = aligned_chunks_df.mapInArrow(
        lambda batches: _parse_chunks(batches, headers, columns),
        "file string, encoding string, fields array<string>",
    )
    return CsvScan(files_df.drop("layout"), columns, records_df)


def _resolve_quote_states(chunk_metadata_df: DataFrame) -> DataFrame:
    """Resolve each chunk's file encoding, header flag, continuation bytes and the chunk those bytes belong to.

    A chunk preserves quote parity, flips it, or ends in the same state regardless of its start state. The prefix
    sum resets at each chunk of the last kind. Window partitions hold one small row per few megabytes of a file.
    """
    window_spec = "PARTITION BY file ORDER BY range_start, chunk_id"
    running_window = window(["file"], "range_start, chunk_id")
    file_window = window(["file"])
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    encoding_cases = " ".join(
        f"WHEN min(valid_in[{i}]) {file_window} THEN '{name}'"
        for i, name in enumerate(ENCODINGS)
    )
    prefix_sums_df = with_columns(
        chunk_metadata_df,
        encoding=f"CASE {encoding_cases} END",
        n_opened=f"count_if(opens) {running_window}",
        has_header=f"length(opening) > 0 AND count_if(length(opening) > 0) {running_window} = 1",
        is_last=f"lead(chunk_id) OVER ({window_spec}) IS NULL",
    )
    reset_offset = (
        f"max(if(opens = stays_open, n_opened - int(opens), 0)) {running_window}"
    )
    end_states_df = with_columns(
        prefix_sums_df, ends_open=f"(n_opened - {reset_offset}) % 2 = 1"
    )
    start_offsets_df = with_columns(
        end_states_df, n_skipped=f"if(lag(ends_open) OVER ({window_spec}), n_owed, 0)"
    )
    return with_columns(
        start_offsets_df,
        owed_to=f"last(if(n_skipped < n_bytes, chunk_id, NULL), true) {preceding_window}",
        opening="if(has_header, opening, NULL)",
    )


def _validate_chunk_states(states_df: DataFrame) -> None:
    invalid_files_df = (
        states_df.where("is_last AND (encoding IS NULL OR ends_open)")
        .select("file", "encoding")
        .orderBy("file")
    )
    for file, encoding in invalid_files_df.take(1):
        raise InputError(
            f"{file} {'has a quote that is never closed' if encoding else 'is neither UTF-8 nor GBK'}."
        )


def _get_record_continuations(chunks_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return ``(chunk_id, completion)`` rows with the bytes from later chunks that finish a chunk's last record."""
    continuation_lookup = LookupTable(
        states_df.where("n_skipped > 0").select("chunk_id", "owed_to"), ["chunk_id"]
    )
    parts = "sort_array(collect_list(struct(range_start, chunk_id, substr(data, 1, n_owed) AS part)))"
    completion = f"aggregate({parts}, X'', (joined, next) -> concat(joined, next.part))"
    return (
        continuation_lookup.join(chunks_df, [])
        .groupBy("owed_to")
        .agg(F.expr(completion))
        .toDF("chunk_id", "completion")
    )


def _extract_headers(
    header_chunks_df: DataFrame, names: Mapping[str, str]
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def parse_header(first_records: pa.Array, encodings: pa.Array) -> pa.Array:
        raw_headers = map(
            next, map(parse_records, first_records.to_pylist(), encodings.to_pylist())
        )
        return pa.array(
            [make_unique(map(names.get, header, header)) for header in raw_headers],
            pa.list_(pa.string()),
        )

    header = parse_header(F.expr("concat(opening, nvl(completion, X''))"), "encoding")
    return header_chunks_df.select(
        "file", "encoding", header.alias("header")
    ).withColumn("layout", F.xxhash64("header"))


def _parse_chunks(
    batches: Iterator[pa.RecordBatch],
    headers: Mapping[int, Sequence[str]],
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in zip(*batch.columns)):
        file, encoding, layout, has_header, data = (value.as_py() for value in chunk)
        header_indices = {name: i for i, name in enumerate(headers[layout])}
        source_indices, width = np.array(
            [header_indices.get(name, -1) for name in columns]
        ), len(header_indices)
        reader = parse_records(data, encoding)
        if has_header:
            next(reader)
        for records in batched(reader, BATCH_FIELDS // len(columns) + 1):
            lengths = np.fromiter(map(len, records), np.int64)
            if any(any(records[i][width:]) for i in np.flatnonzero(lengths > width)):
                raise ValueError(
                    f"{file} has a record with more values than the {width} columns of its header."
                )
            flat_values = pa.array(list(chain.from_iterable(records)), pa.string())
            take_indices = (lengths.cumsum() - lengths)[:, None] + source_indices
            is_missing = (source_indices < 0) | (source_indices >= lengths[:, None])
            aligned = flat_values.take(
                pa.array(take_indices.ravel(), mask=is_missing.ravel())
            )
            aligned = pc.if_else(pc.equal(aligned, ""), None, aligned)
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(records)),
                    "encoding": pa.repeat(encoding, len(records)),
                    "fields": pa.ListArray.from_arrays(
                        np.arange(len(records) + 1) * len(columns), aligned
                    ),
                }
            )
