"""Executor-side helpers for line-aligned CSV chunks, which may start or end inside a quoted field.

Quote, comma and newline bytes never occur within a multibyte character in UTF-8 or GBK, so record
boundaries can be found in the raw bytes before the encoding is known.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Candidate encodings, in priority order.
ENCODINGS = ("utf-8", "gbk")
# The metadata covers both possible start states of a chunk.
# Starting outside quotes: ``opens`` is true if it ends inside quotes, and ``opening`` is its first record.
# Starting inside quotes: ``stays_open`` is true if it ends inside quotes, and its first ``n_owed`` bytes
# continue an earlier record.
CHUNK_SCHEMA = (
    "file string, range_start bigint, data binary, n_bytes bigint, valid_in array<boolean>, "
    "opens boolean, opening binary, stays_open boolean, n_owed bigint"
)

# A quote opens a quoted field only at the start of the field. Elsewhere, as in 5" disk, it is a literal.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_QUOTED_FIELD_OR_LITERAL_QUOTE = (
    rb'(?<![^,\r\n])"%b|(?<=[^,\r\n])"' % _QUOTED_FIELD_TAIL
)
_CLOSING_QUOTE_RE = re.compile(_QUOTED_FIELD_TAIL)
_UNTIL_UNCLOSED_QUOTE_RE = re.compile(
    rb'(?:[^"]++|%b)*+' % _QUOTED_FIELD_OR_LITERAL_QUOTE
)
_RECORD_RE = re.compile(rb'(?:[^"\r\n]++|%b)*+[\r\n]' % _QUOTED_FIELD_OR_LITERAL_QUOTE)
# Number of records consumed per regex match, along with any blank lines before them.
_RECORDS_PER_BLOCK = 32
_RECORD_BLOCK_RE = re.compile(
    rb'(?:[\r\n]*+(?:[^"\r\n]++|%b)++[\r\n]){%d}'
    % (_QUOTED_FIELD_OR_LITERAL_QUOTE, _RECORDS_PER_BLOCK)
)


def build_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group ``(file, range_start, line)`` rows into chunks matching ``CHUNK_SCHEMA``.

    Lines must be in read order and include their line terminators.
    """
    for (file, range_start, _), parts in groupby(
        _group_lines(batches, chunk_bytes), itemgetter(0)
    ):
        data = b"".join(map(itemgetter(1), parts))
        closing_quote = _CLOSING_QUOTE_RE.match(data)
        stripped = data.lstrip(b"\r\n")
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": file,
                    "range_start": range_start,
                    "data": data,
                    "n_bytes": len(data),
                    "valid_in": [_can_decode(data, encoding) for encoding in ENCODINGS],
                    "opens": not _UNTIL_UNCLOSED_QUOTE_RE.fullmatch(data),
                    "opening": stripped[: _find_record_end(stripped, 0)],
                    "stays_open": not (
                        closing_quote
                        and _UNTIL_UNCLOSED_QUOTE_RE.fullmatch(
                            data, closing_quote.end()
                        )
                    ),
                    "n_owed": (
                        _find_record_end(data, closing_quote.end())
                        if closing_quote
                        else len(data)
                    ),
                }
            ]
        )


def split_on_record_boundaries(
    data: bytes | memoryview, part_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Split a whole file on record boundaries without parsing it, yielding ``(record_offset, part)`` pairs."""
    start = end = record_offset = records_scanned = 0
    while block := _RECORD_BLOCK_RE.match(data, end):
        end = block.end()
        records_scanned = records_scanned + _RECORDS_PER_BLOCK
        if end - start >= part_bytes:
            yield record_offset, bytes(data[start:end])
            start, record_offset = end, records_scanned
    yield record_offset, bytes(data[start:])


def parse_records(data: bytes, encoding: str) -> Iterator[list[str]]:
    """Parse complete CSV records into lists of fields, skipping blank lines."""
    csv.field_size_limit(max(csv.field_size_limit(), len(data)))
    return filter(
        None, csv.reader(io.TextIOWrapper(io.BytesIO(data), encoding, newline=""))
    )


def _group_lines(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(chunk key, concatenated lines)`` pairs. Parts of a chunk that spans batches share the same key."""
    bytes_read = 0
    for files, range_starts, lines in (batch.columns for batch in filter(len, batches)):
        end_offsets = bytes_read + pc.binary_length(lines).to_numpy().cumsum(
            dtype=np.int64
        )
        bytes_read = end_offsets[-1]
        chunk_indices = end_offsets // chunk_bytes
        keys = np.stack(
            [files.dictionary_encode().indices, range_starts, chunk_indices]
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(lines)]
        ):
            key = (
                files[start].as_py(),
                range_starts[start].as_py(),
                chunk_indices[start],
            )
            yield key, b"".join(lines[start:end].to_numpy(zero_copy_only=False))


def _find_record_end(data: bytes, start: int) -> int:
    record = _RECORD_RE.match(data, start)
    return record.end() if record else len(data)


def _can_decode(data: bytes, encoding: str) -> bool:
    with suppress(UnicodeDecodeError):
        return data.isascii() or bool(data.decode(encoding))
    return False
