"""An incremental suffix array index with a logarithmic number of levels (Bentley and Saxe, 1980).

Each batch of texts gets its own array, which is merge-scanned against every existing level and then added as
a new level. Two levels with the same batch count are compacted into one. The arrays are Parquet tables,
identically bucketed and sorted by seed, so scans and compactions are shuffle-free sort-merge joins. Each
suffix is shuffled once, and rewritten each time the corpus doubles.

A level has one entry per seed. If all spans with that seed are identical, the entry holds their digest and
the location of one of them. Otherwise its digest is null, and each distinct span has been recorded as a
partial match.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, field
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.functions.sql import literal, explode_records, with_columns
from scoreloom.llm.arrays import offsets_and_bytes, slice_batch
from scoreloom.llm.columns import column
from scoreloom.llm.suffixes import Windows
from scoreloom.sources import paths
from scoreloom.sources.tables import union_all
from scoreloom.workspace import LARGE_ROW_PARQUET_OPTIONS, get_max_shuffle_tasks

BLOCK_BYTES = 2 * 2**20
MATCH_SCHEMA = (
    "block bigint, start int, end int, is_repeat boolean, partial_seed bigint"
)

_SPAN_COLUMNS = ("block", "start", "end")
_ARRAY_SCHEMA = (
    "seed binary, digest bigint, start int, end int, is_entry boolean, is_repeat boolean, is_partial boolean, "
    "block bigint"
)
# A block ID stores the batch number between the 17-bit per-task block counter and the partition ID.
_BATCH_SHIFT, _MAX_BATCHES = 17, 2**16


@dataclass
class _IndexState:
    """Index manifest: ``blocks`` per batch, ``matches`` per scanned batch, and ``[size, table]`` per level."""

    windows: list[int]
    n_buckets: int
    id_type: str = "bigint"
    blocks: list[str] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)
    levels: list[list] = field(default_factory=list)


class SuffixIndex:
    """A single-writer index of texts and their long repeated substrings, persisted under ``folder``.

    Reopen the folder to append to it; the stored ``windows`` and ``n_buckets`` then override the arguments.
    A scan runs one task per bucket, and the bucket count defaults to the number of shuffle tasks. Each batch
    is committed separately, so after an interruption the next call resumes at the first uncommitted batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows = Windows(),
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._own_levels = set()
        commits = [
            text
            for path in paths.find(spark, folder, "commit-*")
            if (text := paths.read_text(spark, path))
        ]
        initial_state = _IndexState(
            list(astuple(windows)), n_buckets or get_max_shuffle_tasks(spark)
        )
        self._state = (
            _IndexState(**json.loads(commits[-1])) if commits else initial_state
        )
        self.windows = Windows(*self._state.windows)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for size, _ in self._state.levels]

    def add(
        self,
        docs: DataFrame,
        n_batches: int = 1,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Store the full texts of ``docs`` as ``n_batches`` batches and index them sequentially.

        Null text is treated as empty, and IDs may be null or duplicated. Other columns are ignored.
        """
        state = self._state
        first_batch = len(self._state.blocks)
        text_bytes = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
        texts = docs.select(text_bytes.alias("text"), column(doc_id).alias("doc_id"))
        id_type = dict(texts.dtypes)["doc_id"]
        if not 0 < n_batches <= _MAX_BATCHES - first_batch or (
            first_batch and id_type != state.id_type
        ):
            raise InputError(
                f"An index takes from 1 to {_MAX_BATCHES:,} batches, all with ids of one type."
            )

        state.id_type, table = id_type, _unique_table_name("blocks")
        blocks = texts.mapInArrow(
            lambda batches: _pack_blocks(batches, n_batches),
            f"batch bigint, {self._block_columns()}",
        )
        block_id = F.monotonically_increasing_id() + F.shiftleft(
            F.col("batch") + first_batch, _BATCH_SHIFT
        )
        writer = blocks.withColumn("block", block_id).write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        )
        writer.parquet(f"{self.folder}/{table}", partitionBy="batch")
        state.blocks += [f"{table}/batch={batch_id}" for batch_id in range(n_batches)]
        self._commit()
        self._catch_up()

    def blocks(self, batches: slice = slice(None)) -> DataFrame:
        """Return one row per ``block`` of texts, with its ``doc_ids``, ``offsets`` and compressed ``data``."""
        return self._read(
            self._state.blocks[batches], f"block bigint, {self._block_columns()}"
        )

    def stored_bytes(self) -> int:
        """Return the total size of the compressed blocks in bytes."""
        return sum(
            paths.get_size_bytes(self.spark, path)
            for path in self._existing(self._state.blocks)
        )

    def matches(self) -> DataFrame:
        """Return ``MATCH_SCHEMA`` rows, possibly with duplicates, for spans that share a seed with another span.

        ``is_repeat`` marks spans that occur elsewhere in full. Any other repeated window appears in two spans
        with the same ``partial_seed``, or twice in one span.
        """
        self._catch_up()
        return self._read(self._state.matches, MATCH_SCHEMA)

    def _catch_up(self) -> None:
        state = self._state
        for batch_id in range(len(state.matches), len(state.blocks)):
            # Defer compaction until the next batch to avoid its cost after the final one.
            levels = state.levels
            while len(levels) > 1 and levels[-2][0] == levels[-1][0]:
                merged = _merge(*(self._level(table) for _, table in levels[-2:]))
                levels = [*levels[:-2], [2 * levels[-1][0], self._store_level(merged)]]

            blocks = self.blocks(slice(batch_id, batch_id + 1))
            level_table = self._store_level(
                _build_suffix_array(blocks, self.windows, state.n_buckets)
            )
            new_level, matches_table = self._level(level_table), _unique_table_name(
                "matches"
            )
            candidates = union_all(
                [
                    new_level,
                    *(
                        _merge_scan(self._level(table), new_level)
                        for _, table in levels
                    ),
                ]
            )
            seed_expr = f"if(is_partial, xxhash64(substring(seed, 1, {self.windows.seed_bytes})), NULL) AS partial_seed"
            matches = candidates.where("is_repeat OR is_partial").selectExpr(
                *_SPAN_COLUMNS, "is_repeat", seed_expr
            )
            matches.write.parquet(f"{self.folder}/{matches_table}", compression="zstd")
            state.levels, state.matches = [*levels, [1, level_table]], [
                *state.matches,
                matches_table,
            ]
            self._commit()

    def _commit(self) -> None:
        """Persist the state and delete the levels that this instance wrote and has since compacted."""
        state = self._state
        name = f"commit-{len(state.blocks) + len(state.matches):08d}"
        paths.write_text(self.spark, f"{self.folder}/{name}", json.dumps(asdict(state)))
        for table in self._own_levels - {table for _, table in state.levels}:
            file_system, path = paths.resolve_path(self.spark, f"{self.folder}/{table}")
            file_system.delete(path, True)
            self._own_levels.remove(table)

    def _block_columns(self) -> str:
        return f"doc_ids array<{self._state.id_type}>, offsets array<int>, data binary"

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._existing(tables))

    def _existing(self, tables: list[str]) -> list[str]:
        """Return the table paths that exist. An empty batch has no partition directory."""
        return [
            path
            for table in tables
            if paths.exists(self.spark, path := f"{self.folder}/{table}")
        ]

    def _store_level(self, rows: DataFrame) -> str:
        table = _unique_table_name("level")
        self._own_levels.add(table)
        with self._in_catalog(table) as name:
            rows.select(self.spark.table(name).columns).write.insertInto(name)
        return table

    def _level(self, table: str) -> DataFrame:
        with self._in_catalog(table) as name:
            return self.spark.table(name)

    @contextmanager
    def _in_catalog(self, table: str) -> Iterator[str]:
        """Temporarily register an external table, since Spark reads bucketing metadata only from the catalog."""
        name, (file_system, path) = _unique_table_name("suffixes"), paths.resolve_path(
            self.spark, f"{self.folder}/{table}"
        )
        self.spark.sql(f"""
            CREATE TABLE {name} ({_ARRAY_SCHEMA}) USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY (seed) SORTED BY (seed) INTO {self._state.n_buckets} BUCKETS
            LOCATION {literal(file_system.makeQualified(path).toString())}
        """)
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def decompress_block(compressed: pa.BinaryScalar) -> bytes:
    """Decompress a block into its concatenated texts."""
    return zstandard.decompress(compressed.as_buffer())


def _unique_table_name(kind: str) -> str:
    return f"{kind}_{uuid.uuid4().hex}"


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], n_batches: int
) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for batch_id, (start, end) in enumerate(
            pairwise(i * len(rows) // n_batches for i in range(n_batches + 1))
        ):
            for texts, ids in slice_batch(rows[start:end].columns, BLOCK_BYTES):
                offsets, data = offsets_and_bytes(texts)
                yield pa.record_batch(
                    {
                        "batch": [batch_id],
                        "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                        "offsets": [offsets],
                        "data": [zstandard.compress(data, 1)],
                    }
                )


def _build_suffix_array(
    blocks: DataFrame, windows: Windows, n_buckets: int
) -> DataFrame:
    """Merge a batch's per-block suffix arrays and update the ``Windows.suffix_array`` flags across the batch.

    Each block has one entry per seed, regardless of how often the seed occurs. Its other spans are already
    resolved, so their keys are salted and they pass through without further comparison.
    """

    def build_block_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, offsets, data in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            suffix_array = windows.suffix_array(
                decompress_block(data), offsets.values.to_numpy()
            )
            yield suffix_array.append_column(
                "block", pa.repeat(block_id, len(suffix_array))
            )

    suffixes = blocks.select("block", "offsets", "data").mapInArrow(
        build_block_arrays, _ARRAY_SCHEMA
    )
    salted = with_columns(
        suffixes,
        seed="if(is_entry, seed, concat(seed, binary(concat(block, ':', start))))",
    )
    window_spec = "PARTITION BY seed ORDER BY digest NULLS FIRST, block"
    over_partition = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    flagged = with_columns(
        salted.repartition(n_buckets, "seed"),
        is_first=f"lag(block) OVER ({window_spec}) IS NULL",
        as_before=f"coalesce(digest = lag(digest) OVER ({window_spec}), false)",
        as_after=f"coalesce(digest = lead(digest) OVER ({window_spec}), false)",
        is_mixed=f"coalesce(first(digest) {over_partition} != last(digest) {over_partition}, true)",
    )
    return with_columns(
        flagged,
        digest="if(is_mixed, NULL, digest)",
        is_entry="is_entry AND is_first",
        is_repeat="is_repeat OR as_before OR as_after",
        is_partial="is_partial OR is_mixed AND digest IS NOT NULL AND NOT as_before",
    )


def _join_by_seed(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Sort-merge join the entries of ``old`` and ``new`` on seed."""
    left, right = (
        df.where("is_entry").select("seed", "digest", *_SPAN_COLUMNS)
        for df in (old, new)
    )
    return left.alias("old").join(right.alias("new").hint("merge"), "seed", how)


def _merge_scan(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries whose seed occurs in both levels, flagged by whether their spans are identical."""
    sides = [
        {name: f"{side}.{name}" for name in ("digest", *_SPAN_COLUMNS)}
        for side in ("old", "new")
    ]
    joined = _join_by_seed(old, new, "inner").selectExpr(
        "seed", "old.digest <=> new.digest AS is_repeat", explode_records(sides)
    )
    return joined.where("digest IS NOT NULL").selectExpr(
        "*", "NOT is_repeat AS is_partial"
    )


def _merge(old: DataFrame, new: DataFrame) -> DataFrame:
    return _join_by_seed(old, new, "full").selectExpr(
        "seed",
        "CASE WHEN old.block IS NULL THEN new.digest WHEN new.block IS NULL OR old.digest = new.digest THEN old.digest "
        "END AS digest",
        *(f"coalesce(old.{name}, new.{name}) AS {name}" for name in _SPAN_COLUMNS),
        "true AS is_entry",
        "false AS is_repeat",
        "false AS is_partial",
    )
