"""Exact substring deduplication: remove long passages that occur more than once in a corpus (Lee et al., 2022).

A ``SuffixIndex`` finds fully duplicated segments and partial matches that only share a seed. Only the partial
matches, mostly the two ends of a passage, have their text shuffled together and compared window by window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.llm.arrays import (
    build_binary_array,
    offsets_and_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from scoreloom.llm.suffix_index import SuffixIndex, decompress_block
from scoreloom.llm.suffixes import Windows
from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import (
    materialize,
    create_scratch_folder,
    get_max_shuffle_tasks,
)

# Segments are compared in groups of about GROUP_BYTES. A seed whose segments exceed HOT_BYTES is split to avoid skew.
GROUP_BYTES = 2**19
HOT_BYTES = 2**21
PARTITION_BYTES = 2**25

_PIECE_SCHEMA = (
    "lot bigint, piece binary, is_digest boolean, block bigint, start int, end int"
)
_SPAN_SCHEMA = "block bigint, start int, end int"


def remove_repeats(
    docs: DataFrame,
    windows: Windows = Windows(),
    n_batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Load ``docs`` into a temporary index in ``n_batches`` batches and apply ``remove_indexed_repeats``."""
    index = SuffixIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession), windows
    )
    index.add(docs, n_batches, doc_id, text)
    return remove_indexed_repeats(index)


def remove_indexed_repeats(index: SuffixIndex) -> DataFrame:
    """Remove duplicated substrings from the indexed documents.

    Returns one row per indexed row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``, ``kept_bytes``
    and ``kept_text``.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs at another position, in the same
    or another document, including overlapping occurrences. All occurrences are removed and matching uses the
    original input, so the result is independent of batching and batch order. ``spans`` holds the maximal removed
    ranges as UTF-8 byte offsets, end exclusive. A character split by a span becomes U+FFFD in ``kept_text``.

    Texts are never truncated, and matches never cross document boundaries. Null text is treated as empty.
    Rows with null or duplicate IDs are preserved, duplicate rows match each other, and an empty index
    returns no rows.
    """
    windows, matches = index.windows, index.matches()
    n_partitions = max(
        get_max_shuffle_tasks(index.spark), index.stored_bytes() // PARTITION_BYTES
    )
    # Both joins read every column of the blocks, so Spark can reuse a single shuffle.
    blocks = index.blocks().repartition(n_partitions, "block")

    def join_to_blocks(spans_df: DataFrame, *extra_cols: str) -> DataFrame:
        by_block = spans_df.repartition(n_partitions, "block").groupBy("block")
        block_spans = by_block.agg(
            F.collect_list(F.struct("start", "end", *extra_cols)).alias("places")
        )
        return blocks.join(block_spans.hint("merge"), "block", "left")

    partial_matches = matches.where("partial_seed IS NOT NULL")
    seed_sizes = materialize(
        partial_matches.groupBy("partial_seed").agg(
            *aliased_columns(n_bytes="sum(end - start)")
        )
    )
    # Digests take about eight bytes per byte of the segments they replace.
    n_bytes = (
        seed_sizes.selectExpr(
            f"sum(n_bytes * if(n_bytes > {HOT_BYTES}, 8, 1))"
        ).first()[0]
        or 0
    )
    n_groups = max(4 * n_partitions, n_bytes // GROUP_BYTES)
    hot_seeds = LookupTable(
        seed_sizes.where(f"n_bytes > {HOT_BYTES}").selectExpr(
            "partial_seed", "true AS is_hot"
        ),
        ["partial_seed"],
    )

    candidates = join_to_blocks(
        hot_seeds.join(partial_matches, ["block"], "left"), "partial_seed", "is_hot"
    ).mapInArrow(
        lambda batches: (
            batch
            for block in _iter_rows(batches)
            for batch in _emit_candidate_pieces(block, windows)
        ),
        _PIECE_SCHEMA,
    )
    groups = (
        candidates.withColumn("lot", F.pmod("lot", F.lit(n_groups)))
        .repartition(n_partitions, "lot")
        .groupBy("lot")
    )
    verified_spans = groups.applyInArrow(
        lambda group: _find_repeated_spans(group, windows), _SPAN_SCHEMA
    )
    spans = (
        matches.where("is_repeat").select(verified_spans.columns).union(verified_spans)
    )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    return (
        join_to_blocks(spans)
        .mapInArrow(lambda batches: map(_remove_spans, _iter_rows(batches)), schema)
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept_bytes) AS n_removed",
            "spans",
            "kept_bytes",
            "make_valid_utf8(string(kept_bytes)) AS kept_text",
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _emit_candidate_pieces(
    block: pa.RecordBatch, windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield a block's candidate segments for comparison, using their seed as the shuffle key (``lot``).

    The segments of a hot seed would overload a single task, so each of their windows is emitted as a digest
    with its own shuffle key instead. A window duplicated within the block has its digest emitted once,
    followed by its spans with a null ``piece``.
    """
    spans = block["places"].flatten()
    if not len(spans):
        return
    data = decompress_block(block["data"][0])
    unique_indices = np.unique(spans.field("start").to_numpy(), return_index=True)[1]
    starts, ends, seeds = (
        spans.field(name).to_numpy()[unique_indices]
        for name in ("start", "end", "partial_seed")
    )
    is_hot = (
        spans.field("is_hot").is_valid().to_numpy(zero_copy_only=False)[unique_indices]
    )

    def build_batch(
        keys: np.ndarray,
        pieces: list,
        is_digest: bool,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lot": keys,
                "piece": pa.array(pieces, pa.binary()),
                "is_digest": np.full(len(keys), is_digest),
                "block": pa.repeat(block["block"][0], len(keys)),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    segments = [
        data[start:end]
        for start, end in zip(starts[~is_hot].tolist(), ends[~is_hot].tolist())
    ]
    yield build_batch(seeds[~is_hot], segments, False, starts[~is_hot], ends[~is_hot])
    if is_hot.any():
        window_size = windows.min_bytes
        window_starts = concat_ranges(
            starts[is_hot], (ends - starts - window_size + 1)[is_hot]
        )
        for chunk in np.array_split(window_starts, len(window_starts) // 2**18 + 1):
            digests = [
                xxhash.xxh3_128_digest(data[start : start + window_size])
                for start in chunk.tolist()
            ]
            counts, start_by_digest = Counter(digests), dict(
                zip(digests, chunk.tolist())
            )
            digest_starts = np.fromiter(start_by_digest.values(), np.int64)
            yield build_batch(
                np.frombuffer(b"".join(start_by_digest), np.int64)[::2],
                list(start_by_digest),
                True,
                digest_starts,
                digest_starts + window_size,
            )
            duplicate_starts = np.fromiter(
                compress(chunk, (counts[digest] > 1 for digest in digests)), np.int64
            )
            # Merge only windows with consecutive starts: two that merely abut may belong to different documents.
            run_starts, run_ends = _merge_spans(duplicate_starts, duplicate_starts + 1)
            yield build_batch(
                run_starts,
                [None] * len(run_starts),
                True,
                run_starts,
                run_ends + window_size - 1,
            )


def _find_repeated_spans(group: pa.Table, windows: Windows) -> pa.Table:
    """Return the duplicated spans within a group of candidate segments and digests."""
    segments = group.filter(pc.invert(group["is_digest"]))
    digests = group.filter(group["is_digest"])
    offsets, data = offsets_and_bytes(segments["piece"].combine_chunks())
    segment_indices, *bounds = windows.repeated(data.tobytes(), offsets)
    starts, ends = (
        (segments["start"].to_numpy()[segment_indices] + bound).astype(np.int32)
        for bound in bounds
    )
    spans = pa.table(
        {"block": segments["block"].take(segment_indices), "start": starts, "end": ends}
    )

    digest_codes = (
        digests["piece"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
        + 1
    )
    is_duplicate = (np.bincount(digest_codes)[digest_codes] > 1) | (digest_codes == 0)
    return pa.concat_tables(
        [
            spans,
            digests.filter(is_duplicate).select(spans.column_names).cast(spans.schema),
        ]
    )


def _remove_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    data = np.frombuffer(decompress_block(block["data"][0]), np.uint8)
    offsets = block["offsets"].flatten().to_numpy()
    starts, ends = (values.to_numpy() for values in block["places"].flatten().flatten())
    # Shift each document's offsets by its index so that adjacent spans do not merge across document boundaries.
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    shifted_offsets = offsets + np.arange(len(offsets))
    starts, ends = _merge_spans(starts + doc_indices, ends + doc_indices)
    doc_indices = np.searchsorted(shifted_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, shifted_offsets)

    bounds = np.concatenate(
        [
            [0],
            np.column_stack([starts - doc_indices, ends - doc_indices]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = (np.arange(len(bounds) - 1) % 2 == 0).repeat(np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - shifted_offsets[doc_indices], ends - shifted_offsets[doc_indices]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].flatten(),
            "n_bytes": np.diff(offsets).astype(np.int64),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept_bytes": build_binary_array(
                offsets - sizes_to_offsets(ends - starts)[span_offsets], data[keep_mask]
            ),
        }
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
