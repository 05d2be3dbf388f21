"""Build the shingle set and signatures of each distinct text, ordered by corpus-wide shingle frequency.

Texts are hash-partitioned into blocks. Each block counts its shingles, gets the global counts through
``frequencies`` and then computes its signatures.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frequencies import PACKET_SCHEMA, Exchange, decode_reply_levels
from scoreloom.llm.shingles import (
    PARITY_WORDS,
    Similarity,
    fold_sketch,
    rarity,
    build_sketch,
)

SCHEMA = """
    digest binary, node bigint, size bigint, shingles array<bigint>, sketch array<bigint>, parity array<bigint>,
    signatures array<struct<signature: bigint, reach: bigint>>
"""

_SERIAL_BITS = 47


def index_texts(texts: DataFrame, similarity: Similarity, n_blocks: int) -> DataFrame:
    """Return one ``SCHEMA`` row per distinct digest in ``texts(digest, text)``.

    ``node`` is a unique ID that increases with the shingle set's rarity. ``parity`` is ``sketch`` folded to a fixed
    length. ``shingles``, ``sketch`` and ``parity`` are null for a text with no signatures, which cannot match another.
    """
    exchange = Exchange.between(n_blocks)
    partitioned_texts = exchange.partitioned(
        texts.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))),
        "block",
    )
    blocks = partitioned_texts.dropDuplicates(["block", "digest"]).groupBy("block")
    packets = blocks.applyInArrow(
        lambda block: _count_shingles(block, similarity, exchange), PACKET_SCHEMA
    )
    return blocks.cogroup(exchange.replies(packets)).applyInArrow(
        lambda block, block_replies: _build_signatures(
            block, block_replies, similarity, n_blocks
        ),
        SCHEMA,
    )


def _build_shingle_sets(block: pa.Table, similarity: Similarity) -> list[np.ndarray]:
    shingle_sets = similarity.sets(block["text"].combine_chunks())
    # The Python worker outlives the job and would otherwise hold the tokenization buffers while idle.
    pa.default_memory_pool().release_unused()
    return shingle_sets


def _count_shingles(
    block: pa.Table, similarity: Similarity, exchange: Exchange
) -> pa.Table:
    unique_shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(block, similarity)), return_counts=True
    )
    return exchange.packets(block["block"][0].as_py(), unique_shingles, counts)


def _build_signatures(
    block: pa.Table, replies: pa.Table, similarity: Similarity, n_blocks: int
) -> pa.Table:
    block = block.sort_by("digest")
    shingle_sets = _build_shingle_sets(block, similarity)
    sizes = np.array(list(map(len, shingle_sets)))
    _, inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    frequency_levels = np.split(
        decode_reply_levels(replies)[inverse_indices], sizes.cumsum()[:-1]
    )

    signatures = [
        list(similarity.signatures(*pair).items())
        for pair in zip(shingle_sets, frequency_levels)
    ]
    rarity_ranks = np.array(
        [round(1024 * math.log2(1 + rarity(levels))) for levels in frequency_levels]
    )
    serial_ids = np.arange(len(shingle_sets)) * n_blocks + block["block"][0].as_py()
    shingles = [
        hashes.view(np.int64) if text_signatures else None
        for hashes, text_signatures in zip(shingle_sets, signatures)
    ]
    sketches = [None if hashes is None else build_sketch(hashes) for hashes in shingles]
    parities = [
        None if sketch is None else fold_sketch(sketch, PARITY_WORDS)
        for sketch in sketches
    ]
    return pa.table(
        {
            "digest": block["digest"],
            "node": rarity_ranks << _SERIAL_BITS | serial_ids,
            "size": sizes,
            "shingles": pa.array(shingles, pa.list_(pa.int64())),
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "parity": pa.array(parities, pa.list_(pa.int64())),
            "signatures": pa.array(
                signatures,
                pa.list_(pa.struct({"signature": pa.int64(), "reach": pa.int64()})),
            ),
        }
    )
