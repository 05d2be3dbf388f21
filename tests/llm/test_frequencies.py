from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.frequencies import (
    MAX_PARTNERS,
    PACKET_SCHEMA,
    Exchange,
    decode_reply_levels,
)
from scoreloom.llm.shingles import frequency_level


@pytest.mark.parametrize("exchange", [Exchange(7, 1), Exchange(3, 2), Exchange(2, 3)])
def test_block_frequency_levels_match_global_counts(spark, exchange):
    rng = np.random.default_rng(0)
    all_shingles = rng.integers(0, 2**64, 400, np.uint64)
    blocks = [rng.choice(all_shingles, size) for size in (1, 900, 30, 30, 200, 5, 400)]
    totals = Counter(np.concatenate(blocks).tolist())
    packets = pa.concat_tables(
        exchange.packets(i, *np.unique(block, return_counts=True))
        for i, block in enumerate(blocks)
    )
    replies_df = exchange.replies(
        spark.createDataFrame(packets, PACKET_SCHEMA)
    ).applyInArrow(
        lambda group: pa.table(
            {
                "block": group["sender"][:1],
                "levels": [decode_reply_levels(group).tobytes()],
            }
        ),
        "block bigint, levels binary",
    )
    expected = [
        frequency_level(
            np.array([totals[shingle] for shingle in sorted(set(block.tolist()))])
        )
        for block in blocks
    ]
    assert sorted(replies_df.collect()) == [
        (i, levels.tobytes()) for i, levels in enumerate(expected)
    ]


@pytest.mark.parametrize("n_blocks", [4, 700, 8000, 500_000, 25_000_000])
def test_packet_count_and_total_size_are_bounded_for_any_block_count(n_blocks):
    shingles = np.sort(np.random.default_rng(0).integers(0, 2**64, 600_000, np.uint64))
    packets = Exchange.between(n_blocks).packets(
        n_blocks - 1, shingles, np.ones(len(shingles), np.int64)
    )
    assert len(packets) <= MAX_PARTNERS and packets.nbytes < 12.5 * len(shingles)
