"""Compute corpus-wide shingle frequencies for each block of texts.

Shuffling one row per shingle would move several times the size of the corpus. Instead, each block partitions
its sorted counts into packets by the shingles' leading digit and receives a one-byte frequency level per
shingle. Counts are pre-aggregated, so even a very common shingle reaches a receiver only once per sender.

In an all-to-all exchange, packets would shrink to single shingles as the corpus grows. Fan-out is therefore
bounded: a sender only writes to partners whose block IDs differ from its own in one digit, and a large corpus
takes one hop per digit. Each relay sums its counts before forwarding them, and replies follow the reverse path.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from scoreloom.llm.arrays import build_binary_array, offsets_and_bytes
from scoreloom.llm.shingles import frequency_level

PACKET_SCHEMA = "receiver bigint, sender bigint, tags binary, counts binary"
REPLY_SCHEMA = "sender bigint, receiver bigint, levels binary"

# At this fan-out, a full block's packets still hold about 70 shingles each, and two hops cover 256 TB.
MAX_PARTNERS = 2**13
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Exchange:
    """Multi-hop routing between blocks whose IDs have ``n_hops`` digits in base ``n_partners``."""

    n_partners: int
    n_hops: int

    @classmethod
    def between(cls, n_blocks: int) -> Exchange:
        n_hops = next(hops for hops in count(1) if MAX_PARTNERS**hops >= n_blocks)
        return cls(next(base for base in count(1) if base**n_hops >= n_blocks), n_hops)

    @property
    def n_places(self) -> int:
        return self.n_partners**self.n_hops

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        return self.partitioned(df, key).groupBy(key)

    def partitioned(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by block or receiver ID, scaling the partition count so each task gets only a few IDs."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(
            max(2 * parallelism, self.n_places // BLOCKS_PER_TASK), key
        )

    def packets(
        self, sender: int, shingles: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Split sorted, distinct shingles into ``PACKET_SCHEMA`` rows. The last hop needs only the low 32 bits."""
        place_value = self.n_partners ** (self.n_hops - 1 - hop)
        prefixes = (shingles >> 32) * np.uint64(self.n_places // place_value) >> 32
        prefixes, starts = np.unique(prefixes, return_index=True)
        offsets = np.append(starts, len(shingles))
        tags = shingles.astype(np.uint32) if hop == self.n_hops - 1 else shingles
        digit_deltas = (
            prefixes.astype(np.int64) % self.n_partners
            - sender // place_value % self.n_partners
        )
        return pa.table(
            {
                "receiver": sender + digit_deltas * place_value,
                "sender": np.full(len(starts), sender),
                "tags": build_binary_array(tags.itemsize * offsets, tags),
                "counts": build_binary_array(
                    4 * offsets, counts.clip(max=2**32 - 1).astype(np.uint32)
                ),
            }
        )

    def replies(self, packets: DataFrame, hop: int = 0) -> GroupedData:
        """Return one ``REPLY_SCHEMA`` row per packet, grouped by sender."""
        received = self.grouped(packets, "receiver")
        if hop == self.n_hops - 1:
            return self.grouped(
                received.applyInArrow(_sum_counts, REPLY_SCHEMA), "sender"
            )
        forwarded = received.applyInArrow(
            lambda group: self._pass_on(group, hop + 1), PACKET_SCHEMA
        )
        return self.grouped(
            received.cogroup(self.replies(forwarded, hop + 1)).applyInArrow(
                _relay_replies, REPLY_SCHEMA
            ),
            "sender",
        )

    def _pass_on(self, packets: pa.Table, hop: int) -> pa.Table:
        shingles, inverse = np.unique(
            _values(packets["tags"], np.uint64), return_inverse=True
        )
        counts = np.bincount(inverse, _values(packets["counts"], np.uint32))
        return self.packets(packets["receiver"][0].as_py(), shingles, counts, hop)


def decode_reply_levels(replies: pa.Table) -> np.ndarray:
    """Return the frequency levels of one sender's distinct shingles, in ascending shingle order."""
    return _values(replies.sort_by("receiver")["levels"], np.uint8)


def _values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return offsets_and_bytes(packed.combine_chunks())[1].view(dtype)


def _sum_counts(packets: pa.Table) -> pa.Table:
    """Sum counts by 32-bit tag. Collisions only overestimate frequencies, so no similar pair is missed."""
    inverse, _ = pd.factorize(_values(packets["tags"], np.uint32))
    return _build_replies(
        packets,
        frequency_level(np.bincount(inverse, _values(packets["counts"], np.uint32)))[
            inverse
        ],
    )


def _relay_replies(packets: pa.Table, replies: pa.Table) -> pa.Table:
    _, inverse = np.unique(_values(packets["tags"], np.uint64), return_inverse=True)
    return _build_replies(packets, decode_reply_levels(replies)[inverse])


def _build_replies(packets: pa.Table, levels: np.ndarray) -> pa.Table:
    offsets, _ = offsets_and_bytes(packets["counts"].combine_chunks())
    return packets.select(["sender", "receiver"]).append_column(
        "levels", build_binary_array(offsets // 4, levels)
    )
