"""Word shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

Shingles are sorted by ascending document frequency. A similar set can lack only a few of them, so it must
overlap a short prefix of that order. A single frequent shingle would generate too many candidates, so
frequent shingles are used only in combinations, and the prefix is extended to compensate (Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, 2016).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from scoreloom.errors import InputError
from scoreloom.llm.words import Words

PARITY_WORDS = 4
SHINGLES_PER_WORD = 32
_LEVELS_PER_DOUBLING = 4


def frequency_level(doc_freqs: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to one byte on a log scale. Only a frequency of 1 maps to level 0."""
    return np.rint(_LEVELS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.uint8)


def rarity(levels: np.ndarray) -> float:
    """Sum the inverse frequencies of a set's shingles. Among near-duplicates, the original scores lowest."""
    return float(np.exp2(levels / -_LEVELS_PER_DOUBLING).sum())


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a parity sketch in which each shingle flips one bit.

    The number of 64-bit words is a power of two that grows with the set, so the sketch never saturates.
    """
    n_bits = 64 * max(
        PARITY_WORDS, 1 << (len(shingles) // SHINGLES_PER_WORD).bit_length()
    )
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits) & 1
    ).view(np.int64)


def fold_sketch(sketch: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold a sketch down to ``n_words`` words, which must be a power of two."""
    return (
        sketch
        if len(sketch) == n_words
        else np.bitwise_xor.reduce(sketch.reshape(-1, n_words))
    )


def least_difference(sketch: np.ndarray, other: np.ndarray) -> int:
    """Return the Hamming distance between two sketches, a lower bound on their sets' symmetric difference."""
    n_words = min(len(sketch), len(other))
    return int.from_bytes(
        (fold_sketch(sketch, n_words) ^ fold_sketch(other, n_words)).tobytes()
    ).bit_count()


def overlap(shingles: np.ndarray, other: np.ndarray) -> int:
    """Return the intersection size of two sets. Both are sorted, so the stable sort only has to merge them."""
    merged = np.concatenate([shingles, other]).view(np.uint64)
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle, and a text
    with no words matches nothing. Shingles are compared by their 64-bit hashes.

    A shingle found in up to ``class_limits[0]`` texts is a signature on its own. Up to the next limit, a
    signature combines two shingles, and so on. The limits affect only the number of candidates.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise InputError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )[words.index]
        starts, shingle_hashes = words.windows(hashes, self.width)
        by_text = (
            np.split(values, sizes.cumsum()[:-1])
            for values, sizes in (
                (hashes, words.count()),
                (shingle_hashes, words.count(starts)),
            )
        )
        shingle_sets = []
        for word_hashes, shingles in zip(*by_text):
            if 0 < len(word_hashes) < self.width:
                shingles = np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
                )
            shingles.sort()
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def signatures(self, shingles: np.ndarray, levels: np.ndarray) -> dict[int, int]:
        """Map each signature of a set to the maximum overlap with a set that shares no earlier signature.

        Each frequency class is hash-partitioned into groups, and shingles are combined only within a group. A set
        that shares no ``k``-combination has at most ``k - 1`` of a group's shingles, so each additional one lowers
        the overlap bound. The prefix ends once the bound is too low for a match. Unique shingles sort first and
        produce no signatures, so most texts have none.
        """
        size = len(shingles)
        n_shared = np.count_nonzero(levels)
        min_overlap = self.least_overlap(size)
        if not size or n_shared < min_overlap:
            return {}
        order = np.argsort(levels, kind="stable")[size - n_shared :]
        arities = 1 + np.searchsorted(
            frequency_level(np.array(self.class_limits)), levels[order]
        )
        sorted_shingles = list(
            zip(shingles[order].view(np.int64).tolist(), arities.tolist())
        )

        overlap_bounds: dict[int, int] = {}
        # A pair is matched using the group count for its smaller set's size, rounded down to a power of two.
        for n_groups in {
            self._group_count(2**exp)
            for exp in range(min_overlap.bit_length() - 1, size.bit_length())
        }:
            groups = defaultdict(list)
            max_overlap = int(n_shared)
            for shingle, arity in sorted_shingles:
                if max_overlap < min_overlap:
                    break
                arity, group = (
                    (arity, groups[arity, shingle % n_groups])
                    if arity > 1 and n_groups
                    else (1, [])
                )
                for combination in combinations(group, arity - 1):
                    signature = reduce(xor, combination, shingle)
                    overlap_bounds[signature] = max(
                        max_overlap, overlap_bounds.get(signature, 0)
                    )
                group.append(shingle)
                max_overlap -= len(group) >= arity
        return overlap_bounds

    def _group_count(self, size: int) -> int:
        """Choose a group count that keeps combinations linear in ``size`` while ensuring matching sets share one.

        Return 0 if the set is too small or the threshold too low. Every shingle is then its own signature.
        """
        slack = size - self.least_overlap(size)
        undetected_per_group = sum(range(len(self.class_limits) + 1))
        max_groups = (self.least_overlap(size) - 1) // max(undetected_per_group, 1)
        return min(slack, max_groups) if 3 * max_groups >= slack else 0
