"""Sampled suffix array construction and window matching for a block of texts. Runs on executors.

A *window* is a substring of the minimum repeat length. It is indexed by one of the suffixes that start in
it, selected by content alone (a minimizer), so identical windows select the same suffix at any position
(Grabowski and Raniszewski, 2015). The leading bytes of that suffix, which lie inside the window, are its
*seed*. Consecutive windows with the same seed form a *span*. The array stores one suffix per span rather
than per byte, without missing any repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from scoreloom.errors import InputError
from scoreloom.llm.arrays import build_binary_array, concat_ranges

MAX_STRETCH_WINDOWS = 1024

_WORD = 8
# Compute minimizers for this many windows at a time, so the working set fits in the CPU cache.
_CHUNK = 2**15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows:
    """Finds repeats of at least ``min_bytes``, sorting suffixes by their first ``seed_bytes`` bytes.

    The seed length does not affect results. Longer seeds give a larger array but fewer false positives.
    """

    min_bytes: int = 200
    seed_bytes: int = 32

    def __post_init__(self):
        if not _WORD <= self.seed_bytes <= self.min_bytes:
            raise InputError(
                f"A seed has at least {_WORD} bytes, and no more than the shortest repeat."
            )

    def suffix_array(self, data: bytes, offsets: np.ndarray) -> pa.RecordBatch:
        """Return the spans of the texts in ``data``, sorted by seed and flagged for matches within the block.

        ``is_repeat`` marks duplicate spans. If a seed's spans differ, or one contains the seed twice,
        ``is_partial`` marks one copy of each distinct span, whose windows must be compared individually.
        ``is_entry`` marks the first span of each seed, which holds the ``digest`` they all share, or null.
        """
        anchors, starts, sizes, is_periodic = self._stretches(data, offsets)
        ends = starts + sizes + self.min_bytes - 1
        spans = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
        ).view(np.int64)
        padded = np.frombuffer(data.ljust(self.seed_bytes), np.uint8)
        seeds = sliding_window_view(padded, self.seed_bytes)[anchors]

        sort_keys = np.hstack([seeds, digests[:, None].view(np.uint8)])
        order = np.argsort(
            sort_keys.view(f"S{sort_keys.shape[1]}").ravel(), kind="stable"
        )
        seeds = seeds[order].view(f"V{self.seed_bytes}").ravel()
        digests = digests[order]
        is_new_seed = _run_start_mask(seeds)
        is_new_variant = is_new_seed | _run_start_mask(digests)
        seed_ids = is_new_seed.cumsum()
        variant_ids = is_new_variant.cumsum()
        is_mixed = (
            np.bincount(seed_ids, is_periodic[order] | (is_new_variant & ~is_new_seed))[
                seed_ids
            ]
            > 0
        )
        return pa.record_batch(
            {
                "seed": build_binary_array(
                    self.seed_bytes * np.arange(len(seeds) + 1), seeds.tobytes()
                ),
                "digest": pa.array(digests, mask=is_mixed),
                "start": starts[order].astype(np.int32),
                "end": ends[order].astype(np.int32),
                "is_entry": is_new_seed,
                "is_repeat": np.bincount(variant_ids)[variant_ids] > 1,
                "is_partial": is_mixed & is_new_variant,
            }
        )

    def _stretches(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each span's suffix position, start, window count, and whether it may contain its seed twice."""
        run_starts, anchors, is_periodic = self._seed_runs(data)
        limits = offsets[1:] - self.min_bytes + 1
        has_window = limits > offsets[:-1]
        boundaries = np.unique(
            np.concatenate([run_starts, offsets[:-1][has_window], limits[has_window]])
        )
        within_text = (
            boundaries[:-1]
            < limits[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
        )
        starts = boundaries[:-1][within_text]
        sizes = np.diff(boundaries)[within_text]

        n_splits = -(-sizes // MAX_STRETCH_WINDOWS)
        split_offsets = MAX_STRETCH_WINDOWS * concat_ranges(
            np.zeros_like(starts), n_splits
        )
        starts = starts.repeat(n_splits) + split_offsets
        sizes = sizes.repeat(n_splits) - split_offsets
        run_ids = np.searchsorted(run_starts, starts, "right") - 1
        return (
            anchors[run_ids],
            starts,
            sizes.clip(max=MAX_STRETCH_WINDOWS),
            is_periodic[run_ids],
        )

    def _seed_runs(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Return the start and seed position of each same-seed run, and whether that position shifts within it."""
        words = _uint64_view(data)
        n_windows = len(data) - self.min_bytes + 1
        n_candidates = self.min_bytes - self.seed_bytes + 1
        run_starts, anchors, jumps = ([np.zeros(0, np.int64)] for _ in range(3))
        for chunk_start in range(0, n_windows, _CHUNK):
            start = max(chunk_start - 1, 0)
            end = min(chunk_start + _CHUNK, n_windows) + n_candidates - 1
            minimizers = ~words[start:end] * _MULTIPLIER >> 32 << 32 | np.arange(
                start, end, dtype=np.uint64
            )
            width = 1
            while shift := min(width, n_candidates - width):
                minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
                width = width + shift
            change_points = np.flatnonzero(_run_start_mask(minimizers))
            positions = (minimizers[change_points] & 0xFFFFFFFF).astype(np.int64)
            shifts = {
                *range(0, self.seed_bytes - _WORD, _WORD),
                self.seed_bytes - _WORD,
            }
            is_new_seed = np.logical_or.reduce(
                [_run_start_mask(words[positions + shift]) for shift in shifts]
            )
            jumps.append(start + change_points[1:][is_new_seed[:-1] & ~is_new_seed[1:]])
            # Every chunk after the first overlaps the previous chunk by one window.
            is_new_seed[0] = chunk_start == 0
            run_starts.append(start + change_points[is_new_seed])
            anchors.append(positions[is_new_seed])
        run_starts, anchors, jumps = map(np.concatenate, (run_starts, anchors, jumps))
        return (
            run_starts,
            anchors,
            np.bincount(
                np.searchsorted(run_starts, jumps) - 1, minlength=len(run_starts)
            )
            > 0,
        )

    def repeated(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of each run of duplicate windows among the strings in ``data``."""
        hashes = _mix_bits(_uint64_view(data).copy())
        width = _WORD
        while shift := min(width, self.min_bytes - width):
            hashes = _mix_bits(hashes[:-shift] * _MULTIPLIER + hashes[shift:])
            width = width + shift
        positions = concat_ranges(offsets[:-1], np.diff(offsets) - self.min_bytes + 1)
        order = np.argsort(hashes[positions])
        is_new_hash = np.append(_run_start_mask(hashes[positions[order]]), True)
        is_duplicate = np.zeros(len(data) + 1, bool)
        is_duplicate[positions[order[~(is_new_hash[:-1] & is_new_hash[1:])]]] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        string_ids = np.searchsorted(offsets, starts, "right") - 1
        return (
            string_ids,
            starts - offsets[string_ids],
            stops - offsets[string_ids] + self.min_bytes - 1,
        )


def _uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(
        max(len(data) - _WORD + 1, 0), "<u8", data.ljust(_WORD), strides=(1,)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 32
    values *= _MULTIPLIER
    values ^= values >> 29
    return values


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
