"""Encodes texts as several distinct, randomly sampled SentencePiece segmentations, and decodes them.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples them
without replacement. A* search finds these without enumerating the rest by sampling the noise top-down
(Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019). Each entry in the priority queue
(the agenda) is a prefix, and its priority is the best perturbed score of its completions. The lattice's
backward sums make that heuristic exact, so each popped entry leads directly to the next best
segmentation, and the alternative branches along its path become new entries.

Long texts are searched one window at a time. At any boundary that no piece can span, the top ``k``
segmentations begin with the top ``k`` prefixes, so only those are carried into the next window and sampling
stays exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.llm.arrays import build_binary_array, offsets_and_bytes, sizes_to_offsets
from scoreloom.llm.columns import (
    add_computed_columns,
    column,
    temp_column_name,
    expand_struct,
    sanitized_text,
)
from scoreloom.llm.pieces import Lattice, Vocabulary

SAMPLE_TYPE = "struct<sample_no: int, ids: array<int>, log_prob: double, log_inclusion: double, round_trip: boolean>"
# A search uses about 100 bytes of memory per byte of text.
SLICE_BYTES = 2**19
WINDOW_BYTES = 2**18
_NEGLIGIBLE = 1e-100


def sample_encodings(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int = 3,
    sharpness: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row for each of ``n_samples`` distinct segmentations of every text, or all if it has fewer.

    Adds ``sample_no`` (0-based, in sampling order), the piece ``ids``, their ``log_prob`` among the text's
    segmentations, ``log_inclusion`` and ``round_trip``. Weighting samples by
    ``exp(log_prob - log_inclusion)`` gives an unbiased estimate of an expectation over all segmentations.
    ``round_trip`` is true if the ids decode back to the text, which always holds when the vocabulary has byte
    pieces. ``sharpness`` is an inverse temperature: values below 1 flatten the distribution.

    Sampling depends only on the seed and the row's ``key`` and text, so task retries and duplicate rows produce
    the same samples. A null key is treated like any other key. A null or empty text yields one sample with no
    ids, and empty input returns no rows. Long texts are never truncated; besides the text and its ids, a task
    holds the lattice of one window, or of one unbroken run of letters if that is longer. Other columns pass
    through; any with the same name as an output column is overwritten.
    """
    if n_samples < 1 or not 0 <= sharpness < math.inf:
        raise InputError(
            "Draw at least one sample, with a finite sharpness that is not negative."
        )

    def encode(texts: pa.StringArray, seeds: pa.Int64Array) -> list[pa.ListArray]:
        return [
            sample_batch(
                texts,
                seeds.to_numpy().view(np.uint64),
                vocabulary,
                n_samples,
                sharpness,
            )
        ]

    samples_col = temp_column_name()
    sample_col = temp_column_name()
    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), column(key))
    schema = f"{samples_col} array<{SAMPLE_TYPE}>"
    sampled = add_computed_columns(
        docs,
        schema,
        lambda: encode,
        sanitized_text(text),
        row_seed,
        slice_bytes=SLICE_BYTES,
    )
    return expand_struct(
        sampled.withColumn(sample_col, F.explode_outer(samples_col)), F.col(sample_col)
    ).drop(samples_col, sample_col)


def decode_pieces(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each row's piece ids.

    Control ids and null lists decode to the empty string. Null or unknown ids and invalid UTF-8 bytes
    decode to U+FFFD. Rows are decoded independently, and empty input returns no rows. Other columns pass
    through; an existing ``decoded`` column is overwritten.
    """

    def decode(id_lists: pa.ListArray) -> list[pa.BinaryArray]:
        return [decode_batch(id_lists, vocabulary)]

    decoded = add_computed_columns(
        df, "decoded binary", lambda: decode, column(ids).cast("array<bigint>")
    )
    return decoded.withColumn("decoded", sanitized_text("decoded"))


def decode_batch(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    decoded = _ids_to_bytes(id_lists, vocabulary)
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )


def _ids_to_bytes(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    piece_bytes = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    offsets, data = offsets_and_bytes(
        piece_bytes.fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    return build_binary_array(
        offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
        data,
    )


def sample_batch(
    texts: pa.StringArray,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    n_samples: int,
    sharpness: float,
) -> pa.ListArray:
    """Sample segmentations of each text. The searches advance in lockstep so the work can be vectorized."""
    searches = [_AStarSearch(seed) for seed in seeds.tolist()]
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    for text_indices, windows in _iter_windows(prefixed_texts, vocabulary):
        _advance_searches(
            [searches[i] for i in text_indices],
            windows,
            vocabulary,
            n_samples,
            sharpness,
        )

    samples, search_indices = _collect_samples(searches)
    log_probs = np.array([sample.log_prob for sample in samples])
    # A segmentation is sampled when its perturbed score exceeds that of the best unsampled one.
    margins = (
        log_probs
        - np.array([search.best_left() for search in searches])[search_indices]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(search_indices)),
        pa.record_batch(
            {
                "sample_no": np.arange(len(search_indices))
                - search_indices.searchsorted(search_indices),
                "ids": _build_id_lists([sample.parts for sample in samples]),
                "log_prob": log_probs,
                "log_inclusion": np.where(
                    margins < -40,
                    margins,
                    np.log(-np.expm1(-np.exp(margins.clip(-40, 40)))),
                ),
                "round_trip": [sample.round_trip for sample in samples],
            }
        ).to_struct_array(),
    )


def _iter_windows(
    texts: pa.StringArray, vocabulary: Vocabulary
) -> Iterator[tuple[list[int], pa.BinaryArray]]:
    """Yield ``(text indices, windows)`` for every text's first window, then for any second windows, and so on."""
    offsets, data = offsets_and_bytes(texts)
    text_indices = np.arange(len(texts))
    starts = offsets[:-1]
    while len(text_indices):
        ends = offsets[text_indices + 1]
        for i in np.flatnonzero(ends - starts > WINDOW_BYTES):
            for position in range(starts[i] + WINDOW_BYTES, ends[i], WINDOW_BYTES):
                is_boundary = vocabulary.is_cut(
                    data[position - 1 : min(position + WINDOW_BYTES, ends[i])]
                )
                if is_boundary.any():
                    ends[i] = position + is_boundary.argmax()
                    break
        yield text_indices.tolist(), build_binary_array(
            np.column_stack([starts, ends]).ravel(), data
        )[::2]
        has_more = ends < offsets[text_indices + 1]
        text_indices = text_indices[has_more]
        starts = ends[has_more]


def _advance_searches(
    searches: list[_AStarSearch],
    windows: pa.BinaryArray,
    vocabulary: Vocabulary,
    n_samples: int,
    sharpness: float,
) -> None:
    """Advance each search through its window and record whether the new ids decode back to that window."""
    lattices = _WindowLattices(windows, vocabulary, sharpness)
    for search, span in zip(searches, pairwise(lattices.bounds.tolist())):
        search.enter(lattices, *span)
    for _ in range(n_samples):
        active = [search for search in searches if search.agenda]
        prefixes = [search.pop_prefix() for search in active]
        for search, prefix, suffix in zip(
            active, prefixes, lattices.complete(active, prefixes)
        ):
            search.accept(prefix, suffix)

    samples, search_indices = _collect_samples(searches)
    decoded = _ids_to_bytes(
        _build_id_lists([sample.parts[-1:] for sample in samples]), vocabulary
    )
    for sample, is_match in zip(
        samples, pc.equal(decoded, windows.take(search_indices)).to_pylist()
    ):
        sample.round_trip &= is_match


def _collect_samples(searches: list[_AStarSearch]) -> tuple[list[_Sample], np.ndarray]:
    """Return all samples and the index of the search that produced each one."""
    search_indices = np.repeat(
        np.arange(len(searches)), [len(search.found) for search in searches]
    )
    return [sample for search in searches for sample in search.found], search_indices


def _build_id_lists(sample_parts: list[tuple[np.ndarray, ...]]) -> pa.ListArray:
    offsets = sizes_to_offsets([sum(map(len, parts)) for parts in sample_parts])
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([part for parts in sample_parts for part in parts])
    )


@dataclass(slots=True)
class _Sample:
    """A segmentation of the windows so far, with its ids per window and the best perturbed score of its completions."""

    score: float
    log_prob: float = 0.0
    parts: tuple[np.ndarray, ...] = ()
    round_trip: bool = True


class _WindowLattices:
    """The lattices of a batch of windows, with each edge's probability conditioned on its source node.

    A window is split into units wherever no piece can span two adjacent bytes, and its lattice is the
    concatenation of the unit lattices. Units are deduplicated, so each distinct one is built only once.
    """

    def __init__(
        self, windows: pa.BinaryArray, vocabulary: Vocabulary, sharpness: float
    ):
        self.bounds, data = offsets_and_bytes(windows)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.is_cut(data)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        units = build_binary_array(boundaries, data).dictionary_encode()
        lattice = Lattice(vocabulary, units.dictionary, sharpness, share_endings=True)
        self.unit_places = boundaries[:-1]
        self.unit_nodes = lattice.first_nodes[units.indices.to_numpy()]

        log_beta = lattice.backward()
        order = np.argsort(lattice.sources, kind="stable")
        self.sources = lattice.sources[order]
        self.targets = lattice.targets[order]
        self.pieces = lattice.pieces[order]
        self.lengths = (
            lattice.remaining[self.sources] - lattice.remaining[self.targets]
        ).astype(np.int16)
        out_degrees = np.bincount(self.sources, minlength=len(log_beta))
        self.first_edges = sizes_to_offsets(out_degrees)
        self.goes_on = out_degrees > 0
        # If a node has several outgoing edges, keep each log probability below 0 despite rounding errors.
        max_log_probs = np.where(out_degrees > 1, -_NEGLIGIBLE, 0)[self.sources]
        self.log_probs = np.minimum(
            lattice.weights[order] + log_beta[self.targets] - log_beta[self.sources],
            max_log_probs,
        )
        self.chances = np.exp(self.log_probs)
        self.chances[self.first_edges[1:][self.goes_on] - 1] = np.inf

    def complete(
        self, searches: list[_AStarSearch], prefixes: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return the edges of each prefix's best completion, which is an ordinary sample from its completions."""
        nodes, positions = self.unit_nodes.copy(), self.unit_places.copy()
        draws, spans = np.zeros(self.bounds[-1]), []
        for search, prefix in zip(searches, prefixes):
            prefix_end = search.start
            if len(prefix):
                prefix_end += self.lengths[prefix].sum()
                unit = self.unit_places.searchsorted(prefix_end) - 1
                nodes[unit], positions[unit] = self.targets[prefix[-1]], prefix_end
            search.random.random(out=draws[prefix_end : search.end])
            spans.append((prefix_end, search.end))

        selected_edges = np.empty(self.bounds[-1], np.intp)
        is_selected = np.zeros(self.bounds[-1], bool)
        while len(active := np.flatnonzero(self.goes_on[nodes])):
            nodes, positions = nodes[active], positions[active]
            edges = self._choose(nodes, draws[positions])
            selected_edges[positions], is_selected[positions] = edges, True
            nodes, positions = self.targets[edges], positions + self.lengths[edges]
        positions = np.flatnonzero(is_selected)
        edges = selected_edges[positions]
        return [
            edges[start:end]
            for start, end in np.searchsorted(positions, spans).tolist()
        ]

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first_edges[nodes]
        draws -= self.chances[edges]
        pending = np.flatnonzero(draws >= 0)
        candidates = edges[pending]
        residuals = draws[pending]
        while len(pending):
            candidates += 1
            edges[pending] = candidates
            residuals -= self.chances[candidates]
            active = np.flatnonzero(residuals >= 0)
            pending = pending[active]
            candidates = candidates[active]
            residuals = residuals[active]
        return edges


class _AStarSearch:
    """A* search over the segmentations of one text.

    An agenda entry ``(-score, serial, stem, path, steps)`` represents the segmentations that extend ``stem``, a
    sample from the earlier windows, follow ``path`` and branch off it at one of ``steps``. If ``steps`` is None,
    it represents all segmentations with that prefix. Entries are expanded lazily, only when they rank first, so
    a long path does not fill the agenda with branches that are never explored.
    """

    def __init__(self, seed: int):
        self.random = np.random.Generator(np.random.SFC64(seed))
        self.serial = count()
        self.found = [_Sample(self.random.gumbel())]
        self.agenda: list[tuple] = []
        self.best_dropped = -math.inf

    def enter(self, lattices: _WindowLattices, start: int, end: int) -> None:
        """Start the next window from the samples found so far, pruning all other entries."""
        self.paths, self.start, self.end, self.best_dropped = (
            lattices,
            start,
            end,
            self.best_left(),
        )
        self.agenda = sorted(
            (-stem.score, next(self.serial), stem, np.zeros(0, np.intp), None)
            for stem in self.found
        )
        self.found = []

    def best_left(self) -> float:
        return (
            max(self.best_dropped, -self.agenda[0][0])
            if self.agenda
            else self.best_dropped
        )

    def pop_prefix(self) -> np.ndarray:
        """Pop and expand the best entry, and return the prefix to complete.

        One branch, sampled by probability, inherits the entry's score; the others are queued with lower scores.
        """
        neg_score, _, self.stem, path, steps = heapq.heappop(self.agenda)
        self.score = -neg_score
        if steps is None:
            return path
        lattices = self.paths
        log_probs = self.paths.log_probs[path[: steps.stop]]
        costs = -log_probs[steps.start :].cumsum()
        threshold = -math.log1p(self.random.random() * math.expm1(-costs[-1]))
        step = steps.start + costs.searchsorted(
            min(threshold, math.nextafter(costs[-1], 0)), "right"
        )
        self._push_turns(path, log_probs, range(steps.start, step))
        self._push_turns(path, log_probs, range(step + 1, steps.stop))

        node = lattices.sources[path[step]]
        prefix_log_prob = log_probs[:step].sum()
        alternatives = [
            edge
            for edge in range(*lattices.first_edges[node : node + 2])
            if edge != path[step]
        ]
        best_edge = max(
            alternatives,
            key=lambda edge: lattices.log_probs[edge] + self.random.gumbel(),
        )
        for edge in alternatives:
            if edge != best_edge:
                self._push(
                    prefix_log_prob + lattices.log_probs[edge],
                    np.concatenate([path[:step], [edge]]),
                    None,
                )
        return np.concatenate([path[:step], [best_edge]])

    def accept(self, prefix: np.ndarray, suffix: np.ndarray) -> None:
        path = np.concatenate([prefix, suffix])
        log_probs = self.paths.log_probs[path]
        parts = *self.stem.parts, self.paths.pieces[path]
        self.found.append(
            _Sample(
                self.score,
                self.stem.log_prob + log_probs.sum(),
                parts,
                self.stem.round_trip,
            )
        )
        self._push_turns(path, log_probs, range(len(prefix), len(path)))

    def _push_turns(
        self, path: np.ndarray, log_probs: np.ndarray, steps: range
    ) -> None:
        if (on_path_log_prob := log_probs[steps.start : steps.stop].sum()) < 0:
            self._push(
                log_probs[: steps.start].sum()
                + math.log(-math.expm1(on_path_log_prob)),
                path,
                steps,
            )

    def _push(self, log_prob: float, path: np.ndarray, steps: range | None) -> None:
        """Queue an entry with a Gumbel score, truncated to stay below the score of its parent entry."""
        score = -np.logaddexp(
            -self.score, -self.stem.log_prob - log_prob - self.random.gumbel()
        )
        heapq.heappush(self.agenda, (-score, next(self.serial), self.stem, path, steps))
