"""A SentencePiece vocabulary, and the lattice of all segmentations of strings into its pieces."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from scoreloom.llm.arrays import build_binary_array, offsets_and_bytes
from scoreloom.llm.tokenizer_files import read_tokenizer_file

# Sentinel byte that never occurs in UTF-8, and therefore not in any regular piece.
_STOP = 0xFF
# UTF-8 character length, indexed by leading byte.
_CHAR_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")
# Flattens the head of the Zipf distribution, so that the top few ranks do not take most of the probability mass.
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and natural log probability of each piece id, with a trie of the regular pieces.

    Trie transition ``i`` has the key ``256 * node + byte`` in ``steps`` and leads to node ``i + 1``.
    ``step_pieces[i]`` is the piece that ends there, or -1 if there is none. ``joinable[256 * a + b]`` is true if
    bytes ``a`` and ``b`` can be adjacent within a piece or a character.
    """

    spellings: pa.BinaryArray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    steps: pd.Index
    step_pieces: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", folder: str | None = None
    ) -> Vocabulary:
        """Load a model file. The word boundary marker is mapped to a space; normalisation rules are not applied.

        Unigram scores are already log probabilities. BPE scores are merge ranks, which are converted to
        probabilities using Zipf's law. Byte pieces and the EOS token get the probability of the rarest piece.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(name, folder)
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        end_id = model.eos_id() if model.eos_id() >= 0 else model.unk_id()

        piece_bytes = [b""] * len(model)
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        transitions = {}
        piece_by_node = {}
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece_id in regular_ids:
            piece_bytes[piece_id], node = (
                model.id_to_piece(piece_id).replace("▁", " ").encode(),
                0,
            )
            for byte in piece_bytes[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(piece_bytes[piece_id]):
                joinable[pair] = True

        scores = np.array(model.get_score(regular_ids))
        if np.all(scores == np.round(scores)):
            scores = -np.log(
                _RANK_OFFSET + np.argsort(np.argsort(-scores, kind="stable"))
            )
        log_probs = np.full(len(model), -np.inf)
        log_probs[[*byte_ids, end_id]], log_probs[regular_ids] = scores.min(), scores
        return cls(
            spellings=pa.array(piece_bytes, pa.binary()),
            log_probs=log_probs - np.logaddexp.reduce(log_probs),
            byte_ids=byte_ids,
            end_id=end_id,
            steps=pd.Index(list(transitions)),
            step_pieces=np.array(
                [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
            ),
            joinable=joinable.ravel(),
        )

    def is_cut(self, data: np.ndarray) -> np.ndarray:
        """For each pair of adjacent bytes, return whether every segmentation has a boundary between them."""
        return ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def split_long(
        self, strings: pa.Array, chunk_bytes: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Split non-empty strings into chunks, and return the chunks with the index of each one's source string.

        A string is split at the first boundary (see ``is_cut``) after every ``chunk_bytes``. No piece spans a
        boundary, so the string's segmentations are the Cartesian product of those of its chunks, and its total
        weight is the product of theirs.
        """
        offsets, data = offsets_and_bytes(strings)
        chunk_offsets = [offsets]
        for i in np.flatnonzero(np.diff(offsets) > chunk_bytes):
            boundaries = 1 + np.flatnonzero(
                self.is_cut(data[offsets[i] : offsets[i + 1]])
            )
            chunk_offsets.append(
                offsets[i]
                + boundaries[np.diff(boundaries // chunk_bytes, prepend=0) > 0]
            )
        chunk_offsets = np.sort(np.concatenate(chunk_offsets))
        return (
            build_binary_array(chunk_offsets, data),
            offsets.searchsorted(chunk_offsets[:-1], "right") - 1,
        )


class Lattice:
    """The segmentation lattice of a batch of strings.

    A node is a position between bytes, ``remaining`` bytes from the end of its string, and string ``s`` starts at
    ``first_nodes[s]``. Edge ``e`` goes from ``sources[e]`` to ``targets[e]`` and is labelled with the id
    ``pieces[e]``. Its weight is that piece's log probability times ``sharpness``. Out-of-vocabulary characters
    fall back to byte pieces.

    With ``share_endings``, strings with a common suffix share its nodes. This makes the lattice much smaller,
    but ``forward`` can no longer be used.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        strings: pa.Array,
        sharpness: float = 1.0,
        share_endings: bool = False,
    ):
        terminated = pc.binary_join_element_wise(
            strings.cast(pa.binary()), b"", bytes([_STOP])
        )
        offsets, data = offsets_and_bytes(terminated)
        self.sizes = np.diff(offsets)
        build_nodes = (
            _build_shared_suffix_nodes if share_endings else _build_separate_nodes
        )
        self.first_nodes, next_bytes, next_nodes, self.remaining = build_nodes(
            offsets, data
        )

        starts = ends = np.flatnonzero(next_bytes & 0xC0 != 0x80)
        edges = []
        trie_nodes = np.zeros(len(starts), np.int64)
        is_known = next_bytes == _STOP
        while len(starts):
            transitions = vocabulary.steps.get_indexer(
                256 * trie_nodes + next_bytes[ends]
            )
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            ends = next_nodes[ends[active]]
            transitions = transitions[active]
            pieces = vocabulary.step_pieces[transitions]
            trie_nodes = transitions + 1
            matches = np.flatnonzero(pieces >= 0)
            sources = starts[matches]
            edges.insert(0, (sources, ends[matches], pieces[matches]))
            is_known[sources[_CHAR_BYTES[next_bytes[sources]] == len(edges)]] = True
        unknown = np.flatnonzero(~is_known)
        edges.append(
            (unknown, next_nodes[unknown], vocabulary.byte_ids[next_bytes[unknown]])
        )

        self.sources, self.targets, self.pieces = map(np.concatenate, zip(*edges))
        self.weights = sharpness * vocabulary.log_probs[self.pieces]

    def forward(self) -> np.ndarray:
        """For each node, return the log of the total weight of all paths from the start of its string."""
        return self._sweep(
            self.sources,
            self.targets,
            np.repeat(self.sizes - 1, self.sizes) - self.remaining,
        )

    def backward(self) -> np.ndarray:
        """For each node, return the log of the total weight of all paths to the end of its string."""
        return self._sweep(self.targets, self.sources, self.remaining)

    def _sweep(
        self, from_nodes: np.ndarray, to_nodes: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Sum path weights in log space, processing one depth at a time across all strings."""
        log_sums = np.where(depths == 0, 0.0, -np.inf)
        edge_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[to_nodes]
        order = np.argsort(edge_depths, kind="stable")
        from_nodes = from_nodes[order]
        to_nodes = to_nodes[order]
        weights = self.weights[order]
        for start, end in pairwise(np.bincount(edge_depths).cumsum().tolist()):
            np.logaddexp.at(
                log_sums,
                to_nodes[start:end],
                log_sums[from_nodes[start:end]] + weights[start:end],
            )
        return log_sums


def _build_separate_nodes(
    offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each string's first node, and each node's next byte, next node and remaining byte count."""
    nodes = np.arange(len(data))
    return (
        offsets[:-1],
        data,
        nodes + 1,
        np.repeat(offsets[1:] - 1, np.diff(offsets)) - nodes,
    )


def _build_shared_suffix_nodes(
    offsets: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like ``_build_separate_nodes``, but with one node per distinct suffix, found by scanning strings backwards."""
    current_nodes = np.zeros(len(offsets) - 1, np.int64)
    string_indices = np.arange(len(current_nodes))
    positions = offsets[1:].astype(np.intp) - 2
    levels, n_nodes = [np.array([_STOP])], 1
    while len(active := np.flatnonzero(positions >= offsets[string_indices])):
        string_indices = string_indices[active]
        positions = positions[active]
        codes, transitions = pd.factorize(
            256 * current_nodes[string_indices] + data[positions]
        )
        levels.append(transitions)
        current_nodes[string_indices], n_nodes, positions = (
            n_nodes + codes,
            n_nodes + len(transitions),
            positions - 1,
        )
    transitions = np.concatenate(levels)
    return (
        current_nodes,
        transitions & 0xFF,
        transitions >> 8,
        np.arange(len(levels)).repeat(list(map(len, levels))),
    )
