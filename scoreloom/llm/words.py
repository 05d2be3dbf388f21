"""Vectorized word operations on a batch of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Occurrence ``i`` is ``distinct[index[i]]`` in text ``owner[i]``."""

    distinct: pa.StringArray
    index: np.ndarray
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(words, "")
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count word occurrences per text, optionally restricted to ``selection``."""
        return np.bincount(self.owner[selection], minlength=self.n_texts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's word occurrences, given one value per distinct word."""
        return np.bincount(self.owner, values[self.index], self.n_texts)

    def lengths(self) -> np.ndarray:
        """Return the length of each distinct word in code points."""
        return pc.utf8_length(self.distinct).to_numpy()

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the occurrences covered by a ``width``-word n-gram that repeats within its text."""
        starts, hashes = self.windows(pd.util.hash_array(self.index), width)
        keys = pd.util.hash_array(hashes) + self.owner[starts].astype(np.uint64)
        duplicate_starts = starts[pd.Index(keys).duplicated(keep=False)]
        is_covered = np.zeros(len(self.index), bool)
        for shift in range(width):
            is_covered[duplicate_starts + shift] = True
        return is_covered

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and 64-bit hash of each text's ``width``-word n-grams, given per-occurrence hashes."""
        n_windows = max(len(hashes) - width + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * _MULTIPLIER + hashes[shift : shift + n_windows]
            )
        starts = np.flatnonzero(self.owner[:n_windows] == self.owner[width - 1 :])
        return starts, window_hashes[starts]
