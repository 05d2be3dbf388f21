"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds. Each edit affects at most one seed,
so every match contains at least one exact seed. An Aho-Corasick automaton finds all seeds in one pass,
and only those candidate positions are verified with the ``regex`` library's bounded fuzzy matching.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from scoreloom.errors import InputError
from scoreloom.llm.columns import add_computed_columns, sanitized_text

# Maps the names and opening phrases of common licenses to their labels.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by 4 0": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

SCHEMA = """
    n_words bigint,
    notices array<struct<
        label: string, phrase: string, start: bigint, end: bigint, word_no: bigint, edits: int, similarity: double
    >>
"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZE_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 10,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the license notices found in each text, ordered by position.

    Texts and phrases are normalized to words joined by single spaces, with A-Z lowercased. Any
    non-alphanumeric ASCII character is a word delimiter. A notice is a sequence of whole words that matches
    a phrase with at most one edit per ``chars_per_edit`` characters. It records its ``start`` and ``end``
    code point offsets in the original text, the index of its first word, and its edit distance (``edits``).
    All exact matches are reported. A fuzzy match is suppressed by a closer match that contains it, or by
    an overlapping match of the same phrase that is closer or earlier. In a two-word phrase, a first word of
    up to three characters must match exactly, so 'the IT license' is not reported as an MIT license.

    Null or empty texts have no words or notices. Rows are scanned independently and without truncation,
    so duplicate rows get the same result and empty input returns no rows. Other columns pass through,
    except that output columns overwrite existing columns of the same name.
    """
    phrases = {" ".join(_tokenize(phrase)): label for phrase, label in notices.items()}
    if not phrases or "" in phrases or chars_per_edit < 2:
        raise InputError(
            "Give at least one notice, each with a word, and at least two characters per edit."
        )
    return add_computed_columns(
        docs,
        SCHEMA,
        lambda: _Scanner(phrases, chars_per_edit).scan_batch,
        sanitized_text(text),
    )


def _tokenize(text: str) -> list[str]:
    return list(
        filter(None, text.encode().translate(_NORMALIZE_TABLE).decode().split(" "))
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    phrase: str

    def garbles_short_name(self, normalized: str) -> bool:
        name, *rest = self.phrase.split(" ")
        return (
            len(name) <= 3
            and len(rest) == 1
            and not normalized.startswith(f"{name} ", self.start)
        )

    def gives_way_to(self, other: _Match) -> bool:
        if other.phrase == self.phrase:
            return (
                self.edits > 0
                and other < self
                and other.start < self.end
                and self.start < other.end
            )
        return (
            other.edits < self.edits
            and other.start <= self.start
            and self.end <= other.end
        )


class _Scanner:
    def __init__(self, labels: Mapping[str, str], chars_per_edit: int):
        self.labels = labels
        self.longest = 2 * max(map(len, labels))
        self.verifiers = {}
        positions_by_seed = defaultdict(list)
        for phrase in labels:
            n_seeds = len(phrase) // chars_per_edit + 1
            self.verifiers[phrase] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                for k in range(n_seeds)
            ]
            for start, end in pairwise(
                i * len(phrase) // n_seeds for i in range(n_seeds + 1)
            ):
                positions_by_seed[phrase[start:end]].append((phrase, end))
        self.seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()

    def scan_batch(self, texts: pa.StringArray) -> list[tuple]:
        return list(zip(*map(self.scan, texts.to_pylist())))

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        normalized = f" {' '.join(words)} "
        valid_matches = (
            match
            for match in self.verified(normalized)
            if not match.garbles_short_name(normalized)
        )
        matches = sorted(valid_matches, key=lambda match: match[1:])
        if not matches:
            return len(words), []

        match_starts = [match.start for match in matches]
        word_starts = list(accumulate((len(word) + 1 for word in words), initial=1))
        spans = [word.span() for word in _WORD.finditer(text)]
        notices = []
        for match in matches:
            nearby_matches = matches[
                bisect_left(match_starts, match.start - self.longest) : bisect_left(
                    match_starts, match.end
                )
            ]
            if not any(map(match.gives_way_to, nearby_matches)):
                edits, start, end, phrase = match
                first = bisect_left(word_starts, start)
                last = bisect_left(word_starts, end) - 1
                similarity = 1 - edits / len(phrase)
                notices.append(
                    (
                        self.labels[phrase],
                        phrase,
                        spans[first][0],
                        spans[last][1],
                        first,
                        edits,
                        similarity,
                    )
                )
        return len(words), notices

    def candidates(self, normalized: str) -> Iterator[tuple[int, int, str]]:
        """Yield the word-aligned spans around each seed hit that could match the seed's phrase."""
        for end_index, positions in self.seeds.iter(normalized):
            for phrase, seed_end in positions:
                max_edits = len(self.verifiers[phrase]) - 1
                start = end_index + 1 - seed_end
                for left_space in _spaces_near(normalized, start - 1, max_edits):
                    for right_space in _spaces_near(
                        normalized, start + len(phrase), max_edits
                    ):
                        if abs(right_space - left_space - 1 - len(phrase)) <= max_edits:
                            yield left_space + 1, right_space, phrase

    def verified(self, normalized: str) -> Iterator[_Match]:
        for start, end, phrase in set(self.candidates(normalized)):
            for edits, pattern in enumerate(self.verifiers[phrase]):
                if pattern.fullmatch(normalized[start:end]):
                    yield _Match(edits, start, end, phrase)
                    break


def _spaces_near(normalized: str, position: int, radius: int) -> list[int]:
    return [
        i
        for i in range(
            max(position - radius, 0), min(position + radius + 1, len(normalized))
        )
        if normalized[i] == " "
    ]
