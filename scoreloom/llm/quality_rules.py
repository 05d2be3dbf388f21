"""Rule-based quality filtering: remove low-quality lines, then reject documents that lose too much content."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.columns import add_computed_columns, sanitized_text
from scoreloom.llm.words import Words

# Characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
# Sentence-ending punctuation in Latin, Chinese, Japanese, Arabic and Indic scripts.
SENTENCE_MARKS = ".!?…。！？؟।"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", " > ", "»", "›", " · ", " • ")
# Lines that consist of a single navigation link.
MENU_LINES = frozenset(
    {
        "home",
        "menu",
        "search",
        "next",
        "previous",
        "next page",
        "previous page",
        "back to top",
        "read more",
        "skip to content",
        "log in",
        "sign in",
        "sign up",
        "contact us",
        "about us",
    }
)
# Phrases typical of banners, footers and filler text.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "share this article",
    "click here",
)

SCHEMA = """
    n_words bigint, word_chars bigint, n_repeat_words bigint, n_symbols bigint, n_dup_lines bigint,
    removed_lines struct<navigation: bigint, boilerplate: bigint, punctuation: bigint>,
    lost_share double, clean_text string
"""

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_END = re.compile(rf"[{SENTENCE_MARKS}](?![0-9a-z])|[:;,]$")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A non-blank line is removed by the first rule it fails.

    - Navigation: the line is in ``menu_lines``, or has two or more menu separators and averages at most
      ``max_words_per_entry`` words per entry.
    - Boilerplate: the line contains a ``boilerplate`` phrase and has at most ``max_boilerplate_words``
      words. This rule also covers filler: a line of at least ``min_filler_words`` words that duplicates an
      earlier line of the document, or in which more than ``max_stutter_share`` of the words repeat the
      previous word.
    - Punctuation: the line has no sentence- or clause-ending punctuation and fewer than
      ``min_unpunctuated_words`` words, or symbols and doubled exclamation or question marks make up more
      than ``max_symbol_share`` of it.
    """

    menu_lines: frozenset[str] = MENU_LINES
    max_words_per_entry: int = 4
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_boilerplate_words: int = 30
    min_filler_words: int = 5
    max_stutter_share: float = 0.4
    min_unpunctuated_words: int = 10
    max_symbol_share: float = 0.1
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_share: float = 0.3

    def failed_rule(self, line: str, is_repeat: bool) -> str | None:
        """Return the name of the first rule that a trimmed, non-empty line fails, or None if it passes."""
        line_bytes = line.encode()
        words = line_bytes.split()
        n_words = len(words)
        lowercased = line.lower() if n_words <= self.max_boilerplate_words else ""
        n_separators = sum(map(line.count, MENU_SEPARATORS))
        is_menu = (
            n_separators >= 2
            and n_words - n_separators <= self.max_words_per_entry * (n_separators + 1)
        )
        if is_menu or lowercased.strip(" .…<>«»") in self.menu_lines:
            return "navigation"
        is_filler = (
            is_repeat
            or sum(map(eq, words, words[1:])) > self.max_stutter_share * n_words
        )
        if (
            is_filler
            and n_words >= self.min_filler_words
            or any(phrase in lowercased for phrase in self.boilerplate)
        ):
            return "boilerplate"
        n_noise_chars = _count_symbols(line_bytes) + 2 * (
            line_bytes.count(b"!!") + line_bytes.count(b"??")
        )
        is_fragment = (
            n_words < self.min_unpunctuated_words and not _SENTENCE_END.search(line)
        )
        if is_fragment or n_noise_chars > max(self.max_symbol_share * len(line), 2):
            return "punctuation"
        return None

    def clean(self, text: str) -> tuple:
        """Remove failing lines and return the values of the ``SCHEMA`` columns from ``n_symbols`` onward."""
        valid_lines = []
        seen_lines = set()
        removed_counts = Counter()
        n_dup_lines = removed_chars = total_chars = 0
        for line in text.split("\n"):
            content = line.strip(_WHITESPACE)
            is_repeat = bool(content) and line in seen_lines
            seen_lines.add(line)
            n_dup_lines += is_repeat
            total_chars += len(content)
            if content and (rule := self.failed_rule(content, is_repeat)):
                removed_counts[rule] += 1
                removed_chars += len(content)
            else:
                valid_lines.append(line)
        rule_counts = (
            removed_counts["navigation"],
            removed_counts["boilerplate"],
            removed_counts["punctuation"],
        )
        return (
            _count_symbols(text.encode()),
            n_dup_lines,
            rule_counts,
            removed_chars / max(total_chars, 1),
            "\n".join(valid_lines),
        )

    def clean_batch(self, texts: pa.StringArray) -> list:
        words = Words.of(texts)
        word_chars = words.total(words.lengths()).astype(np.int64)
        n_repeat_words = words.count(words.repeated(self.repeat_window))
        return [
            words.count(),
            word_chars,
            n_repeat_words,
            *zip(*map(self.clean, texts.to_pylist())),
        ]


def _count_symbols(data: bytes) -> int:
    return len(data) - len(data.translate(None, SYMBOLS))


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add ``clean_text``, quality metrics, a ``kept`` flag and a ``reject_reason`` to each document.

    ``clean_text`` is the text with failing lines removed; blank lines are preserved. ``removed_lines``
    counts the removed lines by rule, and ``lost_share`` is the fraction of characters removed. The other
    metrics are counts over the original text: words, code points in words, words in repeated n-grams,
    ``SYMBOLS``, and non-blank lines that duplicate an earlier line.

    Rejection reasons are checked in order: ``too_short``, ``repetitive``, ``lost_too_much``. A document
    exactly at a threshold is kept. Null text is treated as empty and rejected as too short. Rows are
    evaluated independently and without truncation, so duplicate rows get the same result and empty input
    returns no rows. Input columns are preserved, except that one with the same name as an output column
    is overwritten.
    """
    with_metrics = add_computed_columns(
        docs, SCHEMA, lambda: rules.clean_batch, sanitized_text(text)
    )
    reject_reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"),
            "repetitive",
        )
        .when(F.col("lost_share") > rules.max_lost_share, "lost_too_much")
    )
    return with_metrics.withColumns(
        {"reject_reason": reject_reason, "kept": reject_reason.isNull()}
    )
