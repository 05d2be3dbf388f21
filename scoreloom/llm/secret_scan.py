"""Compression-based secret detection.

Identifiers, placeholders and paths reuse substrings from the surrounding text or from common code, so they add
few bytes when compressed with that context. A randomly generated key adds nearly its full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.columns import add_computed_columns, sanitized_text

# Patterns reported regardless of novelty, as (regex, minimum secret length). The last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Credential keywords that mark the rest of a line as sensitive, either standalone or as part of an identifier.
SENSITIVE_WORDS = r"pwd|secret|token|(?:api)?key|credential|o?auth|authentication|bearer|signature|private"
# Markers that do the same regardless of word boundaries: unambiguous keywords, URL userinfo and token prefixes.
SENSITIVE_MARKERS = r"(?i:passw(?:or)?d|passphrase|authori[sz]ation)|://[A-Za-z0-9_.-]+:|gh[pousr]_|xox[abprs]-|sk_live_"
# Words commonly used in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account admin application authentication authorization bearer bucket buffer cache certificate change
    client config configuration connection content context create credentials current customer database default
    delete development directory dummy encoded encryption endpoint environment example expiration factory file
    from generate handler header here identifier insert instance internal length local manager message name
    number object options parameter password path placeholder private production profile property provider public
    refresh replace request required resource response sample secret security server service session settings
    signature signing storage store string system test timeout token update user username validate value variable
    with your
""".split()
# Character sequences commonly typed as dummy values.
KEYBOARD_RUNS = (
    "abcdefghijklmnopqrstuvwxyz",
    "0123456789abcdef",
    "1234567890",
    "qwertyuiop",
)

SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"

_COMPOUND_NAME = r"\b[A-Za-z][a-z]{1,15}+(?:_[a-z]{2,15}+|[A-Z][a-z]{2,15}+){1,6}+\b"
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_VISIBLE = re.compile(r"[!-~]+")
# A value is quoted or ends before trailing punctuation. After a sensitive keyword it may be in an assignment or URL.
_VALUE = re.compile(r"""(?P<quote>["'`])(.+?)(?P=quote)(?=[,;.)}\]]|$)|(.+?)[,;.]?$""")
_ASSIGNED = re.compile(
    rf"""(?<=:)([^/]+)@|[\w.-]{{0,40}}["']?[:=](?:{_VALUE.pattern})"""
)
_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:\s+[\w-]+: .*)*\s*([\sA-Za-z0-9+/=\\]*[^\s-])"
)
# A word boundary is a non-letter or a camelCase transition.
_WORD_START = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
_WORD_END = r"(?![a-z])(?:(?<=[a-z])|(?![A-Z]))"
# Prepended to every context. Otherwise a short one would be stored uncompressed and any string would add its full length.
_BASELINE_TEXT = (
    b"When the harbour office opened on Monday morning, several people were already waiting outside with questions "
    b"about their applications. An older clerk listened patiently, compared each form against the printed "
    b"instructions, and explained which details remained incomplete. Later that afternoon, international shipments "
    b"arrived earlier than scheduled, so everyone helped to sort containers, record measurements and prepare "
    b"invoices. Nobody complained, although it rained steadily until sunset and the narrow streets became slippery."
    b"\nif row.is_open(): self.total = sum(map(len, box.item_list)); view.setTitle(page.getText(0)); log.info(out_dir)"
)


@dataclass(frozen=True)
class NoveltySettings:
    """Settings for compression-based secret detection.

    A candidate has at least ``min_length`` characters and either starts within ``reach`` characters after a
    sensitive keyword on the same line or is the body of a private key. Compressibility alone determines whether
    it is reported: it must add at least ``min_novelty`` bytes per character to the compressed size of its
    context, the ``context_chars`` characters on either side.
    """

    min_length: int = 16
    reach: int = 40
    context_chars: int = 512
    min_novelty: float = 0.65
    compression_level: int = 15


def common_identifiers(
    docs: DataFrame, limit: int = 2000, text: str = "text"
) -> list[str]:
    """Return the top ``limit`` snake_case and camelCase identifiers by document frequency.

    These feed the compression dictionary. Only identifiers made of alphabetic words count, so that a frequently
    leaked key does not end up in it. Texts are never truncated, duplicate rows each count, and ties are broken
    by name in ascending order. Null texts and empty input yield no identifiers.
    """
    identifiers = F.array_distinct(
        F.regexp_extract_all(sanitized_text(text), F.lit(_COMPOUND_NAME), 0)
    )
    doc_frequencies = (
        docs.select(F.explode(identifiers).alias("name")).groupBy("name").count()
    )
    return [
        row.name
        for row in doc_frequencies.orderBy(F.desc("count"), "name")
        .limit(limit)
        .collect()
    ]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    settings: NoveltySettings = NoveltySettings(),
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in each text, sorted by start and then kind.

    ``kind`` is a key of ``SECRET_PATTERNS`` (each pattern yields leftmost, non-overlapping matches), or
    ``novel`` for any other incompressible string in a sensitive context. A span covers only the secret, as
    code point offsets, end exclusive. ``novelty`` is the compressed bytes per character that the secret adds
    to its surrounding text, using a Zstandard dictionary of common words and ``identifiers``. ``match_start``
    is the start of the full match: the keyword for an assignment, and ``start`` otherwise.

    Null or empty text has no secrets. Rows are scanned independently and without truncation, so duplicate
    rows get the same result and empty input returns no rows. Input columns are preserved, except that an
    existing ``secrets`` column is overwritten.
    """
    words = [*IDENTIFIER_WORDS, *KEYBOARD_RUNS]
    case_variants = [
        "_".join(words).upper(),
        "".join(map(str.title, words)),
        "-".join(words),
        "_".join(words),
    ]
    dictionary = " ".join([*reversed(identifiers), *case_variants]).encode()
    return add_computed_columns(
        docs,
        SCHEMA,
        lambda: _Scanner(dictionary, settings).scan_batch,
        sanitized_text(text),
    )


class _Scanner:
    def __init__(self, dictionary: bytes, settings: NoveltySettings):
        self.settings = settings
        self.forms = {
            kind: (re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        }
        self.sensitive = re.compile(
            f"{_WORD_START}(?i:(?:{SENSITIVE_WORDS})s?){_WORD_END}|{SENSITIVE_MARKERS}",
            re.ASCII,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            settings.compression_level, zstd_dict, write_content_size=False
        )

    def scan_batch(self, texts: pa.StringArray) -> list[list]:
        prefilter = "|".join(
            [
                f"(?i:{SENSITIVE_WORDS})",
                SENSITIVE_MARKERS,
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            ]
        )
        scan_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        return [
            [
                self.scan(text.as_py()) if should_scan else []
                for text, should_scan in zip(texts, scan_mask)
            ]
        ]

    def scan(self, text: str) -> list[tuple]:
        findings = [
            (kind, *match.span(1), self.novelty(text, *match.span(1)), match.start())
            for kind, (pattern, min_length) in self.forms.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        reported_mask = bytearray(len(text))
        for _, start, end, *_ in findings:
            reported_mask[start:end] = b"\1" * (end - start)
        for start, end in self.candidates(text):
            is_eligible = (
                end - start >= self.settings.min_length
                and 0 in reported_mask[start:end]
            )
            if (
                is_eligible
                and (novelty := self.novelty(text, start, end))
                >= self.settings.min_novelty
            ):
                findings.append(("novel", start, end, novelty, start))
                reported_mask[start:end] = b"\1" * (end - start)
        return sorted(findings, key=lambda finding: finding[1])

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of each value in a sensitive context, then its tokens in case the full value is not reported."""
        for key_block in _KEY_BLOCK.finditer(text):
            yield from [
                key_block.span(1),
                *map(re.Match.span, _TOKEN.finditer(text, *key_block.span(1))),
            ]

        keyword_spans = [match.span() for match in self.sensitive.finditer(text)]
        for chunk in _VISIBLE.finditer(text) if keyword_spans else ():
            if len(chunk[0]) >= self.settings.min_length:
                chunk_keywords = keyword_spans[
                    bisect_left(keyword_spans, (chunk.start(),)) : bisect_left(
                        keyword_spans, (chunk.end(),)
                    )
                ]
                # A value cannot extend past the start of the next sensitive keyword in the same chunk.
                ends = [*(start for start, _ in chunk_keywords[1:]), chunk.end()]
                assignments = [
                    match
                    for (_, start), end in zip(chunk_keywords, ends)
                    if (match := _ASSIGNED.match(text, start, end))
                ]
                value_spans = [
                    match.span(match.lastindex)
                    for match in assignments or [_VALUE.match(text, *chunk.span())]
                ]
                for start, end in [
                    *value_spans,
                    *map(re.Match.span, _TOKEN.finditer(text, *chunk.span())),
                ]:
                    keyword_end = keyword_spans[
                        (n_preceding := bisect_left(keyword_spans, (start + 1,))) - 1
                    ][1]
                    if (
                        n_preceding
                        and start - keyword_end <= self.settings.reach
                        and "\n" not in text[keyword_end:start]
                    ):
                        yield start, end

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

        Other occurrences are stripped from the context so that a repeated secret does not appear compressible.
        """
        candidate = text[start:end]
        context_chars = self.settings.context_chars
        after = text[end : end + context_chars + len(candidate)]
        before = text[max(start - context_chars - len(candidate), 0) : start]
        context = (
            _BASELINE_TEXT
            + (
                after.replace(candidate, "")[:context_chars]
                + before.replace(candidate, "")[-context_chars:]
            ).encode()
        )
        if candidate.isupper():
            # Uppercase letters are rare in the context, so a constant's name would otherwise look random.
            context = context.lower()
            candidate = candidate.lower()
        added_bytes = len(self.compressor.compress(context + candidate.encode())) - len(
            self.compressor.compress(context)
        )
        return max(added_bytes, 0) / len(candidate)
