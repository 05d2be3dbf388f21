"""Count tokens and update the counts incrementally after edits, without re-encoding entire texts.

A byte-level BPE tokenizer splits text into pre-tokens with a regex and encodes each independently. Each
document gets a segment tree whose leaves are short runs of pre-tokens and whose nodes sum their character
and token counts. An edit is located using the character sums. The text is re-encoded from just before the
edit until the new boundaries realign with the old ones, and the sums above the changed leaves are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import add
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import quoted
from scoreloom.llm.columns import add_computed_columns, column, sanitized_text
from scoreloom.llm.tokenizer_files import read_tokenizer_file

# Pre-tokenization regex used by the published byte-level vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, seal: binary>"


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a BPE rank file and its pre-tokenization pattern.

    The pattern must match every character and must not use lookbehind. ``lookahead`` is the number of
    characters after a pre-token that can affect where it ends. Each leaf initially holds at most
    ``leaf_size`` pre-tokens.
    """

    rank_file: bytes
    pattern: str = PATTERN
    lookahead: int = 2
    leaf_size: int = 16

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None, **settings
    ) -> Tokenizer:
        return cls(read_tokenizer_file(name, folder), **settings)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add each text's total ``n_tokens``, and a ``token_tree`` to store with it for ``apply_edits``.

    Special tokens are encoded as ordinary text. Null or empty text has zero tokens. Rows are counted
    independently regardless of length, so duplicate rows give duplicate results and empty input gives
    empty output. Other columns pass through, and existing output columns are overwritten.
    """
    schema = f"n_tokens bigint, token_tree {TREE_TYPE}"
    return add_computed_columns(
        docs, schema, lambda: _TokenCounter(tokenizer).count_batch, sanitized_text(text)
    )


def apply_edits(
    docs: DataFrame, tokenizer: Tokenizer, edits: str = "edits", text: str = "text"
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``edits`` is an array column of ``(start, end, replacement)`` with code point offsets and an exclusive end.
    Edits are applied in order, each to the result of the previous one, and the output can be edited again.

    Out-of-range offsets are clamped to the text. An ``end`` that is null or before ``start`` inserts, a null
    ``replacement`` deletes, and a null array, edit or ``start`` is a no-op. Null text is treated as empty.
    A tree is rebuilt if it is null or was built for a different text or tokenizer. Duplicate rows give
    duplicate results, and empty input gives empty output. Other columns pass through, and existing output
    columns are overwritten.
    """
    normalized = F.transform(
        column(edits),
        lambda edit: F.struct(
            edit["start"].cast("bigint").alias("start"),
            F.greatest(edit["start"], edit["end"]).cast("bigint").alias("end"),
            F.make_valid_utf8(F.coalesce(edit["replacement"], F.lit(""))).alias(
                "replacement"
            ),
        ),
    )
    inputs = (
        sanitized_text(text),
        F.col("token_tree"),
        F.filter(normalized, lambda edit: edit["start"].isNotNull()),
    )
    schema = f"{quoted(text)} string, n_tokens bigint, token_tree {TREE_TYPE}, reencoded_chars bigint"
    return add_computed_columns(
        docs, schema, lambda: _TokenCounter(tokenizer).edit_batch, *inputs
    )


class SegmentTree(NamedTuple):
    """Character and token sums in heap order.

    Node 1 is the root, node ``i`` sums nodes ``2i`` and ``2i + 1``, and the second half holds the leaves.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[tuple[int, int]]) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([], [])
        for sums, level in zip(tree, zip(*leaves, *[(0, 0)] * (width - len(leaves)))):
            while level:
                sums[:0] = level
                level = list(map(add, level[::2], level[1::2]))
            sums.insert(0, 0)
        return tree

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing character ``offset``, or the nearest non-empty leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def spliced(
        self, first: int, last: int, leaves: Sequence[tuple[int, int]]
    ) -> SegmentTree:
        """Return a new tree with ``leaves`` replacing ``first`` through ``last``. Other leaves keep their sums."""
        nodes = list(zip(*self))
        return self.over(
            [
                leaf
                for leaf in (
                    *nodes[len(nodes) // 2 : first],
                    *leaves,
                    *nodes[last + 1 :],
                )
                if leaf[0]
            ]
        )


class _TokenCounter:
    def __init__(self, tokenizer: Tokenizer):
        lines = map(bytes.split, tokenizer.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "pre-token", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        self.tokens_in = lru_cache(2**17)(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        )
        self.pattern = regex.compile(tokenizer.pattern)
        self.lookahead = tokenizer.lookahead
        self.leaf_size = tokenizer.leaf_size
        self.seed = xxhash.xxh3_64_intdigest(
            tokenizer.rank_file + tokenizer.pattern.encode()
        )

    def seal(self, text: str) -> bytes:
        """Return a checksum of the text and this tokenizer, used to detect stale trees."""
        return xxhash.xxh3_64_digest(text.encode(), self.seed)

    def count_batch(self, texts: pa.StringArray) -> list[list]:
        trees = [(*self.build(text), self.seal(text)) for text in texts.to_pylist()]
        return [[tokens[1] for _, tokens, _ in trees], trees]

    def edit_batch(
        self, texts: pa.StringArray, trees: pa.StructArray, edits: pa.ListArray
    ) -> list[tuple]:
        tree_fields = (
            field.to_numpy(zero_copy_only=False) for field in trees.flatten()
        )
        results = []
        for text, char_sums, token_sums, checksum, row_edits in zip(
            texts.to_pylist(), *tree_fields, edits.to_pylist()
        ):
            if checksum == self.seal(text):
                tree = SegmentTree(char_sums.tolist(), token_sums.tolist())
                reencoded_chars = 0
            else:
                tree = self.build(text)
                reencoded_chars = len(text)
            for edit in row_edits or ():
                text, tree, n_chars = self.edit(text, tree, **edit)
                reencoded_chars += n_chars
            results.append(
                (text, tree.tokens[1], (*tree, self.seal(text)), reencoded_chars)
            )
        return list(zip(*results))

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.over(self.leaves(self.pattern.findall(text)))

    def leaves(self, pre_tokens: list[str], n_leaves: int = 0) -> list[tuple[int, int]]:
        """Split pre-tokens evenly into leaves and return each leaf's character and token counts.

        By default, the number of leaves is derived from ``leaf_size``.
        """
        n_leaves = n_leaves or len(pre_tokens) // self.leaf_size + 1
        boundaries = (i * len(pre_tokens) // n_leaves for i in range(n_leaves + 1))
        chunks = (pre_tokens[start:end] for start, end in pairwise(boundaries))
        return [
            (sum(map(len, chunk)), sum(map(self.tokens_in, chunk))) for chunk in chunks
        ]

    def edit(
        self, text: str, tree: SegmentTree, start: int, end: int, replacement: str
    ) -> tuple[str, SegmentTree, int]:
        """Apply one edit and return the new text, its tree, and the number of re-encoded characters."""
        start, end = (min(max(offset, 0), len(text)) for offset in (start, end))
        edited = text[:start] + replacement + text[end:]
        first_leaf, scan_start = tree.locate(start - self.lookahead)
        last_leaf, old_boundary = tree.locate(end)
        old_boundary += tree.chars[last_leaf] + len(edited) - len(text)

        pre_tokens = []
        for match in self.pattern.finditer(edited, scan_start):
            pre_tokens.append(match[0])
            while old_boundary < match.end():
                last_leaf += 1
                old_boundary += tree.chars[last_leaf]
            if old_boundary == match.end():
                break

        n_leaves = last_leaf - first_leaf + 1
        if len(pre_tokens) > 2 * self.leaf_size * n_leaves:
            return (
                edited,
                tree.spliced(first_leaf, last_leaf, self.leaves(pre_tokens)),
                old_boundary - scan_start,
            )
        for node, sums in enumerate(self.leaves(pre_tokens, n_leaves), first_leaf):
            tree.set_leaf(node, *sums)
        return edited, tree, old_boundary - scan_start
