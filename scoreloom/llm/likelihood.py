"""Score texts by their likelihood under a unigram language model of subword pieces.

A text is modeled as a sequence of space-prefixed words, with A-Z lowercased, followed by an end token. The
forward algorithm sums its probability in log space over all segmentations into pieces of a pretrained
vocabulary. Unlike a word-level model, this distinguishes plausible unseen words from noise.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import SLICE_BYTES, sizes_to_offsets, slice_batch
from scoreloom.llm.columns import add_computed_columns, column, sanitized_text
from scoreloom.llm.pieces import Lattice, Vocabulary
from scoreloom.llm.words import Words
from scoreloom.operators.joins import join_salting_hot_keys
from scoreloom.workspace import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Words longer than this are broadcast as a space followed by their SHA-256 digest.
LONG_WORD_BYTES = 64
# The forward pass takes one step per byte, so longer words (e.g. unspaced Chinese) are split and run in parallel.
PART_BYTES = 128
_TOKEN_COUNT_TYPE = "struct<token: string, times: int>"


@dataclass(frozen=True)
class LanguageModel:
    """Subword piece probabilities, plus the training token ``counts(token, n)`` and their totals."""

    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_steps: int = 1,
    prior_pieces: float = 10_000.0,
    text: str = "text",
) -> LanguageModel:
    """Count the tokens in all texts, without truncation, and fit the vocabulary's scores to the counts.

    The set of pieces is fixed. Each of the ``n_steps`` expectation-maximization (EM) steps weights all word
    segmentations by the current scores and adds the expected piece counts to a prior: the pretrained scores,
    weighted as ``prior_pieces`` observations. With zero steps, the pretrained scores are unchanged. Only
    one sum per piece is collected to the driver.

    A null text is treated as empty and contributes only its end token. Duplicate rows are all counted, and
    empty input leaves the scores unchanged. Other columns are ignored.
    """
    partial_counts = docs.select(sanitized_text(text).alias("text")).mapInArrow(
        _count_tokens, "token string, n bigint"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    totals = counts.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(F.col("token") == END_TOKEN, F.col("n")))
    ).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)

    prior = prior_pieces * np.exp(vocabulary.log_probs)
    for _ in range(n_steps):
        expected_counts = prior + _expected_piece_counts(
            counts.where(F.col("token") != END_TOKEN), vocabulary
        )
        expected_counts[vocabulary.end_id] += n_texts
        with np.errstate(divide="ignore"):
            vocabulary = replace(
                vocabulary, log_probs=np.log(expected_counts / expected_counts.sum())
            )
    return LanguageModel(vocabulary, counts, n_tokens, n_distinct, n_texts)


def score_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (words plus the end token) and ``score`` (log10 probability of the full text).

    Requires no shuffle. A null or empty text is scored as a single end token. Rows are scored independently
    and without truncation, so duplicate rows get the same result and empty input returns no rows.
    Other columns pass through, except that output columns overwrite existing columns of the same name.
    """

    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return _compute_scores(Words.of(pc.ascii_lower(texts)), vocabulary)

    return add_computed_columns(
        docs, "n_tokens bigint, score double", lambda: score_batch, sanitized_text(text)
    )


def score_with_baseline(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_words: int = 2**17,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``score_texts`` columns, ``n_known`` and ``word_score`` for each input row.

    ``n_known`` counts the tokens seen in training, and ``word_score`` is the log10 probability under a
    word-level model with add-one smoothing. The ``broadcast_words`` most frequent words would be hot join
    keys, so they are looked up map-side. All other words are counted per text and joined to the full counts,
    salting keys that are hot only in ``docs``. The value of ``broadcast_words`` does not affect the result.

    Rows with null or duplicate IDs are preserved, and empty input returns no rows. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    n_texts = model.n_texts
    frequent_words = _most_frequent_words(model, broadcast_words)

    def score_batch(texts: pa.StringArray) -> list:
        words = Words.of(pc.ascii_lower(texts))
        counts = (
            frequent_words["n"]
            .take(
                pc.index_in(_hash_long_words(words.distinct), frequent_words["token"])
            )
            .fill_null(0)
            .to_numpy()
        )
        is_rare = (counts == 0)[words.index]
        return [
            *_compute_scores(words, vocabulary),
            words.count(~is_rare) + (n_texts > 0),
            words.total(np.log10(counts + 1)) + math.log10(n_texts + 1),
            _count_words_per_text(words, is_rare),
        ]

    schema = f"n_tokens bigint, score double, n_common bigint, common_sum double, rare array<{_TOKEN_COUNT_TYPE}>"
    texts = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    scored = add_computed_columns(
        texts, schema, lambda: score_batch, sanitized_text("text")
    ).drop("text")
    scored = materialize(scored.withColumn("row_no", F.monotonically_increasing_id()))
    rare_totals = (
        join_salting_hot_keys(
            scored.select("row_no", F.inline("rare")), model.counts, "token", "row_no"
        )
        .groupBy("row_no")
        .agg(
            F.sum("times").alias("n_rare"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_sum"),
        )
    )
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_totals, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        "score",
        (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_known"),
        (
            F.col("common_sum")
            + F.zeroifnull("rare_sum")
            - F.col("n_tokens") * log_normalizer
        ).alias("word_score"),
    )


def _count_words_per_text(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Return each text's distinct words and their counts, over the occurrences selected by ``mask``."""
    keys, counts = np.unique(
        words.owner[mask].astype(np.int64) << 32 | words.index[mask], return_counts=True
    )
    token_counts = pa.record_batch(
        {"token": words.distinct.take(keys & 0xFFFFFFFF), "times": counts}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(keys >> 32, minlength=words.n_texts)), token_counts
    )


def _word_lattice(
    words: pa.StringArray, vocabulary: Vocabulary
) -> tuple[Lattice, np.ndarray]:
    """Split long words into parts and return the segmentation lattice and each part's word index."""
    parts, word_indices = vocabulary.split_long(
        pc.binary_join_element_wise("", words, " "), PART_BYTES
    )
    return Lattice(vocabulary, parts), word_indices


def _compute_scores(words: Words, vocabulary: Vocabulary) -> list[np.ndarray]:
    lattice, word_indices = _word_lattice(words.distinct, vocabulary)
    word_log_probs = np.bincount(
        word_indices, lattice.forward()[lattice.remaining == 0]
    )
    log_probs = words.total(word_log_probs) + vocabulary.log_probs[vocabulary.end_id]
    return [words.count() + 1, log_probs / math.log(10)]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (texts,) in slice_batch(batch.columns, 4 * SLICE_BYTES):
            words = Words.of(pc.ascii_lower(texts))
            tokens = pa.concat_arrays([words.distinct, pa.array([END_TOKEN])])
            yield pa.record_batch(
                {"token": tokens, "n": np.append(np.bincount(words.index), len(texts))}
            )


def _expected_piece_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each piece's expected count over all segmentations of the counted words (the E-step)."""
    n_pieces = len(vocabulary.log_probs)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(n_pieces)
        for batch in batches:
            for words, word_counts in slice_batch(batch.columns):
                lattice, word_indices = _word_lattice(words, vocabulary)
                log_alpha = lattice.forward()
                log_beta = lattice.backward()
                log_alpha += np.repeat(
                    np.log(word_counts.to_numpy())[word_indices]
                    - log_beta[lattice.first_nodes],
                    lattice.sizes,
                )
                edge_counts = np.exp(
                    log_alpha[lattice.sources]
                    + lattice.weights
                    + log_beta[lattice.targets]
                )
                piece_counts += np.bincount(lattice.pieces, edge_counts, n_pieces)
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        counts.mapInArrow(compute_partition_counts, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_pieces)


def _most_frequent_words(model: LanguageModel, limit: int) -> pa.Table:
    """Return up to ``limit`` top words, hashing long ones. A frequency filter caps candidates at ``16 * limit``."""
    frequent_words = model.counts.where(
        F.col("n") >= model.n_tokens / (16 * max(limit, 1))
    )
    token_expr = f"if(octet_length(token) > {LONG_WORD_BYTES}, concat(' ', sha2(token, 256)), token) AS token"
    return (
        frequent_words.selectExpr(token_expr, "n")
        .orderBy(F.desc("n"), "token")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _hash_long_words(words: pa.StringArray) -> pa.StringArray:
    is_long = pc.greater(pc.binary_length(words), LONG_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.filter(is_long)
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words
