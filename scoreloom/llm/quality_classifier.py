"""Document quality scoring with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.columns import add_computed_columns, column, sanitized_text
from scoreloom.llm.forest import Forest, ForestSettings, fit_forest
from scoreloom.llm.words import Words

# Byte classes. The fraction of a text's bytes in each class is a feature.
BYTE_KINDS = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bar": b"|",
    "symbol": b"#*$%&<>=@^~_\\",
    "bracket": b"()[]{}",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{kind}_share" for kind in BYTE_KINDS),
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_passage_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Compute one row of ``STATISTICS`` features per full text. Ratios with a zero denominator are 0."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    n_lines, n_duplicate_lines, n_punctuated_lines = np.array(
        [_line_counts(text) for text in encoded_texts]
    ).T

    words = Words.of(texts)
    n_words, lengths = words.count(), words.lengths()
    text_word_keys = words.owner << 32 | words.index
    frequencies = pd.Series(text_word_keys).value_counts(sort=False)
    text_indices = frequencies.index.to_numpy() >> 32
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, text_indices, frequencies.to_numpy())
    word_totals = [
        words.total(lengths),
        words.total(lengths <= 3),
        words.total(lengths >= 15),
        words.total(
            ~pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
                zero_copy_only=False
            )
        ),
        np.bincount(text_indices, minlength=len(texts)),
        max_frequency,
        words.count(np.diff(text_word_keys, prepend=-1) == 0),
        words.count(words.repeated(2)),
        words.count(words.repeated(5)),
    ]
    return np.column_stack(
        [
            *(
                byte_counts[:, list(byte_values)].sum(axis=1) / n_bytes
                for byte_values in BYTE_KINDS.values()
            ),
            n_words,
            *(count / np.maximum(n_words, 1) for count in word_totals),
            *(
                count / np.maximum(n_lines, 1)
                for count in (n_words, n_duplicate_lines, n_punctuated_lines)
            ),
        ]
    )


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line[-1] in b'.!?"' for line in lines),
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ForestSettings = ForestSettings(),
    max_training_rows: int = 200_000,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Train a binary classifier using only text statistics as features.

    Training uses at most ``max_training_rows`` labelled documents, sampled by a seeded hash of the ID.
    This bounds both the broadcast IDs and the features collected to the driver (about 200 bytes per
    row). The texts are never shuffled or collected.

    Null IDs and labels other than 0 or 1 are ignored. An ID with conflicting labels gets label 0, and
    duplicate rows count once. If there are no labelled documents, the model scores every text 0.5.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.select(
            column(doc_id).alias("doc_id"),
            column(label).try_cast("double").alias("label"),
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_training_rows)
    )
    texts = docs.select(
        column(doc_id).alias("doc_id"), column(text).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    features = add_computed_columns(
        texts,
        schema,
        lambda: lambda batch: text_statistics(batch).T,
        sanitized_text("text"),
    )
    examples = (
        features.drop("text")
        .distinct()
        .orderBy(sample_key, "doc_id", *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    return fit_forest(feature_matrix, examples["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Null text is scored as an empty string, whose features are all 0. Rows are scored independently and
    without truncation, so duplicate rows get the same result and empty input returns no rows. Input
    columns are preserved, except that one with the same name as an output column is overwritten.
    """

    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [forest.probability(text_statistics(texts))]

    scored = add_computed_columns(
        docs, "score double", lambda: score_batch, sanitized_text(text)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
