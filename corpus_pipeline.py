"""Corpus pipeline that cleans, deduplicates, mixes and tokenizes raw documents into training data.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the ``documents`` table schema.
Stages never truncate text, drop any extra columns, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.exact_dedup import drop_exact_duplicates
from scoreloom.llm.jaccard_join import drop_near_duplicates
from scoreloom.llm.mixing import mix_sources
from scoreloom.llm.piece_sampling import sample_encodings
from scoreloom.llm.pieces import Vocabulary
from scoreloom.llm.quality_rules import clean_documents
from scoreloom.llm.queries import TRAINING_MIX, read_documents
from scoreloom.llm.shingles import Similarity
from scoreloom.workspace import materialize_job, release

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A single epoch avoids reintroducing duplicates, and a budget below the corpus size lets the weights take effect.
MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules.

    Null and empty texts are rejected. Long texts are cleaned in full, and duplicate rows get the same result.
    """
    valid_df = clean_documents(docs.select(*COLUMNS)).where("kept")
    cleaned_df = valid_df.withColumns(
        {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    )
    return cleaned_df.select(*COLUMNS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null text is treated as empty, long texts are compared in full, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs.select(*COLUMNS), keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Texts without words are all kept, long texts are compared in full, and a duplicate row is kept at most once.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), Similarity(width=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIX``.

    A null language or source has weight 1, and texts without words are dropped. Long texts are never truncated,
    and duplicate rows are kept or dropped together.
    """
    return mix_sources(docs.select(*COLUMNS), MIX).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning one row of piece ids per sampled segmentation.

    A null or empty text produces one row with no ids, and duplicate rows get identical encodings. Long texts
    are encoded in full, one window at a time.
    """
    return sample_encodings(docs.select(*COLUMNS), Vocabulary.load()).drop(
        "text", "n_chars"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous output are deleted, so at most two
    copies of the corpus are stored. Any extra columns are dropped, and empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
