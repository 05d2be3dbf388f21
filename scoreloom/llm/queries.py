"""Predefined corpus queries. Each takes a SparkSession and the directory containing the input tables.

``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` assigns a
``quality`` of 0 or 1 to a subset of documents. ``benchmark`` has the ``item_id`` and ``text`` of evaluation items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.sql import literal
from scoreloom.llm.exact_dedup import find_exact_duplicates
from scoreloom.llm.jaccard_join import near_duplicate_groups
from scoreloom.llm.lexical_search import search
from scoreloom.llm.licenses import scan_licenses
from scoreloom.llm.likelihood import fit_language_model, score_with_baseline
from scoreloom.llm.mixing import MixSettings, mix_sources
from scoreloom.llm.piece_sampling import sample_encodings
from scoreloom.llm.pieces import Vocabulary
from scoreloom.llm.quality_classifier import fit_quality_classifier, score_quality
from scoreloom.llm.quality_rules import clean_documents
from scoreloom.llm.repeats import remove_repeats
from scoreloom.llm.secret_scan import SECRET_PATTERNS, common_identifiers, scan_secrets
from scoreloom.llm.shingles import Similarity

# Licence names whose exact matches are counted in the licence report.
LICENSE_NAMES = ("mit license", "apache license", "general public license")

# Unlisted sources are web crawls.
TRAINING_MIX = MixSettings(
    domains={
        **{f"src{i}": "news" for i in range(10, 15)},
        **{f"src{i}": "books" for i in range(15, 18)},
        **{f"src{i}": "science" for i in range(18, 20)},
    },
    default_domain="web",
    domain_weights={"web": 45, "news": 20, "books": 20, "science": 15},
    lang_weights={"en": 50, "de": 18, "fr": 18, "es": 14},
    max_epochs=3,
)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licences, both from exact name matches and from all detected notices."""
    labels_template = "array_join(array_sort(array_distinct({}.label)), ',')"
    exact_matches_sql = f"filter(notices, n -> n.edits = 0 AND array_contains({literal(LICENSE_NAMES)}, n.phrase))"
    return (
        scan_licenses(read_documents(spark, sf_dir))
        .withColumn("exact", F.expr(exact_matches_sql))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(exact)) AS n_base",
            "array_min(exact.word_no) AS first_word",
            "array_max(exact.word_no) AS last_word",
            f"{labels_template.format('exact')} AS base_labels",
            f"{labels_template.format('notices')} AS labels",
            "coalesce(array_max(notices.similarity), 0D) AS score",
            "notices",
        )
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's subword- and word-level log10 probability, holding out one of seven folds."""
    docs = read_documents(spark, sf_dir)
    is_held_out = _in_fold(7, 2)
    model = fit_language_model(docs.where(~is_held_out), Vocabulary.load())
    return score_with_baseline(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text: the latest, i.e. the largest ID."""
    return find_exact_duplicates(read_documents(spark, sf_dir), keep="largest")


def sampled_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document and check that each decodes back to the text."""
    samples = sample_encodings(read_documents(spark, sf_dir), Vocabulary.load())
    return samples.select(
        "doc_id", "sample_no", "ids", "log_prob", "log_inclusion", "round_trip"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, line removal statistics and whether it passes the filter."""
    return clean_documents(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "coalesce(reject_reason IN ('too_short', 'repetitive'), false) AS base_failed",
        "kept",
        "reject_reason",
        "lost_share",
        "removed_lines",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with at least 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, sf_dir), Similarity(width=3, percent=90)
    ).drop("text_sha256")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of three label folds held out."""
    docs = read_documents(spark, sf_dir)
    is_held_out = _in_fold(3, 1)
    forest = fit_quality_classifier(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out)
    )
    return score_quality(docs, forest).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of those matching a known pattern.

    A span covers the full pattern match, so for an assignment it runs from the keyword to the end of the value.
    """
    docs = read_documents(spark, sf_dir)
    kinds = literal([*SECRET_PATTERNS, "novel"])
    match_sql = f"struct(s.match_start AS start, array_position({kinds}, s.kind) AS kind_no, s.end AS end, s.kind AS kind)"
    matches = F.expr(f"array_sort(transform(secrets, s -> {match_sql}))")
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    known_matches_sql = "filter(matches, s -> s.kind != 'novel')"
    return (
        scan_secrets(docs, common_identifiers(docs))
        .withColumn("matches", matches)
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in SECRET_PATTERNS
            ),
            f"sha2({spans_template.format(known_matches_sql)}, 256) AS base_sha256",
            f"{spans_template.format('matches')} AS spans",
            "array_max(secrets.novelty) AS max_novelty",
        )
    )


def training_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized training mixture weighted by ``TRAINING_MIX``, with one row per document occurrence."""
    mixture = mix_sources(read_documents(spark, sf_dir), TRAINING_MIX)
    return mixture.select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens", "shuffle_key"
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve the 50 most similar documents per evaluation item as candidates for contamination checks."""
    return search(
        read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 200-byte substrings, with a digest of the remaining bytes."""
    return remove_repeats(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
