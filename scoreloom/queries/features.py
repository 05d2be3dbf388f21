"""Feature engineering queries: wide tables and their intermediate steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import literal, quoted, explode_records
from scoreloom.operators import customers, features, layout, vocabulary
from scoreloom.operators.layout import WideLayout
from scoreloom.operators.source_tables import SourceTables
from scoreloom.operators.vocabulary import Vocabulary
from scoreloom.operators.workbook_sources import WorkbookIntake, WorkbookSources
from scoreloom.plans import wide_tables
from scoreloom.plans.merges import WideTableStore
from scoreloom.queries import bank
from scoreloom.sources.settings import Settings
from scoreloom.sources.tables import write_and_reload
from scoreloom.workspace import new_unique_path, run_concurrently


def _load_workbook_sources(
    spark: SparkSession, data_dir: str, settings: Settings, predicate: str
) -> WorkbookSources:
    return WorkbookSources(
        WorkbookIntake(bank.read_uploads(spark, data_dir, predicate), settings)
    )


def training_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per customer from the four sources and return the non-zero values in long format."""
    sources = bank.sources(spark, data_dir, bank.TRAIN_FILTER)
    return wide_tables.build_training_table(
        sources, new_unique_path(spark, "training_wide_table")
    ).to_long()


def scoring_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring wide table using the saved training layout and return its non-zero values."""
    sources = bank.sources(spark, data_dir)
    output_dir = new_unique_path(spark, "scoring_wide_table")
    WideLayout.learn(sources.where(bank.TRAIN_FILTER)).save(
        spark, f"{output_dir}/training"
    )
    scoring_sources = sources.where(bank.PREDICT_FILTER)
    return wide_tables.build_scoring_table(
        scoring_sources, f"{output_dir}/training", output_dir, export="parquet"
    ).to_long()


def workbooks_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training wide table directly from workbooks and return its non-zero values."""
    sources = _load_workbook_sources(
        spark, data_dir, bank.settings(spark, data_dir), bank.TRAIN_FILTER
    )
    return wide_tables.build_training_table(
        sources, new_unique_path(spark, "workbook_wide_table"), export="csv"
    ).to_long()


def workbooks_to_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring wide table from workbooks using the training layout and return its non-zero values."""
    settings = bank.settings(spark, data_dir)
    output_dir = new_unique_path(spark, "workbook_scoring_table")
    scoring_sources, _ = run_concurrently(
        spark,
        lambda: _load_workbook_sources(spark, data_dir, settings, bank.PREDICT_FILTER),
        lambda: WideLayout.learn(
            _load_workbook_sources(spark, data_dir, settings, bank.TRAIN_FILTER)
        ).save(spark, f"{output_dir}/training"),
    )
    return wide_tables.build_scoring_table(
        scoring_sources, f"{output_dir}/training", output_dir, export="csv"
    ).to_long()


def wide_table_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge quarterly batches into a stored wide table and return its final non-zero values."""
    store = WideTableStore(spark, new_unique_path(spark, "wide_table_store"))
    store.merge_quarters(
        bank.source(spark, data_dir, "remit_channel", bank.TRAIN_FILTER), "loaded_at"
    )
    return store.to_long()


def dimension_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save each dimension's vocabulary: the values encoded as separate features."""
    vocab_df = vocabulary.select_vocabulary(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER).dimension_counts()
    )
    return write_and_reload(
        vocabulary.explode_vocabulary(vocab_df), new_unique_path(spark, "kept_values")
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage for each dimension."""
    counts = bank.sources(spark, data_dir, bank.TRAIN_FILTER).dimension_counts()
    return vocabulary.coverage_report(vocabulary.select_vocabulary(counts))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of the scoring data from the training vocabulary, which signals when to retrain."""
    sources = bank.sources(spark, data_dir)
    train_sources = sources.where(bank.TRAIN_FILTER)
    return vocabulary.vocabulary_drift(
        train_sources,
        sources.where(bank.PREDICT_FILTER),
        Vocabulary.learn(train_sources),
    )


def bucket_rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counterparty rows, replacing values outside the training vocabulary with 'other'."""
    source = bank.source(spark, data_dir, "remit_party")
    vocab = Vocabulary.learn(SourceTables([source.where(bank.TRAIN_FILTER)]))
    return vocabulary.bucket_rare_values(source, vocab).selectExpr(
        "row_no", "folder", "cusno", *source.dimensions
    )


def customer_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's remittance amount pivoted by channel and return it in long format."""
    source = replace(
        bank.source(spark, data_dir, "remit_channel", bank.TRAIN_FILTER),
        dimensions=["channel"],
    )
    pivot_args = (source, "channel", "amount", Vocabulary.learn(SourceTables([source])))
    pivot_df = write_and_reload(
        customers.pivot_sums(*pivot_args), new_unique_path(spark, "channel_pivot")
    )
    columns = customers.pivot_columns(*pivot_args).items()
    return pivot_df.selectExpr(
        "id",
        explode_records(
            [{"channel": literal(value), "amount": quoted(c)} for value, c in columns]
        ),
    )


def first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first value per dimension and the name of its one-hot flag."""
    sources = bank.sources(spark, data_dir, bank.TRAIN_FILTER)
    return customers.first_categories(sources, Vocabulary.learn(sources))


def merge_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each source's main amount per customer; the total is null if the customer is absent from that source."""
    totals = {
        "channel_amount": ("remit_channel", "amount"),
        "party_amount": ("remit_party", "amount"),
        "period_amount": ("period_amounts", "cur_amount"),
        "yearly_amount": ("yearly_amounts", "amount"),
    }
    return customers.merge_totals(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER), totals
    )


def source_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer ID match rate between each source and the preceding sources."""
    return customers.match_rates(bank.sources(spark, data_dir, bank.TRAIN_FILTER))


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five row-wise summary features over the numeric columns of the feature extract."""
    features_df = bank.feature_rows(spark, data_dir)
    return features.with_row_statistics(
        features_df, bank.get_numeric_features(features_df)
    ).selectExpr("row_no", "id", *features.TOTALS)


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer feature types for the extract's columns and write the feature dictionary and feature list."""
    features_df = bank.feature_rows(spark, data_dir, bank.TRAIN_FILTER).drop(
        "row_no", "folder", "label"
    )
    dictionary_df = features.feature_dictionary(features_df, categories=["branch_no"])
    wide_tables.write_dictionary(
        dictionary_df, new_unique_path(spark, "feature_dictionary")
    )
    return dictionary_df.drop("feature_no", "column_name")


def feature_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature sets derived from the training data and the scoring data."""
    sources = bank.sources(spark, data_dir)
    train_layout, scoring_layout = run_concurrently(
        spark,
        lambda: WideLayout.learn(sources.where(bank.TRAIN_FILTER)),
        lambda: WideLayout.learn(sources.where(bank.PREDICT_FILTER)),
    )
    return layout.feature_compatibility(spark, train_layout, scoring_layout)
