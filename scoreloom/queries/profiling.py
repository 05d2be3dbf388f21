"""Exploratory analysis of the sources before modelling: profiles, sketches and cross-tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import cross_tabs, profile, sketches, vocabulary
from scoreloom.plans import analysis
from scoreloom.queries import bank
from scoreloom.workspace import new_unique_path


def source_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, missing rate, distinct count and sample values of each source column."""
    return profile.profile_columns(bank.sources(spark, data_dir, bank.TRAIN_FILTER))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return profile.numeric_summary(bank.sources(spark, data_dir, bank.TRAIN_FILTER))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each dimension."""
    return vocabulary.top_values(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER).dimension_counts()
    )


def dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dimension's suitability for a cross-tab and flag the top three per source."""
    return cross_tabs.score_dimensions(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER).dimension_counts()
    ).drop("n_labels")


def measure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each measure's suitability for a cross-tab and flag the top three per source."""
    return cross_tabs.score_measures(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER).measure_statistics()
    )


def cross_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate remittance amount by country and purpose."""
    return cross_tabs.cross_tab(
        bank.source(spark, data_dir, "remit_party", bank.TRAIN_FILTER),
        "country",
        "purpose",
        "amount",
    )


def cross_tab_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cross-tabs that automatic analysis would generate, with their shapes."""
    sources = bank.sources(spark, data_dir, bank.TRAIN_FILTER)
    dimension_scores_df = cross_tabs.score_dimensions(sources.dimension_counts())
    return cross_tabs.choose_tables(
        dimension_scores_df, cross_tabs.score_measures(sources.measure_statistics())
    )


def auto_cross_tab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cross-tabs from each source's highest-scoring dimensions and measures."""
    return analysis.analyse_sources(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER),
        new_unique_path(spark, "cross_tabs"),
    )


def workbook_cross_tab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the automatic cross-tab report for training workbooks whose schema is not known in advance."""
    files = bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER)
    settings = bank.settings(spark, data_dir)
    cross_tabs_df = analysis.analyse_workbooks(
        files, settings, new_unique_path(spark, "workbook_cross_tabs")
    )
    return cross_tabs_df.withColumnRenamed("source", "file_name")


def workbook_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each workbook source's highest-scoring columns: measure statistics and top dimension values."""
    files = bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER)
    settings = bank.settings(spark, data_dir)
    summary_df = analysis.summarise_workbooks(
        files, settings, new_unique_path(spark, "workbook_summary")
    )
    return summary_df.withColumnRenamed("source", "file_name")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per source, folder and column."""
    return sketches.approx_distinct_counts(bank.sources(spark, data_dir), by=["folder"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each measure in a single scan."""
    return sketches.approx_quartiles(bank.sources(spark, data_dir, bank.TRAIN_FILTER))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and dimension values that account for at least 1% of a source."""
    return sketches.approx_top_values(bank.sources(spark, data_dir, bank.TRAIN_FILTER))
