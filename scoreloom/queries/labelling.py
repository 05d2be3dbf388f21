"""Queries for labelling, class balancing and dataset splitting."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import labels, sampling
from scoreloom.plans.labelling import label_from_outcomes, training_set_from_workbooks
from scoreloom.plans.merges import LabelStore
from scoreloom.plans.wide_tables import build_training_table
from scoreloom.queries import bank
from scoreloom.sources.csv_tables import write_csv
from scoreloom.workspace import new_unique_path


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the outcome list to one label per sheet and customer, flagging conflicts."""
    outcomes = bank.read_outcomes(spark, data_dir)
    return labels.clean_labels(
        outcomes.rows, outcomes.id_column, outcomes.label_column, by=["sheet_name"]
    )


def label_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome list match rate and label distribution for training customers."""
    customers_df = (
        bank.sources(spark, data_dir, bank.TRAIN_FILTER)
        .keys()
        .selectExpr("id")
        .distinct()
    )
    return labels.label_report(
        labels.attach_labels(customers_df, bank.read_outcomes(spark, data_dir).labels())
    )


def label_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and label the wide table, write it as the training set and return its label columns."""
    output_dir = new_unique_path(spark, "training_set")
    build_training_table(
        bank.sources(spark, data_dir, bank.TRAIN_FILTER), f"{output_dir}/wide"
    )
    labelled_df = label_from_outcomes(
        f"{output_dir}/wide",
        bank.read_outcomes(spark, data_dir),
        f"{output_dir}/labels",
    )
    return labelled_df.selectExpr("id", "label", "matched", "total_sum")


def workbooks_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a balanced, shuffled training file from source and label workbooks and return each customer's position."""
    source_files, label_files = (
        bank.read_uploads(spark, data_dir, predicate)
        for predicate in (bank.TRAIN_FILTER, "folder = 'label'")
    )
    settings = bank.settings(spark, data_dir)
    output_dir = new_unique_path(spark, "workbook_training_set")
    return training_set_from_workbooks(source_files, label_files, settings, output_dir)


def label_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current labels, upsert the corrections sheet and report the changes."""
    store = LabelStore(spark, new_unique_path(spark, "label_store"))
    outcomes = bank.read_outcomes(spark, data_dir)
    store.merge(outcomes.labels(), "current")
    store.merge(replace(outcomes, sheet_name="Corrections").labels(), "corrections")
    return store.changes_since("corrections")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the training rows to one negative per positive and assign a shuffled order."""
    train_df = bank.feature_rows(spark, data_dir, bank.TRAIN_FILTER).selectExpr(
        "row_no", "label"
    )
    downsample_filter = sampling.build_downsample_filter(train_df, "row_no")
    write_csv(
        sampling.balance_report(train_df, downsample_filter or "true"),
        new_unique_path(spark, "balance_report"),
    )
    return sampling.balance_and_shuffle(train_df, "row_no", downsample_filter)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training row to the train, validation or holdout split."""
    train_df = bank.feature_rows(spark, data_dir, bank.TRAIN_FILTER).selectExpr(
        "row_no", "label"
    )
    return sampling.stratified_split(train_df, "row_no")
