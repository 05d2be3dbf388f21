"""Queries that run each streaming job over all currently available input."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoreloom.models.trees import TreeModel
from scoreloom.operators.source_tables import SourceTables
from scoreloom.operators.vocabulary import Vocabulary
from scoreloom.queries import bank
from scoreloom.sources.uploads import UPLOAD_SCHEMA
from scoreloom.streaming.base import read_stream
from scoreloom.streaming.customers import CustomerSums, LatestScores
from scoreloom.streaming.monitors import FairnessMonitor, MissingValuesMonitor
from scoreloom.streaming.uploads import WorkbookIngestJob
from scoreloom.workspace import new_unique_path

REMITTANCE_SCHEMA = """
    row_no bigint, folder string, cusno bigint, belong_brno bigint, channel string, currency string,
    direction string, remark string, txn_count bigint, amount double, fee double,
    booked_at timestamp, loaded_at timestamp"""
FEATURE_SCHEMA = """
    row_no bigint, folder string, id bigint, label int,
    cnt_ebank double, cnt_counter double, cnt_app double, cnt_other double,
    amt_ebank double, amt_counter double, amt_app double, amt_other double, amt_home double, amt_abroad double,
    cur_deposit double, prev_deposit double, cur_loan double, amt_year double, fee_paid double,
    has_card boolean, has_trade boolean, staff_count string, segment string, district string, branch_no bigint,
    memo string, opened_on date"""
SCORE_SCHEMA = """
    id bigint, model_name string, split_name string, label int, score double,
    belong_brno bigint, segment string, district string, scored_at timestamp"""
MONITORED_COLUMNS = (
    "cusno",
    "belong_brno",
    "channel",
    "currency",
    "direction",
    "remark",
    "txn_count",
    "amount",
    "fee",
    "booked_at",
)


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of uploaded files, sheets, rows and cells per source."""
    uploads_df = read_stream(spark, bank.path(data_dir, "upload_files"), UPLOAD_SCHEMA)
    job = WorkbookIngestJob(spark, new_unique_path(spark, "workbook_tally"))
    return job.catch_up(
        uploads_df.where(f"{bank.TRAIN_FILTER} OR {bank.PREDICT_FILTER}")
    )


def stream_customer_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sums per customer and channel for the prediction set, using the training vocabulary."""
    train_source = replace(
        bank.source(spark, data_dir, "remit_channel", bank.TRAIN_FILTER),
        dimensions=["channel"],
    )
    vocabulary = Vocabulary.learn(SourceTables([train_source]))
    job = CustomerSums(
        spark,
        new_unique_path(spark, "customer_sums"),
        train_source,
        "channel",
        vocabulary,
    )
    return job.catch_up(
        read_stream(
            spark, bank.path(data_dir, "remit_channel"), REMITTANCE_SCHEMA
        ).where(bank.PREDICT_FILTER)
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction set with the saved tree model and return each customer's latest score."""
    job = LatestScores(
        spark, new_unique_path(spark, "latest_scores"), TreeModel.load(spark, data_dir)
    )
    return job.catch_up(
        read_stream(spark, bank.path(data_dir, "feature_rows"), FEATURE_SCHEMA).where(
            bank.PREDICT_FILTER
        )
    )


def stream_fairness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fairness metrics across segments for each logged model."""
    job = FairnessMonitor(spark, new_unique_path(spark, "fairness_monitor"), "segment")
    return job.catch_up(
        read_stream(spark, bank.path(data_dir, "past_scores"), SCORE_SCHEMA)
    )


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily percentage of missing values in each remittance column."""
    job = MissingValuesMonitor(
        spark, new_unique_path(spark, "missing_values"), "loaded_at", MONITORED_COLUMNS
    )
    return job.catch_up(
        read_stream(spark, bank.path(data_dir, "remit_channel"), REMITTANCE_SCHEMA)
    )
