"""Readers for the bank tables, each stored as a Parquet file or directory at ``{data_dir}/{table}.parquet``.

The ``folder`` column is 'train' for training rows and 'predict' for scoring rows. The saved tree model
and neural network are also stored in ``data_dir``, so it doubles as the model directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.models.inputs import FeatureList
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.plans.labelling import OutcomeList
from scoreloom.sources.settings import SETTINGS_SCHEMA, Settings
from scoreloom.sources.uploads import UPLOAD_SCHEMA
from scoreloom.workspace import run_concurrently

TRAIN_FILTER = "folder = 'train'"
PREDICT_FILTER = "folder = 'predict'"
ORDER_COLUMN = "row_no"
CURRENT_SHEET = "2024Raw"
CATEGORICAL_COLUMNS = ("segment", "district", "branch_no")

# Transaction sources in merge order: table name -> (join key, dimensions, measures).
SOURCES = {
    "remit_channel": (
        "cusno",
        ("belong_brno", "channel", "currency", "direction", "remark"),
        ("txn_count", "amount", "fee"),
    ),
    "remit_party": (
        "cusno",
        ("counterparty", "country", "purpose"),
        ("txn_count", "amount", "rebate"),
    ),
    "period_amounts": (
        "ci",
        ("branch_no", "product"),
        ("cur_amount", "prev_amount", "ratio", "active_days"),
    ),
    "yearly_amounts": (
        "ci",
        ("branch_no", "report_year", "grade"),
        ("amount", "prior_amount", "unit_size"),
    ),
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, name))


def source(spark: SparkSession, data_dir: str, name: str, rows: str = "true") -> Source:
    key, dimensions, measures = SOURCES[name]
    return Source(
        name,
        table(spark, data_dir, name).where(rows),
        key,
        ORDER_COLUMN,
        dimensions,
        measures,
    )


def sources(spark: SparkSession, data_dir: str, rows: str = "true") -> SourceTables:
    return SourceTables(
        run_concurrently(
            spark, *(partial(source, spark, data_dir, name, rows) for name in SOURCES)
        )
    )


def read_uploads(spark: SparkSession, data_dir: str, rows: str = "true") -> DataFrame:
    return (
        spark.read.schema(UPLOAD_SCHEMA)
        .parquet(path(data_dir, "upload_files"))
        .where(rows)
    )


def settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings.from_table(
        spark.read.schema(SETTINGS_SCHEMA).parquet(path(data_dir, "source_config"))
    )


def read_outcomes(
    spark: SparkSession, data_dir: str, sheet_name: str = CURRENT_SHEET
) -> OutcomeList:
    return OutcomeList(
        table(spark, data_dir, "payroll_labels"), sheet_name, "ci_no", "local_payroll"
    )


def feature_rows(spark: SparkSession, data_dir: str, rows: str = "true") -> DataFrame:
    return table(spark, data_dir, "feature_rows").where(rows)


def get_numeric_features(rows: DataFrame) -> list[str]:
    """Return the names of the double and boolean columns (counts, amounts and flags) in the feature extract."""
    return [name for name, sql_type in rows.dtypes if sql_type in ("double", "boolean")]


def build_feature_list(rows: DataFrame) -> FeatureList:
    return FeatureList(get_numeric_features(rows), CATEGORICAL_COLUMNS)
