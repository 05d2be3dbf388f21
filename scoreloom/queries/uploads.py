"""Queries that ingest and profile the workbooks and CSV files uploaded by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import sheets, workbook_profile
from scoreloom.operators.csv_types import infer_column_types
from scoreloom.operators.workbook_sources import WorkbookIntake
from scoreloom.plans import intake
from scoreloom.queries import bank
from scoreloom.sources.csv_tables import export_csv, read_written_csv
from scoreloom.sources.csv_uploads import read_csv_uploads
from scoreloom.sources.workbooks import read_workbooks
from scoreloom.workspace import new_unique_path

HANDOFF_FILTER = "folder = 'handoff'"
CHANNEL_WORKBOOK = "渠道流水 2024(2).xlsx"
# Output column -> (source header, SQL type).
CHANNEL_COLUMNS = {
    "cusno": ("cusno", "bigint"),
    "belong_brno": ("belong_brno", "bigint"),
    "channel": ("渠道", "string"),
    "txn_count": ("笔数", "string"),
    "amount": ("amount", "double"),
    "booked_on": ("booked on", "date"),
    "urgent": ("urgent", "boolean"),
    "way": ("way", "string"),
}
HANDOFF_COLUMNS = {
    "id": ("Id", "bigint"),
    "label": ("Label", "int"),
    "amount": ("总金额", "double"),
    "segment": ("segment", "string"),
    "memo": ("memo", "string"),
}


def _read_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.with_keys(
        read_workbooks(bank.read_uploads(spark, data_dir)),
        bank.settings(spark, data_dir),
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every non-empty cell and its type from the training workbooks, excluding corrupt files entirely."""
    return intake.extract_cells(
        bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER),
        new_unique_path(spark, "workbook_cells"),
    )


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is accepted for modelling and, if not, why."""
    uploads_df = bank.read_uploads(spark, data_dir)
    settings = bank.settings(spark, data_dir)
    return intake.check_uploads(
        uploads_df, settings, new_unique_path(spark, "workbook_intake")
    ).drop("reason")


def sensitive_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbook columns whose headers indicate personal data (PII)."""
    return sheets.sensitive_headers(_read_keyed_rows(spark, data_dir))


def sheet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's customer key, how it was detected, and the customer count."""
    return sheets.key_report(_read_keyed_rows(spark, data_dir))


def sheet_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each workbook column's type and its role in a wide table."""
    settings = bank.settings(spark, data_dir)
    return sheets.column_roles(
        sheets.with_keys(read_workbooks(bank.read_uploads(spark, data_dir)), settings),
        settings,
    )


def union_source_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets of the channel workbooks into one typed table."""
    uploads_df = bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER)
    return intake.stack_source(
        uploads_df,
        CHANNEL_WORKBOOK,
        CHANNEL_COLUMNS,
        new_unique_path(spark, "channel_sheets"),
    )


def label_sheet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one label per customer from the configured sheet of the label workbooks."""
    uploads_df = bank.read_uploads(spark, data_dir, "folder = 'label'")
    return intake.extract_labels(
        uploads_df,
        bank.settings(spark, data_dir),
        new_unique_path(spark, "sheet_labels"),
    )


def workbook_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of every training sheet and workbook."""
    return workbook_profile.sheet_sizes(
        read_workbooks(bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of each training source by missing rate, highest first."""
    return workbook_profile.missing_values(
        read_workbooks(bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER))
    )


def workbook_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training source's columns: types, missing rate, distinct count and sample values."""
    uploads_df = bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER)
    return workbook_profile.profile_fields(
        WorkbookIntake(uploads_df, bank.settings(spark, data_dir))
    )


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field of the accepted training workbooks, where it occurs and what it contains."""
    uploads_df = bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER)
    return workbook_profile.field_catalog(
        WorkbookIntake(uploads_df, bank.settings(spark, data_dir))
    )


def csv_handoff_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled CSV files (UTF-8 or GBK) into one typed table."""
    uploads_df = bank.read_uploads(spark, data_dir, HANDOFF_FILTER)
    return intake.load_csv_uploads(
        uploads_df, HANDOFF_COLUMNS, new_unique_path(spark, "csv_handoff")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types and the merged types across all files."""
    return infer_column_types(
        read_csv_uploads(bank.read_uploads(spark, data_dir, HANDOFF_FILTER))
    )


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature rows to CSV and read back the columns most sensitive to the round trip."""
    features_df = bank.feature_rows(spark, data_dir)
    path = new_unique_path(spark, "csv_export")
    export_csv(features_df, path)
    return read_written_csv(spark, path, features_df.schema).selectExpr(
        "row_no",
        "folder",
        "id",
        "label",
        "cur_deposit",
        "has_card",
        "staff_count",
        "segment",
        "memo",
        "opened_on",
    )
