"""Model quality and fairness queries over the score log and the saved tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.models.trees import TreeModel
from scoreloom.operators import fairness, metrics
from scoreloom.plans.audit import SensitiveColumn, audit_model
from scoreloom.queries import bank
from scoreloom.workspace import new_unique_path

MODEL_KEYS = ["model_name"]
MODEL_SPLIT_KEYS = ["model_name", "split_name"]
BRANCH = "belong_brno"


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank.table(spark, data_dir, "past_scores")


def _branch_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fairness.confusion_counts(
        metrics.filter_valid_scores(_read_score_log(spark, data_dir)),
        MODEL_KEYS,
        fairness.group_of(BRANCH),
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact log loss, AUC and KS for each logged model and split."""
    return metrics.evaluate(_read_score_log(spark, data_dir), MODEL_SPLIT_KEYS)


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and KS for each logged model and split in a single scan."""
    return metrics.estimate_auc_ks(_read_score_log(spark, data_dir), MODEL_SPLIT_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each logged model and split."""
    return metrics.roc_curve(_read_score_log(spark, data_dir), MODEL_SPLIT_KEYS)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the low, medium and high score bands for each logged model."""
    return metrics.score_bands(_read_score_log(spark, data_dir), MODEL_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and fairness across segments at each classification threshold."""
    return fairness.threshold_sweep(
        _read_score_log(spark, data_dir), MODEL_KEYS, "segment"
    )


def group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label and prediction statistics for each logged model and branch."""
    return fairness.group_statistics(
        _branch_confusion_counts(spark, data_dir), MODEL_KEYS
    )


def fairness_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four fairness metrics across branches for each logged model."""
    return fairness.fairness_metrics(
        _branch_confusion_counts(spark, data_dir), MODEL_KEYS
    )


def fairness_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged models whose fairness metrics are unreliable due to insufficient data or single-class predictions."""
    return fairness.fairness_warnings(
        _branch_confusion_counts(spark, data_dir), MODEL_KEYS
    )


def fairness_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches, segments and districts with the highest and lowest rates for each logged model."""
    return fairness.rate_extremes(
        _read_score_log(spark, data_dir), MODEL_KEYS, [BRANCH, "segment", "district"]
    )


def attach_sensitive_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a fairness group from the workbook column configured in the settings."""
    attribute = SensitiveColumn.from_workbooks(
        bank.read_uploads(spark, data_dir, bank.TRAIN_FILTER),
        bank.settings(spark, data_dir),
    )
    train_df = bank.feature_rows(spark, data_dir, bank.TRAIN_FILTER).selectExpr(
        "row_no", "id"
    )
    return fairness.attach_groups(train_df, attribute.groups())


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the saved tree model for fairness across branches, taking each customer's branch from remittances."""
    remittances = bank.source(spark, data_dir, "remit_channel", bank.TRAIN_FILTER)
    attribute = SensitiveColumn(
        remittances.rows, remittances.key, BRANCH, remittances.order
    )
    train_df = bank.feature_rows(spark, data_dir, bank.TRAIN_FILTER)
    return audit_model(
        TreeModel.load(spark, data_dir),
        train_df,
        attribute,
        new_unique_path(spark, "fairness_audit"),
    )
