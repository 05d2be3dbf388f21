"""Queries that score rows with the saved models and explain the tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom.models import explain
from scoreloom.models.inputs import ModelInputs
from scoreloom.models.network import Network
from scoreloom.models.trees import TreeModel
from scoreloom.operators.flags import learn_flags, one_hot
from scoreloom.operators.sampling import IS_LABELLED
from scoreloom.plans import scoring
from scoreloom.queries import bank
from scoreloom.sources.csv_tables import write_report
from scoreloom.sources.tables import collect_to_local_table, write_and_reload
from scoreloom.workspace import new_unique_path, run_concurrently, repartition_scan


def _load_model_and_features(
    spark: SparkSession, data_dir: str, row_filter: str = "true"
) -> list:
    return run_concurrently(
        spark,
        lambda: TreeModel.load(spark, data_dir),
        lambda: bank.feature_rows(spark, data_dir, row_filter),
    )


def _load_shap_inputs(
    spark: SparkSession, data_dir: str, row_filter: str
) -> tuple[TreeModel, DataFrame]:
    """Load the tree model and feature rows, repartitioning all but tiny tables across every core.

    Computing SHAP values costs far more per row than the shuffle.
    """
    model, features_df = _load_model_and_features(spark, data_dir, row_filter)
    return model, repartition_scan(features_df, "row_no", min_splits=2)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a one-hot encoding on the training rows, then apply it to every row."""
    features_df = bank.feature_rows(spark, data_dir)
    flags_df = write_and_reload(
        learn_flags(features_df.where(bank.TRAIN_FILTER), bank.CATEGORICAL_COLUMNS),
        new_unique_path(spark, "category_flags"),
    )
    return one_hot(features_df, flags_df, bank.CATEGORICAL_COLUMNS, ["row_no"]).select(
        "row_no", "flags", "active"
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved models' input vector for each feature row."""
    return ModelInputs.load(spark, data_dir).vectors(
        bank.feature_rows(spark, data_dir), ["row_no", "id"]
    )


def leaf_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature row as the leaves it reaches in the saved tree model."""
    model, features_df = _load_model_and_features(spark, data_dir)
    return model.encode_leaves(features_df, ["row_no"])


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction set with the saved tree model and write the predictions."""
    model, features_df = _load_model_and_features(spark, data_dir, bank.PREDICT_FILTER)
    predictions_df = scoring.score_table(
        model, features_df, new_unique_path(spark, "predictions"), keep=["row_no"]
    )
    return predictions_df.drop(*scoring.EXPLANATIONS)


def explained_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction set with the saved tree model, adding each row's top features and decision rules."""
    model, features_df = _load_shap_inputs(spark, data_dir, bank.PREDICT_FILTER)
    return scoring.score_table(
        model,
        features_df,
        new_unique_path(spark, "predictions"),
        explain=True,
        keep=["row_no"],
    )


def neural_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction set with the saved neural network and write the predictions."""
    network = Network.load(spark, data_dir)
    features_df = bank.feature_rows(spark, data_dir, bank.PREDICT_FILTER)
    predictions_df = scoring.score_table(
        network, features_df, new_unique_path(spark, "predictions"), keep=["row_no"]
    )
    return predictions_df.drop(*scoring.EXPLANATIONS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved tree model and neural network on the labelled training rows."""
    (tree_model, features_df), network = run_concurrently(
        spark,
        lambda: _load_model_and_features(spark, data_dir, bank.TRAIN_FILTER),
        lambda: Network.load(spark, data_dir),
    )
    return scoring.compare_models(
        {"trees": tree_model, "network": network}, features_df
    )


def priority_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each branch's high-value customers in the prediction set by contact priority."""
    model, features_df = _load_model_and_features(spark, data_dir, bank.PREDICT_FILTER)
    return scoring.priority_customers(model, features_df, "row_no", "branch_no")


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the log-odds of each row in the prediction set into exact per-feature contributions."""
    model, features_df = _load_shap_inputs(spark, data_dir, bank.PREDICT_FILTER)
    return explain.feature_contributions(model, features_df, ["row_no"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features ranked by gain, with the direction of each feature's effect."""
    importance_df = collect_to_local_table(
        explain.feature_importance(
            *_load_shap_inputs(spark, data_dir, bank.TRAIN_FILTER)
        ),
        "features",
    )
    write_report(
        importance_df, new_unique_path(spark, "feature_importance"), "gain_rank"
    )
    return importance_df


def top_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the leaves ranked by regression weight, with their coverage of the labelled training rows."""
    model, features_df = _load_model_and_features(
        spark, data_dir, f"{bank.TRAIN_FILTER} AND {IS_LABELLED}"
    )
    report_df = collect_to_local_table(
        explain.leaf_report(model, features_df), "leaves"
    )
    write_report(report_df, new_unique_path(spark, "leaf_coefficients"), "weight_rank")
    return report_df


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of the labelled training rows at each step of every leaf's decision path."""
    return explain.rule_coverage(
        *_load_model_and_features(
            spark, data_dir, f"{bank.TRAIN_FILTER} AND {IS_LABELLED}"
        )
    )


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five top decision rules for each row in the prediction set."""
    model, features_df = _load_model_and_features(spark, data_dir, bank.PREDICT_FILTER)
    return explain.top_rules(model, features_df, ["row_no", "id"])


def feature_linked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row in the prediction set, return the rules that test its most influential features."""
    model, features_df = _load_shap_inputs(spark, data_dir, bank.PREDICT_FILTER)
    return explain.feature_linked_rules(model, features_df, ["row_no"])


def strongest_features_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent top-contributing features in the low, medium and high score bands."""
    return explain.top_features_by_band(
        *_load_shap_inputs(spark, data_dir, bank.PREDICT_FILTER)
    )
