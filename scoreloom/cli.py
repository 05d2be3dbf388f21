"""Run jobs on folders of workbooks, individually or as a full pipeline."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.models.examples import Table
from scoreloom.models.inputs import FeatureList
from scoreloom.models.network import Network
from scoreloom.models.trees import TreeModel
from scoreloom.operators.cross_tabs import MAX_TABLES
from scoreloom.operators.features import feature_dictionary
from scoreloom.operators.vocabulary import Coverage
from scoreloom.operators.workbook_sources import WorkbookIntake, WorkbookSources
from scoreloom.plans import (
    analysis,
    audit,
    intake,
    labelling,
    runs,
    scoring,
    training,
    wide_tables,
)
from scoreloom.session import build_session
from scoreloom.sources import paths
from scoreloom.sources.csv_scan import read_csv
from scoreloom.sources.settings import SETTINGS_SCHEMA, Settings
from scoreloom.sources.tables import union_all
from scoreloom.sources.uploads import read_upload_folder
from scoreloom.workspace import materialize

MODELS = {"trees": TreeModel, "network": Network}
TRAINERS = {"trees": training.train_trees, "network": training.train_network}

OPTIONS = {
    "workbooks": {"required": True, "help": "folder of .xlsx files"},
    "root": {
        "required": True,
        "help": "folder with the subfolders train, label and predict",
    },
    "settings": {
        "help": "CSV file with line_no, setting, file_name, sheet_name and column_name"
    },
    "wide": {"required": True, "help": "output folder of the wide-table command"},
    "table": {
        "required": True,
        "help": "a Parquet or CSV table, or the output folder of label or scoring-table",
    },
    "features": {
        "help": "folder with a feature_list, as wide-table writes; by default every usable column"
    },
    "model": {"required": True, "help": "output folder of the train command"},
    "kind": {"choices": list(MODELS), "default": "trees", "help": "which model"},
    "final": {
        "action": "store_true",
        "help": "fit trees of any depth on every row, without a regression",
    },
    "coverage": {
        "type": float,
        "default": Coverage.threshold,
        "help": "share of rows that kept values cover",
    },
    "max-values": {
        "type": int,
        "default": Coverage.max_values,
        "help": "most values kept per dimension",
    },
    "position-key": {
        "action": "store_true",
        "help": "key sheets that have no key by row position",
    },
    "export": {
        "choices": list(wide_tables.EXPORTS),
        "help": "also write the table with a column per feature",
    },
    "csv": {"action": "store_true", "help": "write the table as CSV"},
    "negatives-per-positive": {
        "type": float,
        "help": "thin out the negatives to this ratio",
    },
    "explain": {
        "action": "store_true",
        "help": "add the strongest features and leading rules",
    },
    "file-name": {"help": "analyse only the workbook of this name"},
    "max-tables": {
        "type": int,
        "default": MAX_TABLES,
        "help": "most cross-tabs per source",
    },
    "output": {"required": True, "help": "folder for the results"},
}


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return (
        Settings.from_table(read_csv(spark, args.settings, SETTINGS_SCHEMA))
        if args.settings
        else Settings()
    )


def _read_files(
    spark: SparkSession, args: argparse.Namespace, folder: str = "train"
) -> DataFrame:
    return read_upload_folder(spark, args.workbooks, folder)


def _load_sources(
    spark: SparkSession, args: argparse.Namespace, folder: str
) -> WorkbookSources:
    return WorkbookSources(
        WorkbookIntake(
            _read_files(spark, args, folder),
            _load_settings(spark, args),
            args.position_key,
        )
    )


def _is_wide(spark: SparkSession, args: argparse.Namespace) -> bool:
    return paths.exists(spark, f"{args.table}/wide_table")


def _is_csv(spark: SparkSession, args: argparse.Namespace) -> bool:
    return args.table.endswith(".csv") or bool(paths.find(spark, args.table, "*.csv"))


def _load_table(
    spark: SparkSession, args: argparse.Namespace, column_mapping: Mapping[str, str]
) -> Table:
    """Load a wide, CSV or Parquet table. ``column_mapping`` maps exact feature names in CSV headers to columns."""
    if _is_wide(spark, args):
        return wide_tables.read_wide_table(spark, args.table)
    df = (
        read_csv(spark, args.table, names=column_mapping)
        if _is_csv(spark, args)
        else spark.read.parquet(args.table)
    )
    return df.withColumnsRenamed({"Id": "id", "Label": "label"})


def _with_split_key(table: Table) -> tuple[Table, str]:
    """Return the table and its split key. External ids may be duplicated or missing, so a surrogate key is added."""
    if isinstance(table, DataFrame):
        return (
            materialize(table.selectExpr("*", "monotonically_increasing_id() AS _row")),
            "_row",
        )
    return table, "id"


def _load_model_and_table(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[TreeModel | Network, Table]:
    model = MODELS[args.kind].load(spark, args.model)
    column_mapping = {
        entry.feature_name: entry.source_column
        for entry in model.inputs.inputs
        if not entry.is_flag
    }
    return model, _load_table(spark, args, column_mapping)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each workbook and report whether it would be accepted."""
    intake.check_uploads(
        _read_files(spark, args), _load_settings(spark, args), args.output
    )


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-tabulate the most informative columns of each workbook."""
    analysis.analyse_workbooks(
        _read_files(spark, args),
        _load_settings(spark, args),
        args.output,
        args.file_name,
        args.max_tables,
    )


def wide_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training wide table."""
    coverage = Coverage(args.coverage, args.max_values)
    wide_tables.build_training_table(
        _load_sources(spark, args, "train"), args.output, coverage, args.export
    )


def label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join labels from the label workbooks to a wide table."""
    labels = intake.extract_labels(
        _read_files(spark, args, "label"), _load_settings(spark, args), args.output
    )
    labelling.label_wide_table(
        args.wide, labels, args.output, args.negatives_per_positive, args.csv
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a model on a labelled table."""
    features = (
        wide_tables.read_feature_list(spark, args.features) if args.features else None
    )
    if args.final and args.kind != "trees":
        raise InputError("Only trees can be fitted without held-out rows.")
    input_table = _load_table(
        spark,
        args,
        (
            {name: column for column, name in features.display_names.items()}
            if features
            else {}
        ),
    )
    if not features:
        df = (
            input_table
            if isinstance(input_table, DataFrame)
            else input_table.to_columns()
        )
        features = FeatureList.from_dictionary(feature_dictionary(df.drop("label")))
    table, split_key = _with_split_key(input_table)
    (training.train_final_trees if args.final else TRAINERS[args.kind])(
        table, features, args.output, split_key
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a saved model on a labelled table: fine-tune a network, or refit a tree model's regression."""
    model, table = _load_model_and_table(spark, args)
    if isinstance(model, TreeModel):
        training.refit_regression(model, table, args.output)
    else:
        table, split_key = _with_split_key(table)
        training.refresh_network(model, table, args.output, split_key)


def scoring_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a wide table from new workbooks using the training features."""
    wide_tables.build_scoring_table(
        _load_sources(spark, args, "predict"), args.wide, args.output, args.export
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a table, or a folder of CSV files in any format, with a saved model."""
    if _is_csv(spark, args):
        model = MODELS[args.kind].load(spark, args.model)
        scoring.score_csv_folder(spark, args.table, model, args.output, args.explain)
    else:
        scoring.score_table(
            *_load_model_and_table(spark, args), args.output, args.explain
        )


def fairness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit a saved model's fairness on a labelled table, grouped by the workbooks' sensitive column."""
    attribute = audit.SensitiveColumn.from_workbooks(
        _read_files(spark, args), _load_settings(spark, args)
    )
    audit.audit_model(*_load_model_and_table(spark, args), attribute, args.output)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline, reusing steps completed by a previous run."""
    files = union_all(
        read_upload_folder(spark, f"{args.root}/{name}", name)
        for name in ("train", "label", "predict")
    )
    settings = runs.RunSettings(
        Coverage(args.coverage, args.max_values), args.negatives_per_positive
    )
    runs.workbook_run(files, _load_settings(spark, args), args.output, settings)


COMMANDS = {
    check: ("workbooks", "settings"),
    analyse: ("workbooks", "settings", "file-name", "max-tables"),
    wide_table: (
        "workbooks",
        "settings",
        "coverage",
        "max-values",
        "position-key",
        "export",
    ),
    label: ("wide", "workbooks", "settings", "negatives-per-positive", "csv"),
    train: ("table", "features", "kind", "final"),
    refresh: ("model", "kind", "table"),
    scoring_table: ("workbooks", "settings", "wide", "position-key", "export"),
    score: ("model", "kind", "table", "explain"),
    fairness: ("model", "kind", "table", "workbooks", "settings"),
    run: ("root", "settings", "coverage", "max-values", "negatives-per-positive"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in (*options, "output"):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(), args)
    except InputError as error:
        parser.exit(1, f"scoreloom: {error}\n")
