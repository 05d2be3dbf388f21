"""Test each streaming job's output across micro-batches, late-arriving rows and a replayed batch."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.operators.vocabulary import Vocabulary
from scoreloom.sources.workbooks import read_workbooks
from scoreloom.streaming.base import read_stream
from scoreloom.streaming.customers import CustomerSums, LatestScores
from scoreloom.streaming.monitors import FairnessMonitor, MissingValuesMonitor
from scoreloom.streaming.uploads import WorkbookIngestJob
from tests.models.test_trees import ONE_TREE
from tests.support.compare import assert_same_rows
from tests.support.files import create_uploads_df, build_workbook
from tests.support.plain_trees import build_model

NAN = float("nan")
JANUARY = datetime(2024, 1, 31, 23, tzinfo=UTC)
MARCH = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Return a runner that streams two DataFrames to a job, simulating a crash just before the first batch commits."""

    def run_with_replay(make_job, first_df, second_df):
        input_dir = str(tmp_path / "inbox")
        first_df.write.parquet(input_dir)
        make_job().catch_up(read_stream(spark, input_dir, first_df.schema.toDDL()))
        for commit_file in Path(folder).glob("checkpoints/*/commits/*"):
            commit_file.unlink()
        second_df.write.parquet(input_dir, mode="append")
        return make_job().catch_up(
            read_stream(spark, input_dir, first_df.schema.toDDL(), files_per_batch=2)
        )

    return run_with_replay


def test_customer_sums(spark, table, folder, deliver):
    schema = "no bigint, ci bigint, channel string, n bigint, amount double"
    train_source = Source.infer("s", table(schema, [(0, 9, "web", 1, 1.0)]), "no")
    vocabulary = Vocabulary.learn(SourceTables([train_source]))
    result_df = deliver(
        lambda: CustomerSums(spark, folder, train_source, "channel", vocabulary),
        table(
            schema,
            [
                (5, 1, "web", 2, 10.0),
                (6, 2, "web", None, NAN),
                (7, None, "web", 1, 1.0),
            ],
        ),
        table(schema, [(1, 1, "Web", 1, 3.0), (8, 1, "web", 2, 10.0)]),
    )
    assert_same_rows(
        result_df,
        [
            (1, "web", 2, 4, 20.0, False),
            (1, "other", 1, 1, 3.0, True),
            (2, "web", 1, 0, 0.0, True),
        ],
    )


def test_latest_scores(spark, table, folder, deliver):
    schema = "row_no bigint, id bigint, x double, seg string"
    model = build_model([ONE_TREE], ["x", "seg=A"], -0.5)
    result_df = deliver(
        lambda: LatestScores(spark, folder, model),
        table(schema, [(5, 1, 20.0, "A"), (6, 2, 20.0, "A"), (7, None, 1.0, None)]),
        table(schema, [(1, 1, 1.0, "A"), (8, 2, 20.0, "B")]),
    )
    assert_same_rows(
        result_df, [(1, 5, 0.7311, "high", 2), (2, 8, 0.4256, "medium", 2)]
    )
    assert_same_rows(spark.read.parquet(f"{folder}/quarantine"), [(7, None, 1.0, None)])


def test_missing_values_monitor(spark, table, folder, deliver):
    schema = "at timestamp, note string, amount double"
    result_df = deliver(
        lambda: MissingValuesMonitor(spark, folder, "at", ["note", "amount"]),
        table(schema, [(JANUARY, "", NAN), (MARCH, None, 1.0)]),
        table(schema, [(JANUARY, "x", 1.0)]),
    )
    assert_same_rows(
        result_df,
        [
            (date(2024, 1, 31), "note", 2, 0, 0.0),
            (date(2024, 1, 31), "amount", 2, 1, 50.0),
            (date(2024, 3, 1), "note", 1, 1, 100.0),
            (date(2024, 3, 1), "amount", 1, 0, 0.0),
        ],
    )


def test_fairness_monitor(spark, table, folder, deliver):
    schema = "model_name string, scored_at timestamp, segment string, label int, score double"
    result_df = deliver(
        lambda: FairnessMonitor(spark, folder, "segment"),
        table(
            schema,
            [
                ("m", JANUARY, "a", 1, 0.9),
                ("m", JANUARY, None, 1, 0.5),
                ("m", MARCH, "a", 0, 0.2),
            ],
        ),
        table(
            schema,
            [
                ("m", JANUARY, "Unknown", 1, 0.1),
                ("m", None, "a", 1, 0.1),
                ("m", MARCH, "a", 1, NAN),
            ],
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("m", date(2024, 1, 1), 3, 0.5, 2, 0.5, 0.5),
            ("m", date(2024, 3, 1), 1, 0.2, 1, 1.0, 1.0),
        ],
    )


def test_workbook_ingest_job(spark, folder, deliver):
    valid_upload = (
        "train",
        "a.xlsx",
        build_workbook({"S": [["ci", "n"], [1, 2], [3]], "empty": []}),
    )
    # Synthetic bytes that are not a valid ZIP archive. The second input duplicates file 2 and adds file 3.
    corrupt_upload = ("train", "a.xlsx", b"no archive")
    result_df = deliver(
        lambda: WorkbookIngestJob(spark, folder),
        create_uploads_df(spark, [corrupt_upload, valid_upload]),
        create_uploads_df(spark, [valid_upload, valid_upload], first_id=2),
    )
    assert_same_rows(result_df, [("train", "a.xlsx", 3, 1, 4, 4, 6)])
    assert_same_rows(
        spark.read.parquet(f"{folder}/cells").groupBy("file_id").count(),
        [(2, 5), (3, 5)],
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine").select("file_id"), [(1,)]
    )


def test_deduplicates_and_decodes_files_without_shuffle(spark, folder):
    job = WorkbookIngestJob(spark, folder)
    upload = ("train", "a.xlsx", build_workbook({"S": [["ci"], [1]]}))
    job.write_batch(job.updates(create_uploads_df(spark, [upload])), 0)
    batch_df = job.updates(
        create_uploads_df(spark, [upload] * 3).union(
            create_uploads_df(spark, [upload] * 2)
        )
    )
    decoded_df = read_workbooks(job.new_files(batch_df, "batch-1"), in_place=True)
    assert sorted(row.file_id for row in decoded_df.collect()) == [2, 2, 3, 3]
    assert (
        "- Exchange" not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )
