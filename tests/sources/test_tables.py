from pathlib import Path

import pytest

from scoreloom.errors import InputError, TooLargeError
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.sources.tables import collect_small, write_and_reload, write_table
from tests.support.compare import assert_same_rows

SCHEMA = "id bigint, value string"


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(10), "numbers", limit=10)) == 10
    with pytest.raises(TooLargeError):
        collect_small(spark.range(11), "numbers", limit=10)


def test_write_overwrites_tables_and_rejects_non_table_paths(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_and_reload(spark.range(2), str(tmp_path / "table")).count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="left alone"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_upserts_keep_latest_value_across_compactions_and_reopening(
    spark, table, folder
):
    expected = {}
    assert KeyedTable(spark, folder, SCHEMA, ["id"]).read().count() == 0
    for step in range(6):
        updates = {
            step: f"new {step}",
            step // 2: f"changed {step}",
            None: f"null key {step}",
        }
        assert KeyedTable(spark, folder, SCHEMA, ["id"], compact_every=3).upsert(
            table(SCHEMA, updates.items()), f"s-{step}"
        )
        previous_snapshot = expected
        expected = expected | updates
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["id"])
    assert not keyed_table.upsert(table(SCHEMA, [(0, "replayed")]), "s-1")
    assert_same_rows(keyed_table.read(), expected.items())
    assert_same_rows(keyed_table.read(before="s-5"), previous_snapshot.items())
    assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) == 3


def test_small_upserts_do_not_rewrite_large_table(spark, table, folder):
    keyed_table = KeyedTable(
        spark, folder, "id bigint, n bigint", ["id"], {"n": "sum"}, compact_every=3
    )
    keyed_table.upsert(spark.range(50_000).selectExpr("id", "id AS n"), "base")
    for step in range(7):
        keyed_table.upsert(table("id bigint, n bigint", [(5, 1)]), f"s-{step}")
    result_df = KeyedTable(
        spark, folder, "id bigint, n bigint", ["id"], {"n": "sum"}
    ).read()
    assert (result_df.count(), result_df.where("id = 5").first().n) == (50_000, 12)
    assert len({Path(path).parent for path in result_df.inputFiles()}) <= 3
    assert spark.read.parquet(f"{folder}/*-s-*").count() == 7


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, table, folder):
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["id"])
    keyed_table.upsert(table(SCHEMA, [(1, "a")]), "first")
    keyed_table.upsert(table(SCHEMA, [(1, "half"), (9, "half")]), "second")
    next(Path(folder).glob("*second/_SUCCESS")).unlink()

    reopened_table = KeyedTable(spark, folder, SCHEMA, ["id"])
    assert_same_rows(reopened_table.read(), [(1, "a")])
    assert reopened_table.upsert(table(SCHEMA, [(1, "b")]), "second")
    assert_same_rows(reopened_table.read(), [(1, "b")])
