from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from scoreloom.errors import InputError
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.operators.wide import WideTable
from scoreloom.plans.merges import LabelStore, WideTableStore
from tests.support.compare import assert_same_rows


def test_incremental_merge_matches_full_build_after_replay_and_incomplete_write(
    spark, table, folder
):
    march, april, july = (
        datetime(2024, *date_parts, tzinfo=UTC)
        for date_parts in ((3, 31, 23), (4, 1), (7, 1))
    )
    rows = [
        (5, 1, "web", 10.0, march),
        (6, 2, "web", 4.0, march),
        (7, None, "web", 1.0, march),
        (1, 1, "app", 3.0, april),
        (8, 2, "web", -4.0, april),
        (9, 3, None, None, july),
        (10, 1, "web", 1.0, july),
    ]
    source = Source.infer(
        "s",
        table(
            "no bigint, ci bigint, channel string, amount double, at timestamp", rows
        ),
        "no",
    )
    WideTableStore(spark, folder).merge_quarters(source, "at")
    next(Path(folder).glob("customers/*2024-Q3/_SUCCESS")).unlink()

    store = WideTableStore(spark, folder)
    store.merge_quarters(source, "at")
    assert not store.merge(SourceTables([source.where("no IN (1, 8)")]), "2024-Q2")
    assert_same_rows(
        store.to_long(),
        [
            (1, "s_amount_channel_web", 11.0),
            (1, "s_amount_channel_other", 3.0),
            (1, "s_channel_other", 1.0),
            (2, "s_channel_web", 1.0),
            (3, "s_channel_other", 1.0),
        ],
    )
    full_build = WideTable.build(SourceTables([source]), store.layout)
    assert_same_rows(store.to_wide().to_columns(), full_build.to_columns().collect())


@pytest.mark.parametrize(
    "second_call", ["no > 2", "true"], ids=["only_the_rest", "everything"]
)
def test_quarter_can_be_merged_in_multiple_batches(spark, table, folder, second_call):
    rows = [
        (2, 1, "web", 10.0, 1),
        (3, 1, "web", 5.0, 2),
        (4, 2, "web", 7.0, 3),
        (5, 2, "web", 7.0, 3),
    ]
    dated_rows = [(*row, datetime(2024, month, 9, tzinfo=UTC)) for *row, month in rows]
    source = Source.infer(
        "s",
        table(
            "no bigint, ci bigint, channel string, amount double, at timestamp",
            dated_rows,
        ),
        "no",
    )
    for batch_filter in ("no = 2", second_call):
        WideTableStore(spark, folder).merge_quarters(source.where(batch_filter), "at")

    store = WideTableStore(spark, folder)
    files_before = set(Path(folder).rglob("part-*"))
    store.merge_quarters(source, "at")
    assert set(Path(folder).rglob("part-*")) == files_before
    assert_same_rows(
        store.to_long(),
        [
            (1, "s_amount_channel_web", 15.0),
            (1, "s_channel_web", 1.0),
            (2, "s_amount_channel_web", 14.0),
            (2, "s_channel_web", 1.0),
        ],
    )
    with pytest.raises(InputError, match="Row 3 of 's' was merged with other values"):
        store.merge_quarters(
            replace(source, rows=source.rows.replace(5.0, 6.0, "amount")), "at"
        )


def test_label_corrections_are_upserted_idempotently(spark, table, folder):
    store = LabelStore(spark, folder)
    corrections_df = table("id bigint, label int", [(1, 0), (2, 0), (3, None), (4, 1)])
    store.merge(table("id bigint, label int", [(1, 1), (2, 0), (3, 1)]), "base")
    store.merge(corrections_df, "fix")
    expected = [
        (1, 0, 1, "updated"),
        (2, 0, 0, "unchanged"),
        (3, 1, 1, "unchanged"),
        (4, 1, None, "inserted"),
    ]
    assert_same_rows(store.changes_since("fix"), expected)
    store.merge(corrections_df, "fix-again")
    assert_same_rows(store.table.read(), [row[:2] for row in expected])
