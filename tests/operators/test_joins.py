import pytest

from scoreloom.operators import joins
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_lookup_join_handles_hot_key_without_row_loss_or_skew(
    spark, monkeypatch, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)

    df = session.range(0, 4000, 1, 8).selectExpr(
        "id AS no", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 8 END AS key"
    )
    lookup = joins.LookupTable(
        session.range(0, 4000, 8).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    joined_df = lookup.join(df, ["no"], "left")

    assert lookup.is_small == (limit > 0)
    expected = [
        (
            row.key,
            row.no,
            -row.key if row.key is not None and row.key % 8 == 0 else None,
        )
        for row in df.collect()
    ]
    assert_same_rows(joined_df, expected)
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 1200


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_only_hot_keys_are_salted_and_no_row_is_lost(spark, monkeypatch, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)

    join_keys = {row_id: (row_id, None, 8, 8)[row_id % 4] for row_id in range(8000)}
    df = session.createDataFrame(join_keys.items(), "no bigint, key bigint")
    lookup_df = session.range(0, 8000, 8).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_salting_hot_keys(df, lookup_df, "key", "no")

    assert_same_rows(
        joined_df,
        [
            (key, row_id, -key)
            for row_id, key in join_keys.items()
            if key is not None and key % 8 == 0
        ],
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 1600
