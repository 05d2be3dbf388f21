import pytest

from scoreloom.llm import survivors
from scoreloom.llm.survivors import split_by_ids, filter_kept_rows, text_digest
from scoreloom.operators import joins
from scoreloom.workspace import materialize
from tests.support.compare import assert_same_rows


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    unmatched_df, candidates_df = split_by_ids(
        df, "id", df.where("id IS NULL OR id % 10 = 0")
    )
    assert unmatched_df.where("id IS NULL OR id % 10 = 0").isEmpty()
    assert 2000 <= candidates_df.count() == 20_000 - unmatched_df.count() < 2300


@pytest.mark.parametrize("n_words", [1, 1000])
def test_only_bloom_filter_matches_are_shuffled(
    table, no_broadcast, monkeypatch, capsys, n_words
):
    monkeypatch.setattr(survivors, "MAX_FILTER_WORDS", n_words)
    rows = [(i, f"text {i}", i % 3 > 0) for i in range(300)]
    rows += [
        (None, "a", True),
        (None, "b", False),
        (3, "same id", True),
        (4, "text 4", False),
    ]
    flagged_df = table("doc_id bigint, text string, kept boolean", rows)
    docs_df = materialize(flagged_df.drop("kept"))
    decisions_df = flagged_df.withColumn("text_sha256", text_digest("text"))
    result_df = filter_kept_rows(docs_df, decisions_df, "doc_id", "text")

    result_df.explain()
    plan = capsys.readouterr().out
    join_plan, bypass_plan = plan.split("\n   +- ")
    assert (
        join_plan.index("Exchange hashpartitioning")
        < join_plan.index("BroadcastHashJoin")
        < join_plan.index("FileScan")
    )
    assert "hashpartitioning" not in bypass_plan and "sha2" not in bypass_plan
    assert_same_rows(result_df, [row[:2] for row in rows if row[2]])
