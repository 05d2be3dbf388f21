"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from scoreloom.operators.layout import WideLayout
from scoreloom.operators.wide import WideTable
from scoreloom.queries import (
    bank,
    evaluation,
    features,
    labelling,
    profiling,
    scoring,
    uploads,
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_wide_table_combines_four_sources_in_two_shuffles(spark, small_dir):
    sources = bank.sources(spark, small_dir, bank.TRAIN_FILTER)
    plan = get_final_plan(WideTable.build(sources, WideLayout.learn(sources)).rows)
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("Join ")) == (
        4,
        2,
        1,
    )
    assert plan.count("EqualTo(folder,train)") == 4 and "loaded_at" not in plan
    assert "partial_sum" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "query",
    [features.coverage_report, profiling.source_profile_report, profiling.top_values],
)
def test_value_counts_scan_once_and_limit_before_shuffle(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 4
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        scoring.leaf_encoding,
        scoring.top_rules,
        features.bucket_rare_values,
        labelling.stratified_split,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.feature_contributions,
        scoring.feature_linked_rules,
        scoring.strongest_features_by_band,
    ],
)
def test_contributions_are_computed_once_with_column_pruning(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("ArrowEvalPython") == 1 and "memo" not in plan


@pytest.mark.parametrize(
    "query",
    [uploads.sheet_keys, uploads.sheet_column_roles, uploads.missing_value_report],
)
def test_workbooks_are_decoded_once_without_header_join(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("MapInArrow") == 1 and "Join" not in plan


def test_scores_are_sorted_within_ranges_only(spark, small_dir):
    plan = get_final_plan(evaluation.roc_curve(spark, small_dir))
    sorts = [
        line for line in plan.splitlines() if " Sort [" in line and "score#" in line
    ]
    assert sorts and all("Sort [_range" in line for line in sorts)
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan
