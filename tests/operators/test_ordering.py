import random
from itertools import accumulate

import pytest

from scoreloom.operators.ordering import (
    RankInterval,
    order_statistics,
    quantile_range,
    running_totals,
    top_rows,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("k", [3, 1200])
def test_top_rows(spark, k):
    df = spark.range(0, 4000, 1, 5).selectExpr(
        "if(id % 3 = 0, NULL, 'hot') AS name", "id"
    )
    ids_by_group = {
        None: range(3999, -1, -3),
        "hot": [row_id for row_id in range(3999, -1, -1) if row_id % 3],
    }
    expected = [
        (name, row_id, rank)
        for name, ids in ids_by_group.items()
        for rank, row_id in enumerate(ids[:k], 1)
    ]
    assert_same_rows(top_rows(df, ["name"], "id DESC", k), expected)


def test_running_totals_match_python_reference(table):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.random(), rng.randrange(5))
        for _ in range(900)
    ]
    df = table("name string, x double, weight bigint", rows).repartition(7)
    expected = []
    for name in ("hot", "cold", None):
        group_rows = sorted(
            (row for row in rows if row[0] == name), key=lambda row: -row[1]
        )
        cumulative_sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_rows, cumulative_sums)
        ]
    assert_same_rows(
        running_totals(
            df, ["name"], f"-{quantile_range(df, 'x')}", "x DESC", so_far="weight"
        ),
        expected,
    )


def test_quantile_ranges_are_balanced_for_clustered_values(spark):
    df = spark.range(20_000).selectExpr("if(id < 10, id, 0.5D + id * 1e-12) AS x")
    sizes = [
        row[1]
        for row in df.selectExpr(f"{quantile_range(df, 'x')} AS no")
        .groupBy("no")
        .count()
        .collect()
    ]
    assert len(sizes) >= 32 and max(sizes) < 2 * 20_000 / len(sizes)


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        (
            "double",
            [
                -1.7e308,
                1.7e308,
                *[0.0] * 200,
                *(1.5**power for power in range(60)),
                *(i / 7 for i in range(99)),
            ],
        ),
        ("bigint", [-(2**63), *range(2**63 - 300, 2**63)]),
    ],
)
@pytest.mark.parametrize("log_scale", [False, True])
def test_order_statistics_are_exact_after_many_passes(
    table, sql_type, values, log_scale
):
    sorted_values = sorted(values)
    ranks = [1, 2, 100, 250, len(values) - 1, len(values)]
    df = table(
        f"group_no int, value {sql_type}",
        [(0, value) for value in [*values, None]] + [(1, values[3])],
    )
    intervals = [
        RankInterval(0, sorted_values[0], sorted_values[-1], len(values), ranks)
    ]
    actual = order_statistics(df, intervals, log_scale, slices=64, direct_rows=10)
    assert actual == {(0, rank): sorted_values[rank - 1] for rank in ranks}
