"""Check that sketch queries stay within their error bounds compared with exact SQL results."""

import pytest

from scoreloom.queries import evaluation, evaluation_sql, profiling
from scoreloom.queries.bank import SOURCES
from tests.support.duck import connect


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path to a dataset large enough that the sketches cannot retain every value."""
    return str(data_root / "sf0.1")


def non_missing_rows_sql(source: str, column: str, folder: str = "train") -> str:
    has_value = (
        f"NOT isnan({column})"
        if column in SOURCES[source][2]
        else f"{column} IS NOT NULL"
    )
    return f"FROM {source} WHERE folder = '{folder}' AND {has_value}"


def test_distinct_counts(spark, large_dir):
    conn = connect(large_dir)
    rows = profiling.approx_distinct_profile(spark, large_dir).collect()
    assert len(rows) == 2 * sum(
        1 + len(dimensions) + len(measures)
        for _, dimensions, measures in SOURCES.values()
    )
    for source, folder, column, n_values, estimate in rows:
        ((n, exact),) = conn.sql(
            f"SELECT count(*), count(DISTINCT {column}) {non_missing_rows_sql(source, column, folder)}"
        ).fetchall()
        assert n_values == n
        assert abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
            n == 0
        )


def test_quartiles(spark, large_dir):
    conn = connect(large_dir)
    rows = profiling.approx_quartiles(spark, large_dir).collect()
    assert len(rows) == sum(len(measures) for _, _, measures in SOURCES.values())
    for source, measure, n, min_value, *quartiles, max_value in rows:
        values = sorted(
            value
            for (value,) in conn.sql(
                f"SELECT {measure} {non_missing_rows_sql(source, measure)}"
            ).fetchall()
        )
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            first_rank = values.index(quartile) + 1
            tolerance = 0.001 * n + 1
            assert (
                first_rank - tolerance
                <= probability * n
                <= first_rank + values.count(quartile) - 1 + tolerance
            )


def test_top_values(spark, large_dir):
    conn = connect(large_dir)
    rows = profiling.approx_top_values(spark, large_dir).collect()
    for source, (key, dimensions, _) in SOURCES.items():
        for column in (key, *dimensions):
            exact = dict(
                conn.sql(
                    f"SELECT {column}::VARCHAR, count(*) {non_missing_rows_sql(source, column)} GROUP BY ALL"
                ).fetchall()
            )
            total = sum(exact.values())
            estimates = {
                row.value: row
                for row in rows
                if (row.source, row.column_name) == (source, column)
            }
            assert {
                value for value, n in exact.items() if n >= 0.01 * total
            } <= estimates.keys()
            for value, row in estimates.items():
                assert row.n_values == total and exact[value] >= 0.005 * total
                assert abs(row.count_estimate - exact[value]) <= 0.005 * total


def test_auc_and_ks(spark, large_dir):
    exact = sorted(connect(large_dir).sql(evaluation_sql.EVALUATION_REPORT).fetchall())
    for row, (*counts, _, auc, ks) in zip(
        sorted(evaluation.approx_auc_ks(spark, large_dir).collect()), exact, strict=True
    ):
        assert list(row[:4]) == counts
        assert row.auc_estimate == pytest.approx(auc, abs=0.005)
        assert row.ks_estimate == pytest.approx(ks, abs=0.01)
