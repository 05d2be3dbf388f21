import pytest

from scoreloom.operators import cross_tabs, profile, sketches
from scoreloom.operators.source_tables import Source, SourceTables
from tests.operators.test_wide import NAN, PAYMENTS
from tests.support.compare import assert_same_rows

SCHEMA = "row bigint, cusno bigint, channel string, amount double"


@pytest.fixture(scope="module")
def tables(table):
    return SourceTables(
        Source.infer(name, table(SCHEMA, rows), "row")
        for name, rows in (("txn", PAYMENTS), ("none", []))
    )


def test_column_profile(tables):
    assert_same_rows(
        profile.profile_columns(tables, samples=2),
        [
            ("txn", "cusno", "bigint", 9, 0, 0.0, 4, [], [1.0, 2.0]),
            ("txn", "channel", "string", 9, 1, 100 / 9, 3, ["atm", "fax"], []),
            ("txn", "amount", "double", 9, 1, 100 / 9, 8, [], [1.0, 2.0]),
            ("none", "cusno", "bigint", 0, 0, 0.0, 0, [], []),
            ("none", "channel", "string", 0, 0, 0.0, 0, [], []),
            ("none", "amount", "double", 0, 0, 0.0, 0, [], []),
        ],
    )


def test_distinct_counts_distinguish_large_keys_but_not_signed_zeros(table):
    df = table(
        SCHEMA, [(1, 2**62, "", 0.0), (2, 2**62 + 1, None, -0.0), (3, None, "", NAN)]
    )
    sources = SourceTables([Source.infer("odd", df, "row")])
    expected = [("cusno", 2), ("channel", 1), ("amount", 1)]
    assert_same_rows(
        profile.profile_columns(sources).select("column_name", "distinct_count"),
        expected,
    )
    assert_same_rows(
        sketches.approx_distinct_counts(sources).select(
            "column_name", "distinct_estimate"
        ),
        expected,
    )
    assert_same_rows(
        sketches.approx_top_values(sources).where("column_name = 'channel'"),
        [("odd", "channel", "", 2, 2)],
    )


def test_quartiles_interpolate(tables):
    summary_df = profile.numeric_summary(tables).drop("std_value")
    assert_same_rows(
        summary_df,
        [
            ("txn", "amount", 8, 4.75, 1.0, 2.75, 4.5, 6.25, 10.0),
            ("none", "amount", 0, *[None] * 6),
        ],
    )
    estimates_df = sketches.approx_quartiles(tables)
    assert_same_rows(
        estimates_df,
        [
            ("txn", "amount", 8, 1.0, 2.0, 4.0, 6.0, 10.0),
            ("none", "amount", 0, *[None] * 5),
        ],
    )


def test_column_scores(tables):
    dimensions_df = cross_tabs.score_dimensions(tables.dimension_counts()).select(
        "source", "score", "selected"
    )
    measures_df = cross_tabs.score_measures(tables.measure_statistics()).select(
        "source", "score", "selected"
    )
    assert_same_rows(
        dimensions_df, [("txn", 0.976544, True), ("none", 0.0, False)], tolerance=1e-6
    )
    assert_same_rows(
        measures_df, [("txn", 0.360292, True), ("none", 0.0, False)], tolerance=1e-6
    )


def test_cross_tab_truncates_rows_but_keeps_all_columns(table):
    rows = [(i, 1, f"r{i:02d}", "a", 1.0) for i in range(25)]
    rows += [
        (30, 1, "zz", "only in a cut row", 5.0),
        (31, 1, None, None, 2.0),
        (32, 1, "nan", "nan", 3.0),
        (33, 1, "r00", "a", NAN),
    ]
    source = Source.infer(
        "s",
        table("no int, ci int, down string, across string, amount double", rows),
        "no",
    )
    cell_totals = {("nan", "nan"): 5.0, **{(f"r{i:02d}", "a"): 1.0 for i in range(19)}}
    expected = [
        (row, col, cell_totals.get((row, col), 0.0))
        for row, _ in cell_totals
        for col in ("a", "nan", "only in a cut row")
    ]
    assert_same_rows(cross_tabs.cross_tab(source, "down", "across", "amount"), expected)
