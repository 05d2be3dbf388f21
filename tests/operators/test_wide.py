from dataclasses import replace
from datetime import date

import pytest

from scoreloom.errors import InputError, SensitiveColumnError
from scoreloom.operators import features, vocabulary, wide
from scoreloom.operators.layout import WideLayout, feature_compatibility
from scoreloom.operators.source_tables import Source, SourceTables
from scoreloom.operators.vocabulary import Coverage, Vocabulary
from scoreloom.operators.wide import WideTable
from tests.support.compare import assert_same_rows

NAN = float("nan")
PAYMENTS = [
    (1, 1, "web", 10.0),
    (2, 1, "web", 5.0),
    (3, 1, "atm", 2.0),
    (4, 2, "atm", 7.0),
    (5, 2, "web", NAN),
    (6, 3, "fax", 4.0),
    (7, 3, None, 1.0),
    (8, 4, "web", 3.0),
    (9, 4, "web", 6.0),
]


@pytest.fixture
def source(table):
    def build(rows, name="txn"):
        return Source.infer(
            name,
            table("row bigint, cusno bigint, channel string, amount double", rows),
            "row",
        )

    return build


def collect_feature_values(sources, layout) -> dict:
    long_df = (
        WideTable.build(sources, layout).to_long().where("feature NOT LIKE 'total_%'")
    )
    return {
        (customer, feature): value for customer, feature, value in long_df.collect()
    }


@pytest.mark.parametrize(
    ("rule", "kept", "covered", "reason"),
    [
        (Coverage(0.95, 50), ["web", "atm", "fax"], 1.0, "within_threshold"),
        (Coverage(0.95, 3), ["web", "atm", "fax"], 1.0, "within_threshold"),
        (Coverage(0.625, 50), ["web", "atm"], 0.875, "below_coverage_threshold"),
        (Coverage(0.5, 50), ["web"], 0.625, "below_coverage_threshold"),
        (Coverage(0.95, 1), ["web"], 0.625, "exceeds_max_top_k"),
    ],
)
def test_selects_vocabulary_by_coverage(source, rule, kept, covered, reason):
    vocabulary_df = vocabulary.select_vocabulary(
        SourceTables([source(PAYMENTS)]).dimension_counts(), rule
    )
    assert (
        Vocabulary.from_table(vocabulary.explode_vocabulary(vocabulary_df)).values(
            "txn", "channel"
        )
        == kept
    )
    assert_same_rows(
        vocabulary.coverage_report(vocabulary_df, rule),
        [("txn", "channel", 3, len(kept), covered, reason)],
    )


def test_wide_table_matches_hand_computed_values(source):
    sources = SourceTables([source(PAYMENTS[::-1])])
    wide_df = WideTable.build(
        sources, WideLayout.learn(sources, Coverage(0.7))
    ).to_columns()
    buckets = ("atm", "other", "web")
    assert wide_df.columns == [
        "id",
        *(f"txn_amount_channel_{b}" for b in buckets),
        *(f"txn_channel_{b}" for b in buckets),
        *features.TOTALS,
    ]
    expected = [
        (1, 2, 0, 15, 0, 0, 1, 18, 3, 5.932959, 15, 0),
        (2, 7, 0, 0, 1, 0, 0, 8, 1.333333, 2.804758, 7, 0),
        (3, 0, 5, 0, 0, 1, 0, 6, 1, 2, 5, 0),
        (4, 0, 0, 9, 0, 0, 1, 10, 1.666667, 3.614784, 9, 0),
    ]
    assert_same_rows(
        wide_df, [(row[0], *map(float, row[1:])) for row in expected], tolerance=1e-6
    )


def test_customers_spanning_arrow_batches_are_not_split(spark):
    session = spark.newSession()
    df = session.range(300).selectExpr(
        "id AS no", "id % 23 AS ci", "string(id % 7) AS way", "id * 1D AS amount"
    )
    sources = SourceTables([Source.infer("s", df, "no")])
    layout = WideLayout.learn(sources)
    expected = WideTable.build(sources, layout).to_columns().collect()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert len(expected) == 23
    assert_same_rows(WideTable.build(sources, layout).to_columns().collect(), expected)


def test_special_category_values_map_to_distinct_features(source):
    values = ["web", "Web", "a.b`c", "two\nlines", "", "${x}", "other"]
    rows = [(i, 0, value, float(i + 1)) for i, value in enumerate([*values, None])] + [
        (-1, None, "web", 99.0)
    ]
    sources = SourceTables([source(rows)])
    expected = {
        (0, f"txn_amount_channel_{value}"): i + 1.0 for i, value in enumerate(values)
    }
    expected |= {
        (0, "txn_amount_channel_other"): 7.0 + 8.0,
        (0, "txn_channel_web"): 1.0,
    }
    assert (
        collect_feature_values(sources, WideLayout.learn(sources, Coverage(1)))
        == expected
    )


def test_customer_missing_from_source_gets_nulls_excluded_from_totals(source):
    measures_only = replace(
        source([(1, 2, "x", -4.0), (2, 2, "y", -1.0), (3, 1, "x", None)], "fees"),
        dimensions=[],
    )
    dimensions_only = replace(source([(1, 1, "web", 0.0)], "tags"), measures=[])
    sources = SourceTables([measures_only, dimensions_only])
    wide_df = WideTable.build(sources, WideLayout.learn(sources)).to_columns()
    assert wide_df.columns[:4] == [
        "id",
        "fees_amount",
        "tags_channel_other",
        "tags_channel_web",
    ]
    assert_same_rows(
        wide_df,
        [
            (1, 0.0, 0.0, 1.0, 1.0, 1 / 3, 3**-0.5, 1.0, 0.0),
            (2, -5.0, None, None, -5.0, -5.0, None, -5.0, -5.0),
        ],
    )


def test_saved_layout_applies_to_new_data(spark, source, folder):
    WideLayout.learn(
        SourceTables([source(PAYMENTS), source(PAYMENTS, "gone")]), Coverage(0.5)
    ).save(spark, folder)
    layout = WideLayout.load(spark, folder)
    new_sources = SourceTables(
        [
            source([(1, 8, "app", 2.0), (2, 8, "web", 3.0)]),
            source([(1, 9, "web", 1.0)], "unknown"),
        ]
    )
    assert collect_feature_values(new_sources, layout) == {
        (8, "txn_amount_channel_other"): 2.0,
        (8, "txn_amount_channel_web"): 3.0,
        (8, "txn_channel_other"): 1.0,
    }
    assert layout.coverage == Coverage(0.5)


def test_feature_compatibility(spark, source):
    subset, superset = (
        WideLayout.learn(SourceTables([source(PAYMENTS)]), Coverage(coverage))
        for coverage in (0.5, 0.95)
    )
    verdicts = [
        feature_compatibility(spark, *pair).first().verdict
        for pair in ((subset, subset), (subset, superset), (superset, subset))
    ]
    assert verdicts == ["exact", "superset", "incompatible"]


def test_paged_measures_with_narrow_source_match_python_reference(source, table):
    measure_names = [f"x{i}" for i in range(2 * wide.PAGE_SIZE + 3)]
    rows = [
        (
            row_id,
            row_id % 3,
            "ab"[row_id % 2],
            *(
                float(row_id * i % 7) if (row_id + i) % 5 else None
                for i in range(len(measure_names))
            ),
        )
        for row_id in range(12)
    ]
    schema = f"row bigint, cusno bigint, kind string, {' double, '.join(measure_names)} double"
    narrow_sources = SourceTables([source(PAYMENTS)])
    sources = SourceTables(
        [Source.infer("big", table(schema, rows), "row"), source(PAYMENTS)]
    )

    expected = collect_feature_values(
        narrow_sources, WideLayout.learn(narrow_sources)
    ) | {(row[1], f"big_kind_{row[2]}"): 1 for row in rows[:3]}
    for _, customer, kind, *amounts in rows:
        for name, amount in zip(measure_names, amounts):
            if amount:
                key = customer, f"big_{name}_kind_{kind}"
                expected[key] = expected.get(key, 0) + amount
    layout = WideLayout.learn(sources)
    assert collect_feature_values(sources, layout) == expected
    assert len(wide.cell_aggregates(layout)) == 1 + wide.PAGE_SIZE


def test_column_roles_are_inferred_from_names_and_types(table):
    df = table(
        "No int, City string, ` Payer_CusNo ` bigint, Branch int, Paid boolean, Day date",
        [],
    )
    inferred = Source.infer("s", df, "No", categories=["BRANCH"])
    assert (inferred.key, inferred.dimensions, inferred.measures) == (
        "payer_cusno",
        ["city", "branch"],
        ["paid"],
    )


def test_position_key_requires_opt_in(table):
    df = table("no int, day date", [(30, date(2024, 1, 1)), (-5, None), (7, None)])
    with pytest.raises(InputError, match="customer key"):
        Source.infer("s", df, "no")
    inferred = Source.infer("s", df, "no", position_key=True)
    assert_same_rows(
        inferred.rows.select("no", inferred.key), [(-5, 0), (7, 1), (30, 2)]
    )


def test_sensitive_columns_are_rejected_even_if_unused(table):
    df = table("no int, account bigint, Mobile string", [])
    with pytest.raises(SensitiveColumnError, match="mobile"):
        SourceTables(
            [Source.infer("s", df, "no", key="account", ignore=["mobile"])]
        ).refuse_sensitive_columns()
    cleaned = Source.infer("s", df, "no", key="account").without_sensitive_columns()
    SourceTables([cleaned]).refuse_sensitive_columns()
    assert (cleaned.rows.columns, cleaned.dimensions) == (["no", "account"], [])


def test_row_statistics_skip_missing_values_and_are_numerically_stable(table):
    df = table(
        "a double, b double, c boolean",
        [(1e12, 1e12 + 2, None), (NAN, None, True), (None, NAN, None)],
    )
    assert_same_rows(
        features.with_row_statistics(df, df.columns).select(*features.TOTALS),
        [
            (2e12 + 2, 1e12 + 1, 2**0.5, 1e12 + 2, 1e12),
            (1.0, 1.0, None, 1.0, 1.0),
            (0.0, None, None, None, None),
        ],
    )


def test_string_column_is_categorical_up_to_ten_distinct_values(spark):
    df = spark.range(30).selectExpr(
        "id",
        "string(id % 10) AS ten",
        "string(id % 11) AS eleven",
        "id AS code",
        "array(id) AS list",
    )
    assert_same_rows(
        features.feature_dictionary(df, ["code"]).select(
            "feature_name", "feature_type", "in_model"
        ),
        [
            ("id", "continuous", False),
            ("ten", "category", True),
            ("eleven", "text", False),
            ("code", "category", True),
            ("list", "other", False),
        ],
    )
