import random

import pytest
from scoreloom.operators import metrics
from tests.support import plain_metrics
from tests.support.compare import assert_same_rows

SCHEMA = "grp string, label int, score double"
SCORES = [
    ("A", 1, 0.9),
    ("A", 1, 0.6),
    ("A", 0, 0.6),
    ("A", 0, 0.2),
    ("B", 1, 0.8),
    ("B", 1, 0.4),
    ("B", 0, 0.5),
    ("B", 0, 0.1),
]
INVALID_SCORES = [
    ("A", None, 0.5),
    ("A", 2, 0.5),
    ("A", 1, None),
    ("A", 1, float("nan")),
    ("A", 0, 1.5),
    ("A", 0, -0.1),
]


def test_metrics_match_hand_computed_values(table):
    assert_same_rows(
        metrics.evaluate(table(SCHEMA, SCORES + INVALID_SCORES), []),
        [(8, 4, 0.461695, 0.84375, 0.5)],
        1e-6,
    )


def test_auc_is_null_for_single_class_group(table):
    df = table(SCHEMA, [(None, 0, 1.0), (None, 0, 0.0)])
    assert_same_rows(
        metrics.evaluate(df, ["grp"]), [(None, 2, 0, 17.269788, None, None)], 1e-6
    )
    assert_same_rows(
        metrics.roc_curve(df, ["grp"]),
        [
            (None, 0, None, 0.0, None),
            (None, 1, 1.0, 0.5, None),
            (None, 2, 0.0, 1.0, None),
        ],
    )
    assert metrics.evaluate(table(SCHEMA, INVALID_SCORES), ["grp"]).count() == 0


def test_exact_and_approximate_auc_ks_on_tied_and_clustered_scores(table):
    rng = random.Random(5)
    transforms = {
        "tied": lambda x: round(x, 1),
        "crowded": lambda x: 0.5 + x * 1e-9,
        "constant": lambda x: 0.3,
    }
    labels = [int(rng.random() < 0.3) for _ in range(4000)]
    scores = {
        name: [transform(rng.betavariate(2 + label, 3)) for label in labels]
        for name, transform in transforms.items()
    }
    df = table(
        SCHEMA,
        [
            (name, *pair)
            for name, group_scores in scores.items()
            for pair in zip(labels, group_scores)
        ],
    )
    expected = [
        (
            name,
            plain_metrics.auc(labels, group_scores),
            plain_metrics.ks(labels, group_scores),
        )
        for name, group_scores in scores.items()
    ]
    assert_same_rows(metrics.evaluate(df, ["grp"]).select("grp", "auc", "ks"), expected)
    assert_same_rows(
        metrics.estimate_auc_ks(df, ["grp"]).select(
            "grp", "auc_estimate", "ks_estimate"
        ),
        expected,
        0.002,
    )


def test_score_bands_include_lower_bound(table):
    bands_df = metrics.score_bands(
        table(SCHEMA, [("A", None, 0.0), ("A", 1, 0.3), ("A", 0, 0.7), ("A", 1, 1.0)]),
        ["grp"],
    )
    assert_same_rows(
        bands_df.select("band", "n_rows", "share", "positive_rate"),
        [
            ("low", 1, 0.25, None),
            ("medium", 1, 0.25, 1.0),
            ("high", 2, 0.5, 0.5),
            ("all", 4, 1.0, 2 / 3),
        ],
    )
