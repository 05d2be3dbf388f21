"""Check explanation queries on the saved tree model against Shapley values computed from the definition."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from scoreloom.models.trees import TreeModel
from scoreloom.queries import scoring
from scoreloom.queries.bank_sql import SAVED_TREES
from tests.support import plain_trees
from tests.support.compare import assert_same_rows
from tests.support.duck import connect


@pytest.fixture(scope="module")
def model(spark, dirty_dir):
    return TreeModel.load(spark, dirty_dir)


@pytest.fixture(scope="module")
def names(model):
    return [feature.feature_name for feature in model.inputs.inputs]


@pytest.fixture(scope="module")
def rows(model, dirty_dir):
    scored_rows = connect(dirty_dir).sql(f"""
        WITH RECURSIVE {SAVED_TREES}
        SELECT row_no, id, folder, round(score, 4) AS probability, x, paths, positions FROM scored
        JOIN (SELECT row_no, list(x ORDER BY feature_no) AS x FROM inputs GROUP BY row_no) USING (row_no)
        JOIN (SELECT row_no, list(rules ORDER BY tree_no) AS paths, list(position ORDER BY tree_no) AS positions
              FROM reached GROUP BY row_no) USING (row_no)""")
    scored_rows = [
        SimpleNamespace(**row) for row in scored_rows.to_arrow_table().to_pylist()
    ]
    for row, shap_values in zip(
        scored_rows,
        plain_trees.leafwise_shap_values(
            model, np.array([row.x for row in scored_rows])
        ),
    ):
        row.contributions = shap_values.tolist()
        row.strongest = sorted(
            range(len(shap_values)),
            key=lambda feature_idx: -abs(shap_values[feature_idx]),
        )
    return scored_rows


@pytest.fixture(scope="module")
def new_rows(rows):
    return [row for row in rows if row.folder == "predict"]


def test_feature_contributions(spark, dirty_dir, model, names, new_rows):
    base_value = plain_trees.expected_value(model, None, ())
    expected = [
        (row.row_no, *pair, base_value)
        for row in new_rows
        for pair in zip(names, row.contributions)
    ]
    assert_same_rows(scoring.feature_contributions(spark, dirty_dir), expected)
    for row in new_rows:
        assert base_value + sum(row.contributions) == pytest.approx(
            sum(model.leaves[leaf_idx].node.leaf_value for leaf_idx in row.positions)
        )


def test_explained_scoring(spark, dirty_dir, names, new_rows):
    expected = []
    for row in new_rows:
        features = [
            f"{names[feature_idx]}({row.contributions[feature_idx]:+.3f})"
            for feature_idx in row.strongest[:3]
        ]
        rules = list(
            dict.fromkeys(rule for path in row.paths[:3] for rule in path[:3])
        )[:3]
        expected.append(
            (row.row_no, row.id, row.probability, "; ".join(features), "; ".join(rules))
        )
    assert_same_rows(scoring.explained_scoring(spark, dirty_dir), expected)


def test_feature_linked_rules(spark, dirty_dir, model, names, new_rows):
    expected = []
    for row in new_rows:
        feature_by_rule = {}
        for rules, leaf_idx in zip(row.paths[:10], row.positions):
            steps = zip(rules, model.leaves[leaf_idx].path)
            feature_by_rule |= {
                rule: step.place
                for rule, step in steps
                if step.place in row.strongest[:5]
            }
        for rule_no, (rule, feature_idx) in enumerate(
            list(feature_by_rule.items())[:5], 1
        ):
            expected.append(
                (
                    row.row_no,
                    rule_no,
                    rule,
                    names[feature_idx],
                    row.contributions[feature_idx],
                )
            )
    assert_same_rows(scoring.feature_linked_rules(spark, dirty_dir), expected)


def test_strongest_features_by_band(spark, dirty_dir, names, new_rows):
    band_sizes = Counter()
    top_feature_counts = Counter()
    contributions = defaultdict(list)
    for row in new_rows:
        band = (
            "low"
            if row.probability < 0.3
            else "medium" if row.probability < 0.7 else "high"
        )
        band_sizes[band] += 1
        top_feature_counts[band, row.strongest[0]] += 1
        for feature_idx in row.strongest[:3]:
            contributions[band, feature_idx].append(row.contributions[feature_idx])
    assert_same_rows(
        scoring.strongest_features_by_band(spark, dirty_dir),
        [
            (
                band,
                names[feature_idx],
                len(values),
                top_feature_counts[band, feature_idx],
                len(values) / band_sizes[band],
                sum(values) / len(values),
            )
            for (band, feature_idx), values in contributions.items()
        ],
    )


def test_feature_importance(spark, dirty_dir, model, names, rows):
    train_rows = [row for row in rows if row.folder == "train"]
    inputs = np.array([row.x for row in train_rows]).T
    contributions = np.array([row.contributions for row in train_rows]).T
    gains = [
        [
            node.gain
            for node in model.nodes
            if not node.is_leaf and node.feature_no == feature.feature_no
        ]
        for feature in model.inputs.inputs
    ]
    expected = []
    for rank, feature_idx in enumerate(
        sorted(range(len(names)), key=lambda feature_idx: -sum(gains[feature_idx])), 1
    ):
        x = inputs[feature_idx]
        y = contributions[feature_idx]
        mean = float(contributions[feature_idx].mean())
        correlation = (
            float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None
        )
        direction = "Positive" if mean > 0 else "Negative"
        expected.append(
            (
                names[feature_idx],
                float(sum(gains[feature_idx])),
                len(gains[feature_idx]),
                rank,
                mean,
                direction,
                correlation,
            )
        )
    assert_same_rows(scoring.feature_importance(spark, dirty_dir), expected)
