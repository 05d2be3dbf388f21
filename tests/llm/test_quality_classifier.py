import math

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import quality_classifier
from scoreloom.llm.forest import ForestSettings, fit_forest
from scoreloom.llm.quality_classifier import (
    STATISTICS,
    fit_quality_classifier,
    score_quality,
    text_statistics,
)
from tests.llm.plain import collect_sorted, generate_prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_first_tree_takes_newton_step_with_shrinkage_at_best_split():
    values = np.array([[5.0, 1], [5, 2], [5, 4], [5, 8]])
    labels = np.array([0.0, 0, 1, 1])
    forest = fit_forest(values, labels, ForestSettings(n_trees=1, depth=1))
    assert (forest.prior, forest.features.tolist(), forest.thresholds.tolist()) == (
        0,
        [[1]],
        [[3]],
    )
    assert forest.leaves[0] == pytest.approx([-0.1 / 1.5, 0.1 / 1.5])


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    values = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > -0.2)).astype(float)
    forest = fit_forest(
        values[:2000], labels[:2000], ForestSettings(n_trees=30, depth=3)
    )
    predicted = forest.probability(values[2000:])
    assert np.mean((predicted >= 0.5) == labels[2000:]) > 0.98
    for row, probability in zip(values[2000:2020], predicted):
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (1 if row[features[node]] <= thresholds[node] else 2)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_text_statistics_for_short_and_empty_text():
    stats, empty_stats = text_statistics(
        pa.array(["Go go go 12\nGo go go 12\nStop.", ""])
    )
    expected = {
        "upper_case_share": 3 / 29,
        "digit_share": 4 / 29,
        "n_words": 9,
        "mean_word_length": 21 / 9,
        "letterless_word_share": 2 / 9,
        "distinct_word_share": 4 / 9,
        "top_word_share": 4 / 9,
        "doubled_word_share": 2 / 9,
        "repeated_pair_share": 8 / 9,
        "repeated_passage_share": 0,
        "words_per_line": 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    actual = dict(zip(STATISTICS, stats, strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected
    ) and not empty_stats.any()


def test_classifies_held_out_junk_and_prose(corpus, table):
    # Every third text is deliberately corrupted.
    texts = [
        generate_prose(i, 20 + i).replace(" ", " " if i % 3 else "$$$ ")
        for i in range(90)
    ]
    labels = table(LABEL_SCHEMA, [(i, int(i % 3 > 0)) for i in range(60)])
    forest = fit_quality_classifier(corpus(texts), labels)
    *rows, long_row, null_row, empty_row = collect_sorted(
        score_quality(
            corpus([*texts[60:], generate_prose(0, 300_000), None, ""]), forest
        )
    )
    assert [row.predicted for row in rows] == [0, 1, 1] * 10
    assert long_row.predicted == 1 and 0 < null_row.score == empty_row.score < 1


def test_collects_only_bounded_sample_of_valid_labels(table, monkeypatch):
    captured_labels = []
    monkeypatch.setattr(
        quality_classifier,
        "fit_forest",
        lambda values, labels, settings: captured_labels.append(sorted(labels)),
    )
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None), (None, "e")]
    docs = table("doc_id bigint, text string", rows)
    labels = table(
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 1), (None, 1)],
    )
    fit_quality_classifier(docs, labels)
    fit_quality_classifier(docs, labels, max_training_rows=2)
    assert captured_labels[0] == [0, 1, 1] and len(captured_labels[1]) == 2


def test_score_defaults_to_half_without_labels(corpus, table):
    docs = corpus(["Some text."])
    row = score_quality(
        docs, fit_quality_classifier(docs, table(LABEL_SCHEMA, []))
    ).first()
    assert (row.score, row.predicted) == (0.5, 1)


@pytest.mark.parametrize("seed", range(5))
def test_split_maximizes_gain_over_all_features_and_thresholds(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 60, (300, 4)).astype(float)
    labels = (values @ rng.normal(size=4) % 90 < 45).astype(float)
    base_rate = (labels.sum() + 1) / 302

    def compute_gain(mask):
        return (base_rate - labels[mask]).sum() ** 2 / (
            mask.sum() * base_rate * (1 - base_rate) + 1
        )

    split_masks = [
        feature <= threshold
        for feature in values.T
        for threshold in np.unique(feature)[:-1]
    ]
    forest = fit_forest(values, labels, ForestSettings(n_trees=1, depth=1))
    chosen_mask = values[:, forest.features[0, 0]] <= forest.thresholds[0, 0]
    assert compute_gain(chosen_mask) + compute_gain(~chosen_mask) == pytest.approx(
        max(compute_gain(mask) + compute_gain(~mask) for mask in split_masks)
    )
