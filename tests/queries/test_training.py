"""Tests for the sampling and training queries at full settings: exact split sizes and holdout accuracy."""

import re
from collections import Counter

import numpy as np
import pytest

from scoreloom.queries import labelling
from scoreloom.workspace import run_concurrently
from tests.support.duck import connect
from tests.support.plain_metrics import auc


@pytest.fixture(scope="module")
def labels(dirty_dir):
    return dict(
        connect(dirty_dir)
        .sql("SELECT row_no, label FROM feature_rows WHERE folder = 'train'")
        .fetchall()
    )


@pytest.fixture(scope="module")
def usable(labels):
    return {row_no: label for row_no, label in labels.items() if label in (0, 1)}


def assert_three_way_split(rows):
    for label in (0, 1):
        sizes = Counter(row.split_name for row in rows if row.label == label)
        n_holdout = (2 * sizes.total() + 5) // 10
        n_validation = (3 * (sizes.total() - n_holdout) + 5) // 10
        assert sizes == {
            "holdout": n_holdout,
            "validation": n_validation,
            "train": sizes.total() - n_holdout - n_validation,
        }


def compute_split_auc(rows, split_name: str) -> float:
    assert all(0 <= row.probability <= 1 for row in rows)
    return auc(
        *zip(
            *(
                (row.label, row.probability)
                for row in rows
                if row.split_name == split_name
            )
        )
    )


def assert_early_stopping(history, loss_col: str, patience: int, max_iterations: int):
    best = min(history, key=lambda row: row[loss_col])
    assert [row[0] for row in history] == list(
        range(1, min(best[0] + patience, max_iterations) + 1)
    )
    assert [row for row in history if row.is_best] == [best]
    assert history[-1].train_loss < history[0].train_loss
    return best


def test_stratified_split(spark, dirty_dir, usable):
    rows = labelling.stratified_split(spark, dirty_dir).collect()
    assert sorted((row.row_no, row.label) for row in rows) == sorted(usable.items())
    assert_three_way_split(rows)


def test_balance_classes(spark, dirty_dir, labels, usable):
    rows = labelling.balance_classes(spark, dirty_dir).collect()
    n_positives = sum(usable.values())
    assert sorted(row.row_no for row in rows) == sorted(labels)
    assert Counter(row.label for row in rows if row.kept) == {
        0: n_positives,
        1: n_positives,
    }
    assert sorted(row.shuffle_no for row in rows if row.kept) == list(
        range(1, 2 * n_positives + 1)
    )
