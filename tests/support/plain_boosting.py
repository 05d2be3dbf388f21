"""Validate best-first boosted trees by replaying them on their training data with an exhaustive split search."""

from itertools import groupby

import numpy as np
import pytest


def _best_gain(columns, indices, gradients, hessians) -> float:
    best_gain = 0.0
    for values in columns:
        order = indices[np.argsort(values[indices])]
        left_g = gradients[order].cumsum()
        left_h = hessians[order].cumsum()
        left_n = np.arange(1, len(indices) + 1)
        g, h = left_g[-1], left_h[-1]
        is_valid = (np.diff(values[order], append=np.inf) > 0) & (
            np.minimum(left_n, len(indices) - left_n) >= 10
        )
        is_valid &= np.minimum(left_h, h - left_h) >= 0.1
        left_g = left_g[is_valid]
        left_h = left_h[is_valid]
        best_gain = np.max(
            left_g**2 / left_h + (g - left_g) ** 2 / (h - left_h) - g**2 / h,
            initial=best_gain,
        )
    return best_gain


def replay_trees(
    nodes,
    columns: dict[str, np.ndarray],
    labels: np.ndarray,
    search_slice: slice = slice(None),
) -> list:
    """Recompute every cover, gain and leaf value and assert that it matches ``nodes``.

    Return one tuple per tree in ``search_slice``: the actual gain of each split, the best gain available
    across all leaves and thresholds at each step, and the best gain remaining after the last split.
    """
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    results = []
    trees = [
        list(tree_nodes)
        for _, tree_nodes in groupby(sorted(nodes), lambda node: node.tree_no)
    ]
    for tree in trees:
        probabilities = 1 / (1 + np.exp(-log_odds))
        g, h, indices_by_node = (
            probabilities - labels,
            probabilities * (1 - probabilities),
            {0: np.arange(len(labels))},
        )
        splits = sorted(
            (node for node in tree if node.left_no), key=lambda node: node.left_no
        )
        assert [node.left_no for node in splits] == list(range(1, len(tree), 2))
        assert [node.node_no for node in tree] == list(range(len(tree)))
        for node in splits:
            indices = indices_by_node[node.node_no]
            left_mask = columns[node.feature_name][indices] <= node.threshold
            indices_by_node[node.left_no], indices_by_node[node.left_no + 1] = (
                indices[left_mask],
                indices[~left_mask],
            )
            left_score, right_score, parent_score = (
                g[idx].sum() ** 2 / h[idx].sum()
                for idx in (indices[left_mask], indices[~left_mask], indices)
            )
            assert (
                node.gain
                == pytest.approx(
                    left_score + right_score - parent_score, rel=1e-8, abs=1e-10
                )
                and node.gain > 0
            )
            assert node.feature_name in tree[0].offered and node.leaf_value is None
        for node in tree:
            indices = indices_by_node[node.node_no]
            assert node.cover == len(indices) >= 10 and h[indices].sum() >= 0.1
            if not node.left_no:
                assert node.leaf_value == pytest.approx(
                    -0.05 * g[indices].sum() / h[indices].sum(), rel=1e-9, abs=1e-12
                )
                log_odds[indices] += node.leaf_value

        if tree in trees[search_slice]:
            best_node_gains = [
                _best_gain(map(columns.get, tree[0].offered), indices_by_node[i], g, h)
                for i in range(len(tree))
            ]
            best_step_gains = [
                max(
                    best_node_gains[i]
                    for i in range(2 * step + 1)
                    if i not in [node.node_no for node in splits[:step]]
                )
                for step in range(len(splits) + 1)
            ]
            results.append(
                (
                    [node.gain for node in splits],
                    best_step_gains[:-1],
                    best_step_gains[-1],
                )
            )
    return results
