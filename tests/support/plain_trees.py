"""Brute-force reference implementation of Shapley values, enumerating all feature subsets."""

from itertools import combinations
from math import factorial

import numpy as np

from scoreloom.models.inputs import ModelInput, ModelInputs
from scoreloom.models.trees import Node, TreeModel


def build_model(trees, input_names, intercept: float = 0.0) -> TreeModel:
    """Build a tree model from nested tuples.

    A split is (input_index, threshold, left, right) and a leaf is (value, cover, weight).
    """
    nodes = []

    def add_node(tree_no: int, spec, is_root: bool) -> Node:
        if len(spec) == 3:
            leaf_no = sum(node.tree_no == tree_no and node.is_leaf for node in nodes)
            fields = (-1, -1, -1, 0.0, 0.0, spec[1], leaf_no, spec[0], spec[2])
        else:
            left = add_node(tree_no, spec[2], False)
            right = add_node(tree_no, spec[3], False)
            fields = (
                left.node_id,
                right.node_id,
                10 * spec[0],
                spec[1],
                1.5,
                left.cover + right.cover,
                -1,
                0.0,
                0.0,
            )
        nodes.append(Node(len(nodes), tree_no, is_root, *fields, intercept))
        return nodes[-1]

    for tree_no, tree in enumerate(trees):
        add_node(tree_no, tree, True)
    model_inputs = [
        ModelInput(
            10 * index,
            name.replace("=", "_"),
            "category" if "=" in name else "continuous",
            *name.partition("=")[::2]
        )
        for index, name in enumerate(input_names)
    ]
    return TreeModel(nodes, ModelInputs(model_inputs))


def _shapley_values(players, value_fn) -> dict:
    values = dict.fromkeys(players, 0.0)
    n = len(players)
    for size in range(n + 1):
        for coalition in combinations(players, size):
            coalition_value = value_fn(coalition)
            for player in players:
                is_member = player in coalition
                weight = (
                    factorial(size - is_member)
                    * factorial(n - size - 1 + is_member)
                    / factorial(n)
                )
                values[player] = (
                    values[player]
                    + (weight if is_member else -weight) * coalition_value
                )
    return values


def expected_value(model: TreeModel, row, coalition) -> float:
    """Return the expected sum of tree outputs with only the inputs in ``coalition`` fixed to the row's values."""
    nodes_by_id = {node.node_id: node for node in model.nodes}
    feature_nos = [model_input.feature_no for model_input in model.inputs.inputs]

    def evaluate_node(node: Node) -> float:
        if node.is_leaf:
            return node.leaf_value
        left = nodes_by_id[node.left_id]
        right = nodes_by_id[node.right_id]
        index = feature_nos.index(node.feature_no)
        if index in coalition:
            return evaluate_node(left if row[index] <= node.threshold else right)
        return (
            left.cover * evaluate_node(left) + right.cover * evaluate_node(right)
        ) / node.cover

    return sum(map(evaluate_node, model.roots))


def brute_force_shap_values(model: TreeModel, row) -> list[float]:
    """Compute one row's SHAP values over all input subsets. Only practical for models with few inputs."""
    return list(
        _shapley_values(
            range(len(row)), lambda coalition: expected_value(model, row, coalition)
        ).values()
    )


def leafwise_shap_values(model: TreeModel, inputs: np.ndarray) -> np.ndarray:
    """Compute SHAP values for many rows, relying only on the additivity of Shapley values across leaves."""
    shap_values = np.zeros(inputs.shape)
    for leaf in model.leaves:
        path_masks = [
            (inputs[:, step.place] <= step.threshold) == step.goes_left
            for step in leaf.path
        ]

        def evaluate_coalition(coalition):
            value = leaf.node.leaf_value
            for step, mask in zip(leaf.path, path_masks):
                value = value * (mask if step.place in coalition else step.share)
            return value

        for index, values in _shapley_values(
            sorted({step.place for step in leaf.path}), evaluate_coalition
        ).items():
            shap_values[:, index] += values
    return shap_values
