"""Tree model explanations: feature contributions, decision rules, feature importance and leaf reports.

Contributions (SHAP values) explain the trees' summed log-odds, not the regression's probability. They are
the only step here that runs outside the JVM; rule lookups, formatting and aggregation are Spark expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.numbers import safe_divide
from scoreloom.functions.sql import (
    array_literal,
    literal,
    aliased_columns,
    quoted,
    window,
)
from scoreloom.models.batches import from_matrix
from scoreloom.models.examples import SparseExamples, Table, get_table_rows
from scoreloom.models.shapley import Explainer, LeafGame
from scoreloom.models.trees import Leaf, LeafAssignments, TreeModel
from scoreloom.operators.metrics import band
from scoreloom.sources.tables import create_local_table

SEPARATOR = "; "
PROBABILITY_DIGITS = 4
RULE_SCHEMA = "tree_no int, leaf_no int, step_no int, feature_name string, rule string"


def _build_leaf_game(leaf: Leaf, column_by_input: dict[int, int]) -> LeafGame:
    """Build a leaf's Shapley game, merging splits on the same feature because each feature is one player."""
    players = {}
    for step in leaf.path:
        lower, upper, share = players.get(step.place, (-math.inf, math.inf, 1.0))
        bounds = (
            (lower, min(upper, step.threshold))
            if step.goes_left
            else (max(lower, step.threshold), upper)
        )
        players[step.place] = (*bounds, share * step.share)
    lower_bounds, upper_bounds, shares = (
        [player[i] for player in players.values()] for i in range(3)
    )
    return LeafGame(
        leaf.node.leaf_value,
        [column_by_input[idx] for idx in players],
        lower_bounds,
        upper_bounds,
        shares,
    )


def base_value(model: TreeModel) -> float:
    """Return the SHAP base value: the expected log-odds when no feature values are known."""
    return math.fsum(
        leaf.node.leaf_value * math.prod(step.share for step in leaf.path)
        for leaf in model.leaves
    )


def _build_leaf_games(model: TreeModel, input_indices: Sequence[int]) -> list[LeafGame]:
    column_by_input = {idx: column for column, idx in enumerate(input_indices)}
    return [_build_leaf_game(leaf, column_by_input) for leaf in model.leaves]


def _with_contributions(
    model: TreeModel,
    table: Table,
    keep_cols: Sequence[str],
    input_indices: Sequence[int],
) -> DataFrame:
    """Return ``keep_cols`` plus the ``inputs`` and ``contributions`` arrays for ``input_indices``.

    ``input_indices`` must include every input that the trees use.
    """
    games = _build_leaf_games(model, input_indices)

    def init_task() -> Callable[[np.ndarray], list[pa.Array]]:
        explainer = Explainer(games)
        return lambda inputs: [
            from_matrix(inputs),
            from_matrix(explainer.contributions(inputs)),
        ]

    examples = SparseExamples.of(table, model.inputs.only(input_indices), keep_cols)
    return examples.compute_dense(
        "inputs array<double>, contributions array<double>", init_task
    )


def _with_top_contributions(
    model: TreeModel, table: Table, keep_cols: Sequence[str], top_k: int
) -> DataFrame:
    """Return ``keep_cols``, ``positions``, and the ``places`` and ``contributions`` of the ``top_k`` inputs.

    Inputs are ranked by absolute contribution, with ties broken by lowest index. Unused inputs all
    contribute 0, so only those among the first ``top_k`` inputs can appear.
    """
    input_indices = sorted({*model.used_places, *range(min(top_k, len(model.inputs)))})
    games = _build_leaf_games(model, input_indices)
    trees = model.flattened(input_indices)

    def compute_top_contributions(
        explainer: Explainer, inputs: np.ndarray
    ) -> list[pa.Array]:
        shap_values = explainer.contributions(inputs)
        top_cols = np.argsort(-np.abs(shap_values), axis=1, kind="stable")[:, :top_k]
        outputs = (
            trees.reach(inputs),
            np.array(input_indices, np.int32)[top_cols],
            np.take_along_axis(shap_values, top_cols, axis=1),
        )
        return list(map(from_matrix, outputs))

    return SparseExamples.of(
        table, model.inputs.only(input_indices), keep_cols
    ).compute_dense(
        "positions array<int>, places array<int>, contributions array<double>",
        lambda: partial(compute_top_contributions, Explainer(games)),
    )


def _feature_name_sql(model: TreeModel, index_sql: str) -> str:
    return f"{array_literal((entry.feature_name for entry in model.inputs.inputs), 'string')}[{index_sql}]"


def _leaves_of_first_trees(model: TreeModel, n_trees: int) -> list[Leaf]:
    last_tree_no = model.roots[:n_trees][-1].tree_no
    return [leaf for leaf in model.leaves if leaf.node.tree_no <= last_tree_no]


def _leading_rules(
    model: TreeModel, max_rules: int, n_trees: int = 3, rules_per_tree: int = 3
) -> str:
    """Build SQL that uses ``positions`` to look up the first distinct rules near the roots of the first trees."""
    rules_sql = array_literal(
        (
            model.rules(leaf)[:rules_per_tree]
            for leaf in _leaves_of_first_trees(model, n_trees)
        ),
        "array<string>",
    )
    path_rules_sql = f"flatten(transform(slice(positions, 1, {n_trees}), position -> {rules_sql}[position]))"
    return f"slice(array_distinct({path_rules_sql}), 1, {max_rules})"


def feature_contributions(
    model: TreeModel, table: Table, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per example and input. An example's contributions and ``base_value`` sum to its log-odds."""
    contributions_df = _with_contributions(
        model, table, keep_cols, range(len(model.inputs))
    )
    return contributions_df.selectExpr(
        "*", "posexplode_outer(contributions) AS (_place, contribution)"
    ).selectExpr(
        *map(quoted, keep_cols),
        f"{_feature_name_sql(model, '_place')} AS feature_name",
        "contribution",
        f"{literal(base_value(model))} AS base_value",
    )


def explain_scores(
    model: TreeModel, table: Table, keep_cols: Sequence[str], top_k: int = 3
) -> DataFrame:
    """Return ``keep_cols``, ``score``, and human-readable ``top_features`` and ``top_rules`` strings."""
    features_sql = f"zip_with(places, contributions, (p, c) -> format_string('%s(%+.3f)', {_feature_name_sql(model, 'p')}, c))"
    return _with_top_contributions(model, table, keep_cols, top_k).selectExpr(
        *map(quoted, keep_cols),
        f"{model.probability()} AS score",
        f"array_join({features_sql}, '{SEPARATOR}') AS top_features",
        f"array_join({_leading_rules(model, top_k)}, '{SEPARATOR}') AS top_rules",
    )


def top_rules(
    model: TreeModel, table: Table, keep_cols: Sequence[str], max_rules: int = 5
) -> DataFrame:
    """Return each row's leading decision rules, numbered from 1."""
    rules_df = model.reach(table, keep_cols).selectExpr(
        *map(quoted, keep_cols), f"posexplode({_leading_rules(model, max_rules)})"
    )
    return rules_df.selectExpr(
        *map(quoted, keep_cols), "pos + 1 AS rule_no", "col AS rule"
    )


def feature_linked_rules(
    model: TreeModel,
    table: Table,
    keep_cols: Sequence[str],
    max_rules: int = 5,
    n_features: int = 5,
    n_trees: int = 10,
) -> DataFrame:
    """Return the first distinct rules on each row's decision paths that split on one of its top features."""
    rule_ids, paths = {}, []
    for leaf in _leaves_of_first_trees(model, n_trees):
        steps = zip(model.rules(leaf), leaf.path)
        paths.append(
            [
                rule_ids.setdefault((rule, step.place), len(rule_ids))
                for rule, step in steps
            ]
        )
    rules_sql = array_literal((rule for rule, _ in rule_ids), "string")
    input_indices_sql = array_literal((idx for _, idx in rule_ids), "int")

    path_sql = f"{array_literal(paths, 'array<int>')}[position]"
    matched_ids_sql = f"array_distinct(flatten(transform(slice(positions, 1, {n_trees}), position -> {path_sql})))"
    linked_ids_sql = f"slice(filter({matched_ids_sql}, no -> array_contains(places, {input_indices_sql}[no])), 1, {max_rules})"
    return (
        _with_top_contributions(model, table, keep_cols, n_features)
        .selectExpr("*", f"posexplode({linked_ids_sql})")
        .selectExpr(
            *map(quoted, keep_cols),
            "pos + 1 AS rule_no",
            f"{rules_sql}[col] AS rule",
            f"{_feature_name_sql(model, f'{input_indices_sql}[col]')} AS feature_name",
            f"element_at(contributions, int(array_position(places, {input_indices_sql}[col]))) AS contribution",
        )
    )


def top_features_by_band(model: TreeModel, table: Table, top_k: int = 3) -> DataFrame:
    """Return, per score band, how often each feature is in a row's ``top_k`` and its mean contribution when it is."""
    band_sql = band(f"round({model.probability()}, {PROBABILITY_DIGITS})")
    counts_df = (
        _with_top_contributions(model, table, [], top_k)
        .selectExpr(f"{band_sql} AS band", "places", "contributions")
        .selectExpr("*", "posexplode_outer(places) AS (pos, place)")
        .groupBy(
            "band", *aliased_columns(feature_name=_feature_name_sql(model, "place"))
        )
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_first="count_if(pos = 0)",
                mean_contribution="avg(contributions[pos])",
            )
        )
    )
    # Every row has exactly one top-ranked feature, so summing n_first gives the band's row count.
    row_share_sql = f"n_rows / sum(n_first) {window(['band'])} AS row_share"
    return counts_df.selectExpr(
        "band", "feature_name", "n_rows", "n_first", row_share_sql, "mean_contribution"
    )


def feature_importance(model: TreeModel, table: Table) -> DataFrame:
    """Return each input's total gain, split count and direction of contribution over ``table``."""
    gains_by_feature = {entry.feature_no: [] for entry in model.inputs.inputs}
    for node in model.nodes:
        if not node.is_leaf:
            gains_by_feature[node.feature_no].append(node.gain)
    totals = [
        (idx, math.fsum(gains), len(gains))
        for idx, gains in enumerate(gains_by_feature.values())
    ]
    ranked = enumerate(sorted(totals, key=lambda total: -total[1]), 1)
    importance_df = create_local_table(
        get_table_rows(table).sparkSession,
        [
            (idx, model.inputs[idx].feature_name, gain, n_splits, rank)
            for rank, (idx, gain, n_splits) in ranked
        ],
        "place int, feature_name string, gain_importance double, split_importance int, gain_rank int",
    )

    input_indices = model.used_places
    has_variance = "min(col.inputs) < max(col.inputs) AND min(col.contributions) < max(col.contributions)"
    stddev_product = "stddev_pop(col.inputs) * stddev_pop(col.contributions)"
    effects_df = (
        _with_contributions(model, table, [], input_indices)
        .selectExpr("posexplode(arrays_zip(inputs, contributions))")
        .groupBy(*aliased_columns(place=f"{array_literal(input_indices, 'int')}[pos]"))
        .agg(
            *aliased_columns(
                mean="avg(col.contributions)",
                correlation=f"if({has_variance}, try_divide(covar_pop(col.inputs, col.contributions), {stddev_product}), NULL)",
            )
        )
    )
    return importance_df.join(effects_df, "place", "left").selectExpr(
        *importance_df.columns[1:],
        "coalesce(mean, 0D) AS mean_contribution",
        "if(mean > 0, 'Positive', 'Negative') AS impact_direction",
        "correlation",
    )


def _rule_rows(model: TreeModel, leaf: Leaf) -> Iterator[tuple]:
    for step_no, (step, rule) in enumerate(zip(leaf.path, model.rules(leaf)), 1):
        yield leaf.node.tree_no, leaf.node.leaf_no, step_no, model.inputs[
            step.place
        ].feature_name, rule


def leaf_rules(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return the split conditions on every root-to-leaf path, one row per step."""
    return create_local_table(
        spark,
        (rule for leaf in model.leaves for rule in _rule_rows(model, leaf)),
        RULE_SCHEMA,
    )


def leaf_counts(model: TreeModel, labelled_table: Table | LeafAssignments) -> DataFrame:
    """Return ``(position, n_rows, positives)`` for each leaf reached by a row of ``labelled_table``."""
    assignments_df = model.reach(labelled_table, ["label"]).selectExpr(
        "label", "explode_outer(positions) AS position"
    )
    return assignments_df.groupBy("position").agg(
        *aliased_columns(n_rows="count(*)", positives="count_if(label = 1)")
    )


def rule_coverage(
    model: TreeModel, labelled_table: Table | LeafAssignments
) -> DataFrame:
    """Return ``leaf_rules`` with the count and positive rate of rows matching the path up to each step.

    Only leaf counts are computed from the data; each step's count is the sum over its descendant leaves.
    """
    leaf_counts_df = leaf_counts(model, labelled_table)
    n_rows = Counter()
    positives = Counter()
    for leaf_stats in leaf_counts_df.collect():
        node, path = model.leaves[leaf_stats.position]
        for step_no in range(1, len(path) + 1):
            n_rows[node.tree_no, path[:step_no]] += leaf_stats.n_rows
            positives[node.tree_no, path[:step_no]] += leaf_stats.positives
    rows = [
        (
            *rule,
            *(
                counts[leaf.node.tree_no, leaf.path[:step_no]]
                for counts in (n_rows, positives)
            ),
        )
        for leaf in model.leaves
        for step_no, rule in enumerate(_rule_rows(model, leaf), 1)
    ]
    steps_df = create_local_table(
        leaf_counts_df.sparkSession,
        rows,
        f"{RULE_SCHEMA}, n_rows bigint, positives bigint",
    )
    return steps_df.selectExpr(
        "* EXCEPT (positives)",
        f"{safe_divide('positives', 'n_rows', None)} AS positive_rate",
    )


def leaf_report(
    model: TreeModel, labelled_table: Table | LeafAssignments, top_k: int = 5
) -> DataFrame:
    """Rank all leaves by absolute coefficient, with row counts, positive rates and rules for the ``top_k`` leaves."""
    ranked_leaves = sorted(
        enumerate(model.leaves), key=lambda item: -abs(item[1].node.coefficient)
    )
    leaf_counts_df = leaf_counts(model, labelled_table)
    leaves_df = create_local_table(
        leaf_counts_df.sparkSession,
        [
            (
                position,
                leaf.name,
                leaf.node.coefficient,
                rank,
                SEPARATOR.join(model.rules(leaf)),
            )
            for rank, (position, leaf) in enumerate(ranked_leaves, 1)
        ],
        "position int, leaf_feature string, coefficient double, weight_rank int, rules string",
    )
    return leaves_df.join(leaf_counts_df, "position", "left").selectExpr(
        "leaf_feature",
        "coefficient",
        "weight_rank",
        f"if(weight_rank <= {top_k}, rules, NULL) AS rules",
        "coalesce(n_rows, 0) AS n_rows",
        f"{safe_divide('positives', 'n_rows', None)} AS positive_rate",
    )
