"""Boosted trees with a logistic regression on their leaves (He et al., ADKDD 2014), stored as a node table.

For a plain DataFrame, the trees are compiled to SQL expressions, so scoring is a projection in the JVM:
no shuffle, no Python worker, and the same code for batch and streaming. A wide table is scored directly
from its stored sparse vectors, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import MissingModelError
from scoreloom.functions.numbers import sigmoid
from scoreloom.functions.sql import array_literal, large_array, literal, quoted
from scoreloom.models.batches import from_matrix
from scoreloom.models.examples import SparseExamples, Table
from scoreloom.models.inputs import ModelInputs, category_text, number_values
from scoreloom.sources.tables import read_small_table, write_small_table
from scoreloom.workspace import run_concurrently

NODE_SCHEMA = (
    "node_id bigint, tree_no int, is_root boolean, left_id bigint, right_id bigint, feature_no bigint, "
    "threshold double, gain double, cover bigint, leaf_no int, leaf_value double, coefficient double, intercept double"
)


class Node(NamedTuple):
    """A split node, or a leaf if ``leaf_no >= 0``. ``cover`` is the number of training rows that reached it."""

    node_id: int
    tree_no: int
    is_root: bool
    left_id: int
    right_id: int
    feature_no: int
    threshold: float
    gain: float
    cover: int
    leaf_no: int
    leaf_value: float
    coefficient: float
    intercept: float

    @property
    def is_leaf(self) -> bool:
        return self.leaf_no >= 0


class PathStep(NamedTuple):
    """One split on a decision path, with the fraction of the node's training rows that took the same branch."""

    place: int
    threshold: float
    goes_left: bool
    share: float


class Leaf(NamedTuple):
    node: Node
    path: tuple[PathStep, ...]

    @property
    def name(self) -> str:
        return f"gbdt_leaf_{self.node.tree_no}_{self.node.leaf_no}"


class LeafAssignments(NamedTuple):
    """Rows with precomputed leaf ``positions``, accepted instead of a table wherever only leaves are needed."""

    rows: DataFrame

    def where(self, condition: str) -> LeafAssignments:
        return LeafAssignments(self.rows.where(condition))


class FlatTrees(NamedTuple):
    """Tree nodes as parallel arrays, for use on executors. Split nodes have position -1."""

    roots: np.ndarray
    positions: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def reach(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf position in each tree. Traversal is vectorized across rows and trees."""
        nodes = np.tile(self.roots, len(inputs))
        active = np.arange(len(nodes))
        while len(active := active[self.positions[nodes[active]] < 0]):
            split_nodes = nodes[active]
            goes_left = (
                inputs[active // len(self.roots), self.columns[split_nodes]]
                <= self.thresholds[split_nodes]
            )
            nodes[active] = np.where(
                goes_left, self.lefts[split_nodes], self.rights[split_nodes]
            )
        return (
            self.positions[nodes].astype(np.int32).reshape(len(inputs), len(self.roots))
        )


class TreeModel:
    """A GBDT + LR model. A leaf's *position* is its index in ``leaves``, ordered by tree and leaf number."""

    def __init__(self, nodes: Iterable[Node], inputs: ModelInputs):
        self.nodes, self.inputs = sorted(nodes), inputs
        self._by_id = {node.node_id: node for node in self.nodes}
        self._places = {
            entry.feature_no: idx for idx, entry in enumerate(inputs.inputs)
        }
        self.roots = sorted(
            (node for node in self.nodes if node.is_root), key=lambda node: node.tree_no
        )
        if not self.roots:
            raise MissingModelError("The model has no trees.")
        try:
            leaves = [leaf for root in self.roots for leaf in self._walk(root, ())]
        except KeyError as exc:
            raise MissingModelError(
                f"The trees refer to a node or feature {exc} that is not saved."
            ) from None
        self.leaves = sorted(
            leaves, key=lambda leaf: (leaf.node.tree_no, leaf.node.leaf_no)
        )
        self._positions = {
            leaf.node.node_id: position for position, leaf in enumerate(self.leaves)
        }
        self.used_places = sorted(
            {step.place for leaf in self.leaves for step in leaf.path}
        ) or [0]
        self.intercept = self.roots[0].intercept

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeModel:
        inputs, nodes = run_concurrently(
            spark,
            lambda: ModelInputs.load(spark, model_dir),
            lambda: read_small_table(
                spark, f"{model_dir}/model_nodes.parquet", NODE_SCHEMA
            ),
        )
        if not nodes:
            raise MissingModelError(
                f"No trees are saved in {model_dir}: model_nodes.parquet is absent or empty."
            )
        return cls((Node(*row) for row in nodes), inputs)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        summary = [
            (len(self.roots), len(self.leaves), len(self.inputs), self.intercept)
        ]
        summary_schema = "n_trees int, n_leaves int, n_inputs int, intercept double"
        run_concurrently(
            spark,
            lambda: self.inputs.save(spark, model_dir),
            lambda: write_small_table(
                spark, self.nodes, NODE_SCHEMA, f"{model_dir}/model_nodes.parquet"
            ),
            lambda: write_small_table(
                spark, summary, summary_schema, f"{model_dir}/model_summary.parquet"
            ),
        )

    def with_regression(
        self, intercept: float, coefficients: Sequence[float]
    ) -> TreeModel:
        """Return a copy of the model with the given intercept and one coefficient per leaf position."""
        weights = {
            leaf.node.node_id: float(weight)
            for leaf, weight in zip(self.leaves, coefficients, strict=True)
        }
        nodes = (
            node._replace(
                coefficient=weights.get(node.node_id, 0.0), intercept=intercept
            )
            for node in self.nodes
        )
        return TreeModel(nodes, self.inputs)

    def rules(self, leaf: Leaf) -> list[str]:
        """Return the split conditions on the path from the root to ``leaf``."""
        return [
            self.inputs[step.place].rule(step.threshold, step.goes_left)
            for step in leaf.path
        ]

    def reach(
        self, table: Table | LeafAssignments, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` and ``positions``, the leaf reached in each tree."""
        if isinstance(table, DataFrame):
            table = self._reach_in_sql(table, keep_cols)
        elif not isinstance(table, LeafAssignments):
            table = self.reach_sparse(table, keep_cols)
        return table.rows.selectExpr(*map(quoted, keep_cols), "positions")

    def reach_sparse(self, table: Table, keep_cols: Sequence[str]) -> LeafAssignments:
        """Assign leaves from each row's sparse inputs. The query plan is independent of tree size."""
        trees = self.flattened(self.used_places)
        examples = SparseExamples.of(
            table, self.inputs.only(self.used_places), keep_cols
        )
        return LeafAssignments(
            examples.compute_dense(
                "positions array<int>",
                lambda: lambda inputs: [from_matrix(trees.reach(inputs))],
            )
        )

    def flattened(self, input_indices: Sequence[int]) -> FlatTrees:
        """Flatten the trees for a matrix whose columns are ``input_indices``, which must include all used inputs."""
        index_by_id = {node.node_id: i for i, node in enumerate(self.nodes)}
        column_by_feature = {
            self.inputs[idx].feature_no: column
            for column, idx in enumerate(input_indices)
        }
        node_fields = zip(
            *(
                (
                    self._positions.get(node.node_id, -1),
                    column_by_feature.get(node.feature_no, 0),
                    node.threshold,
                    index_by_id.get(node.left_id, 0),
                    index_by_id.get(node.right_id, 0),
                )
                for node in self.nodes
            )
        )
        return FlatTrees(
            np.array([index_by_id[root.node_id] for root in self.roots]),
            *map(np.array, node_fields),
        )

    def of_leaves(self, values: Iterable[object], sql_type: str) -> str:
        """Build SQL that looks up each assigned leaf in ``values``, which must be ordered by leaf position."""
        return f"transform(positions, position -> {array_literal(values, sql_type)}[position])"

    def probability(self) -> str:
        """Build SQL that computes the logistic regression probability from ``positions``."""
        coefficients_sql = array_literal(
            (leaf.node.coefficient for leaf in self.leaves), "double"
        )
        sum_sql = f"aggregate(positions, 0D, (z, position) -> z + {coefficients_sql}[position])"
        return sigmoid(f"{literal(self.intercept)} + {sum_sql}")

    def score(
        self, table: Table | LeafAssignments, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the unrounded probability."""
        return self.reach(table, keep_cols).selectExpr(
            *map(quoted, keep_cols), f"{self.probability()} AS score"
        )

    def encode_leaves(
        self, table: Table | LeafAssignments, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Encode rows as sparse regression features: the leaf number, name and position for each tree."""
        return self.reach(table, keep_cols).selectExpr(
            *map(quoted, keep_cols),
            f"{self.of_leaves((leaf.node.leaf_no for leaf in self.leaves), 'int')} AS leaves",
            f"{self.of_leaves((leaf.name for leaf in self.leaves), 'string')} AS leaf_features",
            "positions",
        )

    def _walk(self, node: Node, path: tuple[PathStep, ...]) -> Iterator[Leaf]:
        if node.is_leaf:
            yield Leaf(node, path)
            return
        for child, goes_left in (
            (self._by_id[node.left_id], True),
            (self._by_id[node.right_id], False),
        ):
            step = PathStep(
                self._places[node.feature_no],
                node.threshold,
                goes_left,
                child.cover / node.cover,
            )
            yield from self._walk(child, (*path, step))

    def _reach_in_sql(self, df: DataFrame, keep_cols: Sequence[str]) -> LeafAssignments:
        """Assign leaves in SQL, preprocessing each split column once. One-hot splits compare the category directly.

        The single-element ``explode`` stops predicate pushdown from duplicating the tree expressions in later filters.
        """
        used_inputs = self.inputs.only(self.used_places).inputs
        numeric_exprs = iter(
            number_values(
                df, (entry.source_column for entry in used_inputs if not entry.is_flag)
            )
        )
        input_exprs = [
            (
                category_text(df, entry.source_column)
                if entry.is_flag
                else next(numeric_exprs)
            )
            for entry in used_inputs
        ]
        alias_by_expr = {expr: f"_x{i}" for i, expr in enumerate(input_exprs)}
        alias_by_feature = {
            entry.feature_no: alias_by_expr[expr]
            for entry, expr in zip(used_inputs, input_exprs)
        }
        return LeafAssignments(
            df.selectExpr(
                *map(quoted, keep_cols),
                *(f"{expr} AS {alias}" for expr, alias in alias_by_expr.items()),
            )
            .selectExpr(
                "*",
                f"{large_array([self._decide(root, alias_by_feature) for root in self.roots])} AS _reached",
            )
            .selectExpr(
                *map(quoted, keep_cols), "explode(array(_reached)) AS positions"
            )
        )

    def _decide(self, node: Node, alias_by_feature: Mapping[int, str]) -> str:
        if node.is_leaf:
            return str(self._positions[node.node_id])
        left, right = (
            self._decide(self._by_id[child_id], alias_by_feature)
            for child_id in (node.left_id, node.right_id)
        )
        entry = self.inputs[self._places[node.feature_no]]
        alias = alias_by_feature[node.feature_no]
        if not entry.is_flag:
            return f"if({alias} <= {literal(node.threshold)}, {left}, {right})"
        if 0 <= node.threshold < 1:
            return f"if({alias} != {literal(entry.category_value)}, {left}, {right})"
        return left if node.threshold >= 1 else right
