"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges(low, high)``. A component's root is its smallest node.

    ``low`` must be less than ``high``. Even a chain converges in a logarithmic number of steps. Adjacency lists
    are never collected: the minimum neighbour is aggregated map-side and joined back with a salted join. Every
    step is materialized, so losing an executor only requires recomputing the current step.
    """
    steps = cycle((_small_star, _large_star))
    while True:
        parents = LookupTable(_find_parents(edges), ["node"])
        if parents.table.where("NOT is_leaf").isEmpty():
            return parents.table.selectExpr("node", "parent AS root")
        edges = materialize(next(steps)(edges, parents).distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour, if smaller than the node, and flag nodes with no other as leaves."""
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min("neighbour").alias("parent"),
            (F.min("neighbour") == F.max("neighbour")).alias("is_leaf"),
        )
        .where("parent < node")
    )


def _large_star(edges: DataFrame, parents: LookupTable) -> DataFrame:
    """Connect each node's larger neighbours to its parent."""
    joined = parents.join(edges.selectExpr("low AS node", "high"), ["high"], "left")
    return joined.selectExpr("coalesce(parent, node) AS low", "high")


def _small_star(edges: DataFrame, parents: LookupTable) -> DataFrame:
    """Connect each node and its smaller neighbours to its parent."""
    joined = parents.join(edges.selectExpr("high AS node", "low"), ["low"])
    return joined.selectExpr("parent AS low", "if(low = parent, node, low) AS high")
