"""Compares the arrays of many node pairs, using grid partitioning to bound the work per cell.

The pairs table is tiny compared to the arrays it references, so Spark, which sizes tasks by bytes, would
process it in a single task. Instead, pairs are hashed onto a square grid by their two endpoints, and the grid
is sized by the array lengths. An array is shuffled once to each cell that needs it, so within a clique it is
replicated along one row and one column rather than once per partner. Cells skewed by a high-degree node are
salted into several parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize, get_max_shuffle_tasks

# Maximum total array length across the pairs of one part: 32 MB if no two pairs share an array.
PART_ITEMS = 2**22


def compare_pairs(
    pairs: DataFrame,
    arrays: DataFrame,
    measure: Callable[[np.ndarray, np.ndarray], int],
) -> DataFrame:
    """Deduplicate ``pairs(low, high, weight, ...)`` and add the ``measure`` of each pair's ``arrays(node, items)``.

    ``weight`` is the approximate combined length of a pair's two arrays, and only affects partitioning.
    """
    pairs = materialize(pairs.distinct())
    result_template = pairs.withColumn("measure", F.lit(None).cast("bigint"))
    total_weight = pairs.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return result_template

    def compare_group(group_pairs: pa.Table, group_arrays: pa.Table) -> pa.Table:
        items = {
            node: arr.values.to_numpy()
            for node, arr in zip(
                group_arrays["node"].to_pylist(), group_arrays["items"]
            )
        }
        endpoints = zip(group_pairs["low"].to_pylist(), group_pairs["high"].to_pylist())
        measures = np.fromiter(
            (measure(items[low], items[high]) for low, high in endpoints), np.int64
        )
        return group_pairs.drop_columns("part").append_column(
            "measure", pa.array(measures)
        )

    n_tasks = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_weight / PART_ITEMS / 2),
    )
    partitioned = partition_pairs(pairs, total_weight)
    required_nodes = partitioned.selectExpr(
        "part AS needed_in", "explode(array(low, high)) AS node"
    ).distinct()
    grouped_arrays = (
        required_nodes.join(arrays, "node")
        .repartition(n_tasks, "needed_in")
        .groupBy("needed_in")
    )
    return (
        partitioned.repartition(n_tasks, "part")
        .groupBy("part")
        .cogroup(grouped_arrays)
        .applyInArrow(compare_group, result_template.schema)
    )


def partition_pairs(pairs: DataFrame, total_weight: int) -> DataFrame:
    """Assign each pair a ``part``, sizing the parts from ``total_weight`` so that there are enough for every task."""
    max_weight = min(
        PART_ITEMS, total_weight / get_max_shuffle_tasks(pairs.sparkSession)
    )
    grid_size = math.ceil(math.sqrt(2 * total_weight / max_weight))
    with_cells = pairs.selectExpr(
        "*",
        f"pmod(xxhash64(low), {grid_size}) * {grid_size} + pmod(xxhash64(high), {grid_size}) AS cell",
    )
    skewed_cells = (
        with_cells.groupBy("cell")
        .agg(F.ceil(F.sum("weight") / max_weight).alias("n_parts"))
        .where("n_parts > 1")
    )
    part = F.expr(
        f"cell + {grid_size * grid_size} * pmod(xxhash64(low, high), coalesce(n_parts, 1)) AS part"
    )
    return (
        LookupTable(skewed_cells, ["cell"])
        .join(with_cells, ["low", "high"], "left")
        .select(*pairs.columns, part)
    )
