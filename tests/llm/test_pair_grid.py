from itertools import combinations

from pyspark.sql import functions as F

from scoreloom.llm.pair_grid import PART_ITEMS, compare_pairs, partition_pairs
from scoreloom.llm.shingles import overlap


def test_small_pair_table_is_deduplicated_and_compared_in_parallel(spark, table):
    sets = {node: list(range(node, 300, node)) for node in range(1, 60)}
    pairs_df = table(
        "low bigint, high bigint, weight bigint",
        [(*pair, 20) for pair in combinations(sets, 2)] * 2,
    )
    overlaps_df = compare_pairs(
        pairs_df, table("node bigint, items array<bigint>", sets.items()), overlap
    )
    rows = overlaps_df.select(
        "low", "high", "measure", F.spark_partition_id().alias("task")
    ).collect()
    expected = [
        (low, high, len(set(sets[low]) & set(sets[high])))
        for low, high in combinations(sets, 2)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert len({row.task for row in rows}) > spark.sparkContext.defaultParallelism / 2


def test_skewed_pairs_are_split_into_partitions_of_bounded_weight(spark):
    skewed_df = spark.range(1, 20_000).selectExpr(
        "0L AS low", "id AS high", f"{PART_ITEMS // 500} AS weight"
    )
    weights = [
        weight
        for _, weight in partition_pairs(skewed_df, 40 * PART_ITEMS)
        .groupBy("part")
        .sum("weight")
        .collect()
    ]
    assert max(weights) < 1.2 * PART_ITEMS
