"""Builds a Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof per row.

The nodes of a tree are numbered and grouped into aligned blocks. A block stores each of its levels as one string
of hex digests, so a parent's children are a fixed-width substring, and a node's siblings are the substrings on
either side of it. The block roots become the nodes of the next tier. Proofs are then propagated down the tiers
with one join row per block, so the work per task does not depend on the size of a source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.functions.sql import literal, aliased_columns, window, with_columns
from scoreloom.llm.columns import column
from scoreloom.operators.joins import LookupTable
from scoreloom.sources.tables import union_all
from scoreloom.workspace import materialize, materialize_job

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<before: string, after: string>>"
RESULT_COLUMNS = ("position", "leaf", "subroot", "root", "proof")

_DIGEST_HEX_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``arity`` children per parent and ``block_height`` levels per block.

    ``block_height`` does not affect any digest.
    """

    arity: int = 3
    block_height: int = 5

    def __post_init__(self):
        if self.arity < 2 or self.block_height < 1:
            raise InputError(
                "A parent needs room for two children, and a block needs a level."
            )

    @property
    def spans(self) -> str:
        """SQL array literal with the number of block nodes covered by one digest at each level."""
        return literal([self.arity**level for level in range(self.block_height)])


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or '-' if null."""
    texts = [
        (column(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = (
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in texts
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
    doc_id: str = "doc_id",
    source: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row, with its id, source and ``keep`` columns plus ``position``, ``leaf``,
    ``subroot``, ``root`` and ``proof``.

    The leaves of each source are sorted by id, starting at ``position`` 0. Each group of ``arity`` consecutive
    nodes, including a shorter final group, is replaced by the SHA-256 of its concatenated hex digests until one
    node remains: the ``subroot``. The subroots, in byte order of their sources, are reduced to the ``root`` in the
    same way. The ``proof`` has one step per level from leaf to root, holding the siblings ``before`` and ``after``
    the row's node.

    Texts are hashed in full, and null hashes differently from empty. A null source is treated as its own source
    and sorts first; a null id sorts first within its source. Rows with the same id are ordered by leaf digest, and
    duplicate rows each get a leaf. Empty input has no root and returns no rows. Other columns are ignored, as is
    any ``keep`` column whose name collides with an output column.
    """
    spark = docs.sparkSession
    passthrough_cols = [
        name
        for name in dict.fromkeys([doc_id, source, *keep])
        if name.lower() not in RESULT_COLUMNS
    ]
    leaves = docs.select(
        F.struct(column(source).alias("name")).alias("tree"),
        column(doc_id).alias("key"),
        leaf_digest(fields).alias("digest"),
        F.struct(*map(column, passthrough_cols)).alias("row"),
    )
    tiers = _build_tiers(
        materialize_job(spark, lambda: _build_blocks(_with_positions(leaves), shape)),
        shape,
    )

    subroots = _get_tree_roots(tiers).selectExpr(
        "0 AS tree", "tree.name AS key", "top AS digest", "struct(tree, tier) AS row"
    )
    root_tiers = _build_tiers(
        materialize_job(spark, lambda: _build_blocks(_with_positions(subroots), shape)),
        shape,
    )
    root_df = _get_tree_roots(root_tiers).withColumn(
        "proof", F.array().cast(PROOF_TYPE)
    )
    root = next((row.top for row in root_df.collect()), None)

    subroot_proofs = _propagate_proofs(root_tiers, root_df, shape).selectExpr(
        "row.*", "digest AS top", "proof"
    )
    return _propagate_proofs(tiers, materialize(subroot_proofs), shape).selectExpr(
        "row.*",
        "position",
        "digest AS leaf",
        "top AS subroot",
        f"string({literal(root)}) AS root",
        "proof",
    )


def verify_leaves(df: DataFrame, leaf: Column, root: str | None = None) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and ``proof``, and ``verified``, true if it matches the root.

    ``leaf`` is usually the ``leaf_digest`` of the rows as received. Pass ``root`` to check against a trusted
    value instead of the ``root`` column. Rows with a null leaf, proof or root fail verification. No shuffle is
    needed. Other columns pass through; any with the same name as an output column is overwritten.
    """
    folded_root = F.aggregate(
        "proof",
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )
    matches_root = F.col("folded_root") == (
        F.col("root") if root is None else F.lit(root)
    )
    return df.withColumn("folded_root", folded_root).withColumn(
        "verified", matches_root.eqNullSafe(True)
    )


def _with_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``n_nodes``.

    Uses range partitioning to avoid sorting a whole tree in one task.
    """
    sort_cols = "tree", "key", "digest", "serial"
    materialized = materialize(
        nodes.withColumn("serial", F.monotonically_increasing_id())
    )
    sorted_nodes = materialized.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    indexed = materialize(
        with_columns(
            sorted_nodes,
            serial="monotonically_increasing_id()",
            part="spark_partition_id()",
        )
    )
    offsets = (
        indexed.groupBy("tree", "part")
        .agg(*aliased_columns(n="count(*)", first="min(serial)"))
        .selectExpr(
            "tree",
            "part",
            f"sum(n) {window(['tree'], 'part')} - n - first AS shift",
            f"sum(n) {window(['tree'])} AS n_nodes",
        )
    )
    return (
        LookupTable(offsets, ["tree", "part"])
        .join(indexed, [])
        .withColumn("position", F.expr("serial + shift"))
    )


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per block: its sorted ``members``, the ``levels`` below its ``top``, and the tree's ``n_blocks``.

    Levels are stored as binary so that Spark can take a substring without counting characters.
    """
    block_size = shape.arity**shape.block_height
    group_width = shape.arity * _DIGEST_HEX_LENGTH
    group_starts = f"sequence(1, length(element_at(levels, -1)), {group_width})"
    parents = f"array_join(transform({group_starts}, at -> sha2(substring(element_at(levels, -1), at, {group_width}), 256)), '')"
    levels = f"""aggregate(
        filter({shape.spans}, span -> span < n_nodes),
        array(binary(array_join(members.digest, ''))),
        (levels, span) -> array_append(levels, binary({parents}))
    )"""
    members = "array_sort(collect_list(struct(position, digest, row)), (a, b) -> int(a.position - b.position))"
    return (
        nodes.groupBy(
            "tree", "n_nodes", *aliased_columns(block_no=f"position div {block_size}")
        )
        .agg(*aliased_columns(members=members))
        .selectExpr("*", f"{levels} AS all_levels")
        .selectExpr(
            "tree",
            "block_no",
            f"(n_nodes - 1) div {block_size} + 1 AS n_blocks",
            "members",
            "slice(all_levels, 1, size(all_levels) - 1) AS levels",
            "string(element_at(all_levels, -1)) AS top",
        )
    )


def _build_tiers(blocks: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Return the materialized tiers from ``blocks`` upwards. A tree ends at the tier where it has a single block."""
    nodes = blocks.where("n_blocks > 1").selectExpr(
        "tree",
        "block_no AS position",
        "n_blocks AS n_nodes",
        "top AS digest",
        "0 AS row",
    )
    return (
        [blocks]
        if nodes.isEmpty()
        else [blocks, *_build_tiers(materialize(_build_blocks(nodes, shape)), shape)]
    )


def _get_tree_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """Return the root of every tree as ``(tree, top, tier)``."""
    root_blocks = (blocks.where("n_blocks = 1") for blocks in tiers)
    return union_all(
        df.selectExpr("tree", "top", f"{tier} AS tier")
        for tier, df in enumerate(root_blocks)
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the lowest tier's nodes, each with its tree's root ``top`` and a ``proof`` ending in that root's proof."""
    node_index = f"int(no div {shape.spans}[depth])"
    n_before = f"({node_index} % {shape.arity})"
    proof_steps = f"""transform(levels, (level, depth) -> struct(
        string(substring(level, ({node_index} - {n_before}) * {_DIGEST_HEX_LENGTH} + 1, {n_before} * {_DIGEST_HEX_LENGTH})) AS before,
        string(substring(level, ({node_index} + 1) * {_DIGEST_HEX_LENGTH} + 1, ({shape.arity - 1} - {n_before}) * {_DIGEST_HEX_LENGTH})) AS after
    ))"""
    members_with_proofs = f"""inline(transform(members, (member, no) -> struct(
        member.position, member.digest, member.row, concat({proof_steps}, proof)
    ))) AS (position, digest, row, proof)"""

    parent_proofs = []
    for tier, blocks in reversed(list(enumerate(tiers))):
        tier_roots = roots.where(f"tier = {tier}").selectExpr(
            "tree", "0L AS block_no", "top", "proof"
        )
        block_proofs = union_all([tier_roots, *parent_proofs]).hint("merge")
        nodes = (
            blocks.drop("top")
            .join(block_proofs, ["tree", "block_no"])
            .selectExpr("tree", "top", members_with_proofs)
        )
        parent_proofs = [
            nodes.selectExpr("tree", "position AS block_no", "top", "proof")
        ]
    return nodes
