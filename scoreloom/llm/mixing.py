"""Mixes sources to target weights using only built-in DataFrame functions.

A token budget is allocated top-down over a tree of domains, languages and sources. Each leaf then fills
its budget from a repeating stream of its documents, which is reshuffled for every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.llm.columns import column, temp_column_name, sanitized_text
from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixSettings:
    """Weights and token budget for a data mixture.

    ``domains`` maps each source to its domain; unmapped sources use ``default_domain``. Weights are
    relative among siblings. Unlisted or null names have weight 1, and a weight of 0 excludes a branch.
    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. No document is
    used more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = [self.total_tokens or 0, self.corpus_share]
        values += [
            weight for weights in self.weights().values() for weight in weights.values()
        ]
        if self.max_epochs < 1 or not all(
            math.isfinite(value) and value >= 0 for value in values
        ):
            raise InputError(
                "Weights and budgets must be finite and not negative, and there must be an epoch."
            )

    def weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )


@dataclass(frozen=True)
class MixColumns:
    """Input column names. If ``tokens`` is not set, the text's word count is used as its token count."""

    doc_id: str = "doc_id"
    text: str = "text"
    lang: str = "lang"
    source: str = "source"
    tokens: str | None = None


def plan_mixture(
    docs: DataFrame, settings: MixSettings, columns: MixColumns = MixColumns()
) -> DataFrame:
    """Return each leaf's ``domain``, ``lang``, ``source``, ``n_docs``, ``n_tokens``, ``target`` and ``budget``.

    ``target`` is the token count implied by the weights alone, and ``budget`` is the count actually allocated.
    A node's shortfall is redistributed to its siblings in proportion to their weights, and only what they
    cannot cover goes to its parent's siblings. Budgets are integers that sum to the total, capped at what
    ``max_epochs`` allows. Nulls, empty texts and duplicates are handled as in ``mix_sources``. Empty input
    returns no rows.
    """
    plan = _build_plan(
        docs.select(_document_metadata(settings, columns).alias("facts")).select(
            "facts.*"
        ),
        settings,
    )
    return plan.select("leaf.*", "n_docs", "n_tokens", "target", "budget")


def mix_sources(
    docs: DataFrame, settings: MixSettings, columns: MixColumns = MixColumns()
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``n_tokens``, ``epoch`` and ``shuffle_key``.

    Each leaf contributes the shortest prefix of its stream, ordered by epoch and shuffle key, that reaches its
    budget from ``plan_mixture``. Documents are never truncated, so the last one may exceed the budget. The
    selection depends only on the rows and the seed. Only each stream's cutoff key is looked up, so the texts
    are filtered in their existing partitions.

    A null language or source forms its own branch. Rows without tokens, such as null or empty texts, are never
    sampled. Rows with the same id and text, including null ids, all count toward the budget and are kept or
    dropped together. Empty input returns no rows. Other columns pass through; any with the same name as an
    output column is overwritten.
    """
    metadata_col, leaf_col, cutoff_col, epoch_col = (
        temp_column_name() for _ in range(4)
    )
    with_metadata = docs.withColumn(metadata_col, _document_metadata(settings, columns))
    metadata = materialize(with_metadata.select(f"{metadata_col}.*"))
    cutoffs = _find_cutoffs(
        metadata, _build_plan(metadata, settings), settings.seed
    ).toDF(leaf_col, cutoff_col)

    keyed = with_metadata.withColumn(leaf_col, _leaf_key(settings, columns))
    joined = LookupTable(cutoffs, [leaf_col]).join(
        keyed, [columns.doc_id, columns.text]
    )
    n_tokens = F.col(metadata_col).n_tokens
    doc_hash = F.col(metadata_col).lot
    last_epoch = F.col(cutoff_col).epoch
    in_last_epoch = (
        _shuffle_key(doc_hash, last_epoch, settings.seed)
        <= F.col(cutoff_col).shuffle_key
    )
    n_epochs = last_epoch + in_last_epoch.cast("int")
    sampled = joined.withColumn(
        epoch_col,
        F.explode(
            F.when((n_tokens > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1))
        ),
    )
    return sampled.withColumns(
        {
            "domain": F.col(leaf_col).domain,
            "n_tokens": n_tokens,
            "epoch": F.col(epoch_col),
            "shuffle_key": _shuffle_key(doc_hash, F.col(epoch_col), settings.seed),
        }
    ).drop(metadata_col, leaf_col, cutoff_col, epoch_col)


def _lookup_or_default(
    mapping: Mapping[str, object], key: Column, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def _leaf_key(settings: MixSettings, columns: MixColumns) -> Column:
    lang = column(columns.lang).cast("string")
    source = column(columns.source).cast("string")
    domain = _lookup_or_default(settings.domains, source, settings.default_domain)
    return F.struct(
        *(col.alias(level) for col, level in zip((domain, lang, source), LEVELS))
    )


def _document_metadata(settings: MixSettings, columns: MixColumns) -> Column:
    n_tokens = (
        column(columns.tokens)
        if columns.tokens
        else F.regexp_count(sanitized_text(columns.text), F.lit(r"\S+"))
    )
    return F.struct(
        _leaf_key(settings, columns).alias("leaf"),
        n_tokens.cast("bigint").alias("n_tokens"),
        F.xxhash64(column(columns.doc_id), column(columns.text)).alias("lot"),
    )


def _shuffle_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch.cast("int"), doc_hash)


def _ancestor_path(depth: int) -> Column:
    """Return the path to a leaf's ancestor at ``depth``. Using an array makes it a null-safe join key."""
    return F.array(F.lit("root"), *(F.col("leaf")[level] for level in LEVELS[:depth]))


def _build_plan(metadata: DataFrame, settings: MixSettings) -> DataFrame:
    weights = [
        _lookup_or_default(weight_map, F.col("leaf")[level], 1.0)
        for level, weight_map in settings.weights().items()
    ]
    leaves = materialize(
        metadata.where("n_tokens > 0")
        .groupBy("leaf")
        .agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "supply",
            F.when(
                F.least(*weights) > 0, F.col("n_tokens") * settings.max_epochs
            ).otherwise(0),
        )
    )
    # This window only sees one row per domain, and the settings bound the number of domains.
    share_budget = F.round(
        F.sum("n_tokens").over(Window.partitionBy("parent")) * settings.corpus_share
    )
    total = (
        share_budget if settings.total_tokens is None else F.lit(settings.total_tokens)
    ).cast("bigint")
    domains, *lower_levels = (
        leaves.groupBy(
            _ancestor_path(depth).alias("parent"),
            _ancestor_path(depth + 1).alias("node"),
            weight.alias("weight"),
        ).agg(F.sum("supply").alias("supply"), F.sum("n_tokens").alias("n_tokens"))
        for depth, weight in enumerate(weights)
    )
    nodes = _allocate_budget(
        domains.withColumns({"target": total.cast("double"), "budget": total})
    )
    for children in lower_levels:
        nodes = _allocate_budget(
            children.join(nodes.withColumnRenamed("node", "parent"), "parent")
        )
    return leaves.withColumn("node", _ancestor_path(len(LEVELS))).join(nodes, "node")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's ``target`` and ``budget`` by weight, capping each child's budget at its ``supply``.

    This is weighted water-filling: siblings are exhausted in order of supply per unit of weight. Whichever
    prefix is assumed exhausted, the remaining budget divided by the remaining weight is a lower bound on the
    allocation rate, and the largest of these bounds is the actual rate.
    """
    siblings = Window.partitionBy("parent")
    ascending = siblings.orderBy(F.try_divide("supply", "weight"), "node")
    prefix_window = ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    descending = siblings.orderBy(
        F.try_divide("supply", "weight").desc(), F.desc("node")
    )
    suffix_window = descending.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    remaining = F.col("budget") - F.sum("supply").over(prefix_window) + F.col("supply")
    return (
        children.withColumn(
            "rate", F.try_divide(remaining, F.sum("weight").over(suffix_window))
        )
        .withColumn(
            "share", F.least("supply", F.col("weight") * F.max("rate").over(siblings))
        )
        .withColumn(
            "reached", F.round(F.sum("share").over(prefix_window)).cast("bigint")
        )
        .select(
            "node",
            F.zeroifnull(
                F.col("target") * F.try_divide("weight", F.sum("weight").over(siblings))
            ).alias("target"),
            F.least(
                "supply", F.col("reached") - F.lag("reached", default=0).over(ascending)
            ).alias("budget"),
        )
    )


def _find_cutoffs(metadata: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return each leaf with the ``(epoch, shuffle_key)`` of the document that fills its budget.

    For a leaf with n documents, the last epoch is bucketed into sqrt(n) key ranges. Their token sums identify the
    range where the budget is reached, and only that range is sorted, so no task sorts more than about sqrt(n) rows.
    """
    last_epochs = plan.where("budget > 0").selectExpr(
        "leaf",
        "int((budget - 1) div n_tokens) AS epoch",
        "(budget - 1) % n_tokens + 1 AS wanted",
        "ceil(sqrt(n_docs)) AS n_ranges",
    )
    bucketed = (
        LookupTable(last_epochs, ["leaf"])
        .join(metadata.where("n_tokens > 0"), ["lot"])
        .withColumn("shuffle_key", _shuffle_key(F.col("lot"), F.col("epoch"), seed))
        .withColumn(
            "range_no", F.expr("shiftright(shiftright(shuffle_key, 32) * n_ranges, 32)")
        )
    )
    cutoff_ranges = LookupTable(
        _find_cutoff_step(bucketed, "range_no").drop("epoch"), ["leaf", "range_no"]
    )
    cutoff_docs = _find_cutoff_step(
        cutoff_ranges.join(bucketed.drop("wanted"), ["lot"]), "shuffle_key"
    )
    return cutoff_docs.select("leaf", F.struct("epoch", "shuffle_key"))


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """For each leaf, find the value of ``step_col`` at which the cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed at the start of that step.
    """
    prefix_window = (
        Window.partitionBy("leaf")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.groupBy("leaf", "epoch", "wanted", step_col)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "wanted",
            F.col("wanted") - F.sum("n_tokens").over(prefix_window) + F.col("n_tokens"),
        )
        .where("wanted BETWEEN 1 AND n_tokens")
        .drop("n_tokens")
    )
