"""Exact Jaccard self-join on word shingles, with near-duplicate grouping.

Identical texts are deduplicated first. Texts that share a signature (see ``shingles``) form candidate pairs,
which are verified against their full shingle sets. Signatures are never dropped for being too frequent.

Grouping needs only enough edges to connect each component. Texts that share a signature are first compared
with a pivot: the least rare text, which for near duplicates is the original. Texts that match the same pivot
are already connected and are never paired, so a large cluster costs about one comparison per member.
All remaining candidate pairs are verified unless their sketches prove they are below the similarity threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.llm.columns import column, sanitized_text
from scoreloom.llm.components import component_roots
from scoreloom.llm.pair_grid import compare_pairs
from scoreloom.llm.shingle_index import index_texts
from scoreloom.llm.shingles import (
    PARITY_WORDS,
    SHINGLES_PER_WORD,
    Similarity,
    least_difference,
    overlap,
)
from scoreloom.llm.survivors import filter_kept_rows, text_digest
from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize, materialize_job, get_max_shuffle_tasks

BLOCK_BYTES = 4 * 2**20
HEAVY_GROUPS = 2**16
TILE_SIZE = 256

_PAIR = "low", "high", "low_size", "high_size"
# Sort by ID with nulls last, using the row number as a tiebreaker.
_KEEP_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, row_no)"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``,
    ``kept`` and ``text_sha256``.

    Groups are connected components of the similarity graph. Each is identified by its smallest ID, and that
    row is marked ``kept``. Texts are never truncated, and the similarity threshold is inclusive.

    A text that is null or has no words forms a singleton component. A null ID becomes the component ID only
    if the component has no other ID. Duplicate rows are all counted, and exactly one row per component is
    kept even when IDs tie. Empty input returns no rows. Other columns are ignored.
    """
    rows = materialize_job(
        docs.sparkSession,
        lambda: _JaccardJoin(docs, similarity, doc_id, text).rooted_rows(),
    )
    components = (
        rows.where("size > 0")
        .groupBy("root")
        .agg(*aliased_columns(first=f"min({_KEEP_ORDER})", n="count(*)"))
    )
    return (
        LookupTable(components.where("n > 1"), ["root"])
        .join(rows, ["row_no"], "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(first IS NULL, doc_id, first.doc_id) AS component_id",
            "coalesce(n, 1L) AS component_size",
            "coalesce(first.row_no = row_no, true) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component, as chosen by ``near_duplicate_groups``, with all columns unchanged."""
    return filter_kept_rows(
        docs, near_duplicate_groups(docs, similarity, doc_id, text), doc_id, text
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each similar pair of distinct texts once: ``left_id``, ``right_id``, ``overlap`` and ``jaccard``.

    Identical texts are represented by their smallest ID, as in ``find_exact_duplicates``, and the smaller ID
    is on the left. Edge cases are handled as in ``near_duplicate_groups``. The output grows quadratically
    with cluster size, so prefer that function when groups are sufficient.
    """
    join = _JaccardJoin(docs, similarity, doc_id, text)
    edges = join.all_links()
    id_lookup = (
        join.rows.groupBy("digest")
        .agg(F.min("doc_id").alias("id"))
        .join(join.sets, "digest")
        .select("node", "id")
    )
    pairs = edges.join(id_lookup.toDF("low", "low_id"), "low").join(
        id_lookup.toDF("high", "high_id"), "high"
    )
    sorted_ids = F.array_sort(F.array("low_id", "high_id"))
    return pairs.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        "overlap",
        "jaccard",
    )


def count_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other similar rows, including exact duplicates.

    Edge cases are handled as in ``near_duplicate_groups``. This is as expensive as ``similar_pairs``.
    """
    join = _JaccardJoin(docs, similarity, doc_id, text)
    text_counts = materialize(
        join.rows.groupBy("digest")
        .count()
        .join(join.sets.select("digest", "node", "size"), "digest")
    )
    edges = join.all_links().selectExpr(
        "stack(2, low, high, high, low) AS (node, other)"
    )
    degrees = (
        edges.join(text_counts.selectExpr("node AS other", "count AS n"), "other")
        .groupBy("node")
        .agg(*aliased_columns(n="sum(n)"))
    )
    n_links_expr = "if(size = 0, 0, count - 1 + coalesce(n, 0)) AS n_links"
    totals = text_counts.join(degrees, "node", "left").selectExpr(
        "digest", n_links_expr
    )
    return (
        LookupTable(totals, ["digest"])
        .join(join.rows, ["row_no"])
        .select("doc_id", "n_links")
    )


class _JaccardJoin:
    """Materialized join state: input ``rows``, shingle ``sets`` of the distinct texts, and their ``postings``."""

    def __init__(self, docs: DataFrame, similarity: Similarity, doc_id: str, text: str):
        self.similarity = similarity
        self.n_tasks = get_max_shuffle_tasks(docs.sparkSession)
        texts = docs.select(
            column(doc_id).alias("doc_id"),
            F.unhex(text_digest(text)).alias("digest"),
            sanitized_text(text).alias("text"),
        )
        row_sizes = materialize(
            texts.selectExpr(
                "doc_id",
                "digest",
                "monotonically_increasing_id() AS row_no",
                "octet_length(text) + 256 AS n_bytes",
            )
        )
        self.rows = row_sizes.drop("n_bytes")

        # Deduplicate the largest groups up front to avoid skew. The rest are deduplicated within their block.
        duplicate_sizes = row_sizes.groupBy("digest").agg(
            (F.sum("n_bytes") - F.max("n_bytes")).alias("surplus")
        )
        large_groups = duplicate_sizes.where(
            F.col("surplus") > BLOCK_BYTES // 64
        ).orderBy(F.desc("surplus"))
        hot_digests = materialize(large_groups.limit(HEAVY_GROUPS))
        cold_texts, hot_texts = (
            texts.drop("doc_id").join(F.broadcast(hot_digests), "digest", how)
            for how in ("anti", "semi")
        )
        n_bytes = (
            row_sizes.select("n_bytes")
            .union(hot_digests.select(-F.col("surplus")))
            .agg(F.sum("n_bytes"))
            .first()[0]
        )
        n_blocks = max(self.n_tasks, (n_bytes or 0) // BLOCK_BYTES)
        texts_to_index = cold_texts.union(
            materialize(hot_texts.dropDuplicates(["digest"]))
        )
        self.sets = materialize(index_texts(texts_to_index, similarity, n_blocks))
        self.postings = materialize_job(docs.sparkSession, self._shared_postings)

    def _within_reach(self, other_size_col: str, other_reach_col: str) -> Column:
        return self.similarity.holds(
            F.least("reach", other_reach_col), F.col("size"), F.col(other_size_col)
        )

    def _shared_postings(self) -> DataFrame:
        """Return postings for signatures shared by multiple sets, with the least rare set as ``pivot``.

        Only hot signatures are salted. Most have two or three sets, so salting them all would replicate a row
        for nearly every posting.
        """
        postings = self.sets.selectExpr("node", "size", "inline(signatures)")
        shared_signatures = materialize(
            postings.groupBy("signature")
            .agg(
                *aliased_columns(
                    n_sets="count(*)",
                    pivot="min(node)",
                    pivot_size="min_by(size, node)",
                    least_size="min(size)",
                )
            )
            .where("n_sets > 1")
        )
        is_hot = F.col("n_sets") > TILE_SIZE
        hot_lookup = LookupTable(shared_signatures.where(is_hot), ["signature"])
        cold_postings = hot_lookup.join(postings, ["node"], "anti").join(
            shared_signatures.where(~is_hot), "signature"
        )
        joined = cold_postings.unionByName(hot_lookup.join(postings, ["node"]))
        return joined.where(self._within_reach("least_size", "reach")).drop(
            "least_size"
        )

    def rooted_rows(self) -> DataFrame:
        """Return ``rows`` with each row's shingle set ``size`` and connected component ``root``."""
        texts = self.sets.join(component_roots(self.connecting_links()), "node", "left")
        root_lookup = LookupTable(
            texts.selectExpr("digest", "size", "coalesce(root, node) AS root"),
            ["digest"],
        )
        return root_lookup.join(self.rows, ["row_no"])

    def all_links(self) -> DataFrame:
        return self.verified(
            self.screened(
                self.candidates(self.postings.withColumn("label", F.col("node")))
            )
        )

    def connecting_links(self) -> DataFrame:
        """Return a subset of edges that yields the same connected components as the full graph."""
        non_pivots = self.postings.where("node != pivot")
        sizes = (F.col("size"), F.col("pivot_size"))
        size_compatible = non_pivots.where(
            self.similarity.holds(F.least(*sizes), *sizes)
        )
        pivot_edges = self.verified(
            size_compatible.select("pivot", "node", "pivot_size", "size").toDF(*_PAIR)
        )
        labels = pivot_edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("label")
        )
        labelled = non_pivots.where("n_sets > 2").join(labels, "node", "left")
        remaining_pairs = self.candidates(
            materialize(labelled.withColumn("label", F.coalesce("label", "node")))
        )
        return pivot_edges.union(self.verified(self.screened(remaining_pairs))).select(
            "low", "high"
        )

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return pairs of sets that share a signature, differ in ``label`` and pass the ``reach`` overlap bound.

        Sets with a signature's most frequent label are excluded from the probe side, so they are never paired
        with each other. A hot signature's sets are split into tiles to spread the work across tasks. Near
        duplicates edited in different places share most signatures, so the join prunes them by parity bitmap.
        """
        multi_label_signatures = (
            postings.groupBy("signature", "label")
            .count()
            .groupBy("signature")
            .agg(
                F.max_by("label", "count").alias("commonest"),
                F.ceil(F.sum("count") / TILE_SIZE).alias("n_tiles"),
                F.count("*").alias("n_labels"),
            )
            .where("n_labels > 1")
        )
        parities = self.sets.where("parity IS NOT NULL").select("node", "parity")
        candidate_postings = materialize(
            LookupTable(multi_label_signatures, ["signature"])
            .join(postings, ["node"])
            .join(parities, "node")
        )
        hamming_distance = sum(
            F.expr(f"bit_count(parity[{i}] ^ other_parity[{i}])")
            for i in range(PARITY_WORDS)
        )
        sizes = F.col("size"), F.col("other_size")
        probes = candidate_postings.where("label != commonest").withColumn(
            "tile", F.expr("explode(sequence(0L, n_tiles - 1))")
        )
        tiles = candidate_postings.selectExpr(
            "signature",
            "pmod(xxhash64(node), n_tiles) AS tile",
            *(
                f"{name} AS other_{name}"
                for name in ("node", "label", "size", "reach", "parity")
            ),
        )
        return (
            probes.join(tiles, ["signature", "tile"])
            .where("other_label = commonest OR label < other_label")
            .where(self._within_reach("other_size", "other_reach"))
            .where(self.similarity.holds((sum(sizes) - hamming_distance) / 2, *sizes))
            .selectExpr(
                "least(node, other_node) AS low",
                "greatest(node, other_node) AS high",
                "if(node < other_node, size, other_size) AS low_size",
                "if(node < other_node, other_size, size) AS high_size",
            )
        )

    def screened(self, candidates: DataFrame) -> DataFrame:
        """Return distinct candidates that pass the sketch filter. Long texts saturate the short parity bitmaps."""
        sizes = F.col("low_size"), F.col("high_size")
        pairs = candidates.withColumn(
            "weight", F.ceil(2 * sum(sizes) / SHINGLES_PER_WORD) + 2 * PARITY_WORDS
        )
        min_differences = compare_pairs(pairs, self._arrays("sketch"), least_difference)
        return min_differences.where(
            self.similarity.holds((sum(sizes) - F.col("measure")) / 2, *sizes)
        ).select(*_PAIR)

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Materialize the distinct candidates that meet the threshold, with their ``overlap`` and ``jaccard``."""
        sizes = F.col("low_size"), F.col("high_size")
        return materialize_job(
            candidates.sparkSession,
            lambda: (
                compare_pairs(
                    candidates.withColumn("weight", sum(sizes)),
                    self._arrays("shingles"),
                    overlap,
                )
                .where(self.similarity.holds(F.col("measure"), *sizes))
                .selectExpr(
                    "low",
                    "high",
                    "measure AS overlap",
                    "measure / (low_size + high_size - measure) AS jaccard",
                )
            ),
        )

    def _arrays(self, col_name: str) -> DataFrame:
        return self.sets.selectExpr("node", f"{col_name} AS items").where(
            "items IS NOT NULL"
        )
