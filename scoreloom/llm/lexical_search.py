"""Rank a corpus against many queries (items) with BM25, using integer arithmetic.

A document's score depends only on its bag of query terms and a length normalization factor. Documents that
agree on both form an equivalence class, which is scored once and tracks its smallest member IDs. Only each
query's top classes are expanded back into documents. Texts are never shuffled, and no rows are generated for
individual postings or for query-class pairs that cannot reach the top k.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.functions.sql import aliased_columns
from scoreloom.llm.arrays import (
    build_binary_array,
    offsets_and_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_batch,
)
from scoreloom.llm.columns import add_computed_columns, column, sanitized_text
from scoreloom.llm.words import Words
from scoreloom.operators.ordering import top_rows
from scoreloom.sources.tables import union_all
from scoreloom.workspace import materialize, materialize_job, run_concurrently

# Approximate bytes of query terms per search block, which bounds the query data sent to each task.
BLOCK_BYTES = 8 * 2**20
# Maximum number of (class, query term) pairs that a task expands at a time.
PRODUCTS = 2**22

_NORMALIZE_TABLE = re.sub(rb"[^0-9A-Za-z\x80-\xff]", b" ", bytes(range(256))).lower()
_POSTING_DTYPE = np.dtype([("term", "<i4"), ("count", "<i4")])


@dataclass(frozen=True)
class BM25Settings:
    """Number of results per query, and the BM25 parameters ``k1`` (in tenths) and ``b`` (in percent)."""

    top_k: int = 50
    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.top_k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InputError(
                "Ask for at least one document, with a k1 of at least 0 and a b from 0 to 100 percent."
            )


def search(
    docs: DataFrame,
    items: DataFrame,
    settings: BM25Settings = BM25Settings(),
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top-k documents scoring above 0.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the number
    of documents with any terms, L the total term count, and df a term's document frequency. Its IDF weight is
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms has ``m = 100 - b + (b n N div L)``, and
    scores ``weight * (10^9 tf div (1000 tf + k1 m))`` for each distinct query term with term frequency tf.

    Texts are never truncated, and null or empty texts have no terms. Ties are broken by ascending ID with
    nulls last, and duplicate documents are separate hits. Rows of ``items`` with the same ID, including null,
    are merged into one query with the union of their terms. If either input is empty, no rows are returned.
    Other columns are ignored.
    """
    texts = docs.select(
        sanitized_text(text).alias("text"), column(doc_id).alias("doc_id")
    )
    queries = items.select(
        column(item_id).alias("item_id"), sanitized_text(item_text).alias("text")
    )
    tokenized = add_computed_columns(
        queries, "terms array<string>", lambda: _list_terms, F.col("text")
    )
    terms = materialize(
        tokenized.select("item_id", F.explode("terms").alias("term")).distinct()
    )

    n_blocks = terms.selectExpr(
        f"coalesce(sum(octet_length(term) + 16), 0) div {BLOCK_BYTES} + 1"
    ).first()[0]
    blocks = (
        terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    return union_all(
        materialize_job(
            docs.sparkSession,
            lambda: _search_block(texts, _QueryIndex.of(block.toArrow()), settings),
        )
        for block in blocks
    )


def _tokenize(texts: pa.StringArray) -> Words:
    offsets, data = offsets_and_bytes(texts)
    return Words.of(
        build_binary_array(offsets, data.tobytes().translate(_NORMALIZE_TABLE)).view(
            pa.string()
        )
    )


def _list_terms(texts: pa.StringArray) -> list[pa.ListArray]:
    words = _tokenize(texts)
    return [
        pa.ListArray.from_arrays(
            sizes_to_offsets(words.count()), words.distinct.take(words.index)
        )
    ]


@dataclass(frozen=True)
class _QueryIndex:
    """Inverted index from term ``t`` of ``vocabulary`` to the queries ``ids[seekers[starts[t]:starts[t + 1]]]``."""

    ids: pa.Array
    vocabulary: pa.StringArray
    starts: np.ndarray
    seekers: np.ndarray

    @classmethod
    def of(cls, terms: pa.Table) -> _QueryIndex:
        query_ids, words = (
            col.combine_chunks().dictionary_encode("encode")
            for col in terms.sort_by("term").columns
        )
        starts = sizes_to_offsets(np.bincount(words.indices.to_numpy()))
        return cls(
            query_ids.dictionary, words.dictionary, starts, query_ids.indices.to_numpy()
        )


def _search_block(
    texts: DataFrame, queries: _QueryIndex, settings: BM25Settings
) -> DataFrame:
    k = settings.top_k
    id_type = dict(texts.dtypes)["doc_id"]
    schema = f"n_terms bigint, bag binary, members array<{id_type}>, n_docs bigint"
    bags = materialize(
        texts.mapInArrow(
            lambda batches: _build_term_bags(batches, queries.vocabulary, k), schema
        )
    )
    non_empty_bags = bags.where("length(bag) > 0")

    partial_counts = non_empty_bags.select("bag", "n_docs").mapInArrow(
        _count_document_frequencies, "term bigint, n bigint"
    )
    (n_docs, n_terms), doc_freqs = run_concurrently(
        texts.sparkSession,
        bags.where("n_terms > 0")
        .selectExpr("coalesce(sum(n_docs), 0)", "coalesce(sum(n_docs * n_terms), 1)")
        .first,
        partial_counts.groupBy("term").sum("n").collect,
    )
    idf = np.zeros(len(queries.vocabulary), np.int64)
    for term, doc_freq in doc_freqs:
        idf[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    b = settings.b_percent
    length_norm_expr = f"{100 - b} + CAST(n_terms AS decimal(12, 0)) * {b * n_docs}BD div {n_terms} AS m"
    scored = _classes(
        non_empty_bags.selectExpr("bag", length_norm_expr, "members"), k
    ).mapInArrow(
        lambda batches: _top_k_candidates(batches, queries, idf, settings),
        f"item_no bigint, score bigint, members array<{id_type}>",
    )
    # The top k classes suffice: a class outranked by k others (by score, then smallest ID) trails k documents.
    top_classes = top_rows(scored, ["item_no"], "score DESC, members[0] NULLS LAST", k)
    hits = top_classes.selectExpr("item_no", "score", "explode(members) AS doc_id")
    id_lookup = texts.sparkSession.createDataFrame(
        pa.table({"item_no": np.arange(len(queries.ids)), "item_id": queries.ids})
    )
    ranked = top_rows(hits, ["item_no"], "score DESC, doc_id NULLS LAST", k)
    return ranked.join(F.broadcast(id_lookup), "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def _build_term_bags(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.StringArray, k: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct (length, bag) in each slice of texts, combining duplicates before the shuffle."""
    for texts, ids in (
        chunk for batch in batches for chunk in slice_batch(batch.columns)
    ):
        words = _tokenize(texts)
        terms = (
            pc.index_in(words.distinct, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.index]
        )
        doc_term_keys, counts = np.unique(
            (words.owner << 32 | terms)[terms >= 0], return_counts=True
        )
        postings = np.rec.fromarrays(
            [doc_term_keys & 0xFFFFFFFF, counts], _POSTING_DTYPE
        )
        offsets = _POSTING_DTYPE.itemsize * np.searchsorted(
            doc_term_keys >> 32, np.arange(len(texts) + 1)
        )

        docs = pa.table(
            {
                "n_terms": words.count(),
                "bag": build_binary_array(offsets, postings.tobytes()),
                "id": ids,
            }
        )
        grouped = (
            docs.sort_by("id")
            .group_by(["n_terms", "bag"], use_threads=False)
            .aggregate([("id", "list")])
        )
        bags = grouped.select(["n_terms", "bag"]).append_column(
            "members", pc.list_slice(grouped["id_list"], 0, k)
        )
        yield from bags.append_column(
            "n_docs", pc.list_value_length(grouped["id_list"]).cast("int64")
        ).to_batches()


def _decode_postings(bags: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened postings of all bags and the bag index of each posting."""
    offsets, data = offsets_and_bytes(bags)
    return data.view(_POSTING_DTYPE), np.arange(len(bags)).repeat(
        np.diff(offsets) // _POSTING_DTYPE.itemsize
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        postings, bag_indices = _decode_postings(batch["bag"])
        counts = np.bincount(
            postings["term"], batch["n_docs"].to_numpy()[bag_indices]
        ).astype(np.int64)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct ``(bag, m)`` with its ``k`` smallest ``members``.

    Rows are sorted by hash, so full bags are compared only when hashes match. The smallest members must be in
    the ``k`` rows with the smallest first member, so only those rows are aggregated, regardless of class size.
    """
    group_keys = ["hash", "m", "bag"]
    top_k_rows = top_rows(
        bags.withColumn("hash", F.xxhash64("m", "bag")),
        group_keys,
        "members[0] NULLS LAST",
        k,
    )
    members_expr = f"slice(array_sort(flatten(collect_list(members))), 1, {k})"
    return (
        top_k_rows.groupBy(*group_keys)
        .agg(*aliased_columns(members=members_expr))
        .drop("hash")
    )


def _top_k_candidates(
    batches: Iterator[pa.RecordBatch],
    queries: _QueryIndex,
    idf: np.ndarray,
    settings: BM25Settings,
) -> Iterator[pa.RecordBatch]:
    """Score every class against every query and yield those in the running ``top_k``, including ties."""
    chunk_size = max(1, PRODUCTS // max(len(queries.seekers), 1))
    top_scores = np.ones((len(queries.ids), settings.top_k), np.int64)
    for classes in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        postings, bag_indices = _decode_postings(classes["bag"])
        terms = postings["term"]
        tf = postings["count"].astype(np.int64)
        term_scores = idf[terms] * (
            10**9
            * tf
            // (1000 * tf + settings.k1_tenths * classes["m"].to_numpy()[bag_indices])
        )

        query_counts = np.diff(queries.starts)[terms]
        scores = np.zeros((len(classes), len(queries.ids)), np.int64)
        flat_indices = (bag_indices * len(queries.ids)).repeat(
            query_counts
        ) + queries.seekers[concat_ranges(queries.starts[terms], query_counts)]
        np.add.at(scores.ravel(), flat_indices, term_scores.repeat(query_counts))

        top_scores = np.sort(np.hstack([top_scores, scores.T]))[:, -settings.top_k :]
        class_indices, query_indices = np.nonzero(scores >= top_scores[:, 0])
        members = classes["members"].take(class_indices)
        yield pa.record_batch(
            {
                "item_no": query_indices,
                "score": scores[class_indices, query_indices],
                "members": members,
            }
        )
