"""Apply deduplication decisions to the original rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.columns import column, temp_column_name
from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize

# The Bloom filter's false positive rate is about 1 in 200 at four IDs per word, and rises once its size is capped.
IDS_PER_WORD = 4
MAX_FILTER_WORDS = 2**22


def text_digest(text: str) -> Column:
    """Return the SHA-256 of a text column as lowercase hex, treating null as empty."""
    return F.sha2(F.coalesce(column(text).cast("string"), F.lit("")), 256)


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions(doc_id, text_sha256, kept)``.

    ``decisions`` must have one row per input row. Only decisions that drop rows are joined. If there are too
    many to broadcast, rows ruled out by a Bloom filter on ID bypass the join, so their texts are neither hashed
    nor shuffled. At most one row is kept for each combination of ID and text.
    """
    key_col = temp_column_name()
    kept_col = temp_column_name()
    removals = (
        decisions.groupBy(
            F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias(key_col)
        )
        .agg(F.max("kept").alias(kept_col), F.count("*").alias("n_rows"))
        .where(~F.col(kept_col) | (F.col("n_rows") > 1))
        .select(key_col, kept_col)
    )
    lookup = LookupTable(removals, [key_col])
    passthrough, candidates = docs.limit(0), docs
    if not lookup.is_small:
        passthrough, candidates = split_by_ids(
            docs, doc_id, lookup.table.select(F.col(key_col)["doc_id"].alias("id"))
        )

    join_key = F.struct(
        column(doc_id).alias("doc_id"), F.unhex(text_digest(text)).alias("digest")
    )
    keyed_docs = candidates.withColumn(key_col, join_key)
    duplicate_keys = lookup.table.where(F.col(kept_col))
    # Use a left join, because the optimizer would push an anti or semi join below the Bloom filter.
    retained = lookup.join(keyed_docs, [], "left").where(F.col(kept_col).isNull())
    if not duplicate_keys.isEmpty():
        retained = retained.union(
            keyed_docs.join(duplicate_keys, key_col).dropDuplicates([key_col])
        )
    return retained.drop(key_col, kept_col).union(passthrough)


def split_by_ids(
    rows: DataFrame, name: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose column ``name`` is definitely not in ``ids(id)`` and possible matches.

    Uses a blocked Bloom filter in which each ID sets four bits of one word. The filter is broadcast as a table
    of at most ``MAX_FILTER_WORDS`` rows to avoid shuffling ``rows``. Null is treated as a regular ID.
    """
    index_col = temp_column_name()
    word_col = temp_column_name()
    n_words = min(MAX_FILTER_WORDS, 1 + ids.count() // IDS_PER_WORD)

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_words))

    def bitmask(value: Column) -> Column:
        shifts = (
            F.xxhash64(value, F.lit(i)).bitwiseAND(63).cast("int") for i in range(4)
        )
        bits = (F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts)
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    bloom = materialize(
        ids.groupBy(word_index(F.col("id")).alias(index_col)).agg(
            F.bit_or(bitmask(F.col("id"))).alias(word_col)
        )
    )
    probed = rows.join(
        F.broadcast(bloom), word_index(column(name)) == F.col(index_col), "left"
    )
    missing = F.bitwise_not(F.zeroifnull(word_col)).bitwiseAND(bitmask(column(name)))
    return probed.where(missing != 0).drop(index_col, word_col), probed.where(
        missing == 0
    ).drop(index_col, word_col)
