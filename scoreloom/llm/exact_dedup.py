"""Exact text deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Rows are hashed evenly into buckets (the ``cell`` column), and each bucket sorts its digests into a run.
In each round, a bucket exchanges data with the peers whose ids differ from its own in one digit: it
splits its run by the next digest digit, sends each slice to the matching peer, and merges the slices it
receives. Each digest range is reduced along a binomial tree. All ranges are reduced in parallel, so run
lengths stay stable and no bucket holds the full dataset. Each merge leaves one entry per text, which
limits skew: even a text with billions of duplicates reaches a bucket at most once from each peer.
"""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.llm.columns import column
from scoreloom.llm.survivors import filter_kept_rows, text_digest
from scoreloom.operators.joins import LookupTable
from scoreloom.workspace import materialize, get_max_shuffle_tasks

Keep = Literal["smallest", "largest"]

# Number of leading digest bits used to route an entry through the merge rounds.
_ROUTE_BITS = 60


def find_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fan_in: int = 8,
    run_length: int = 16_384,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared in full without normalization, and each duplicate group keeps the row with the smallest
    or largest integer id. To guard against digest collisions, every merge also compares text length and a
    second, independent hash. Each merge combines ``fan_in`` runs (a power of two) of about ``run_length``
    entries; neither setting affects the result. Texts are read once and never shuffled.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Duplicate rows
    all count towards ``group_size``, and exactly one row per group is marked ``kept`` even when ids tie.
    Empty input produces no rows. Other columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise InputError(
            "Keep the 'smallest' or the 'largest' id, and merge a power of two of runs at a time."
        )
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    fingerprint = F.struct(
        F.unhex(text_digest(text)).alias("digest"),
        F.octet_length(content).alias("n_bytes"),
        F.xxhash64(content).alias("witness"),
    )
    fingerprints_df = materialize(
        docs.select(
            column(doc_id).alias("doc_id"),
            fingerprint.alias("text"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )

    digit_bits = fan_in.bit_length() - 1
    min_buckets = max(
        fingerprints_df.count() / run_length,
        2 * get_max_shuffle_tasks(docs.sparkSession),
    )
    n_rounds = math.ceil(math.log2(min_buckets) / digit_bits)
    runs = _build_initial_runs(fingerprints_df, keep, fan_in**n_rounds)
    for round_idx in range(n_rounds):
        runs = _merge(_exchange_runs(runs, round_idx, digit_bits))

    # Use inline_outer: with inline, Spark adds a non-empty filter that re-evaluates the last merge at quadratic cost.
    duplicate_groups = (
        runs.selectExpr("inline_outer(run)")
        .where("n_rows > 1")
        .select("text", "keeper", "n_rows")
    )
    return (
        LookupTable(duplicate_groups, ["text"])
        .join(fingerprints_df, ["row_no"], "left")
        .selectExpr(
            "doc_id",
            "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(n_rows, 1L) AS group_size",
            "coalesce(keeper.row_no = row_no, true) AS kept",
            "lower(hex(text.digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one row per distinct text, as selected by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_exact_duplicates(docs, keep, doc_id=doc_id, text=text), doc_id, text
    )


def _build_initial_runs(rows: DataFrame, keep: Keep, n_cells: int) -> DataFrame:
    """Build one ``(cell, run)`` row per bucket, sorting entries by digest and then ``keeper`` (smallest is kept)."""
    rank = "bigint(doc_id)" if keep == "smallest" else "~bigint(doc_id)"
    routing_key = f"bigint(conv(left(hex(text.digest), {_ROUTE_BITS // 4}), 16, 10))"
    return (
        rows.groupBy(F.expr(f"pmod(xxhash64(row_no), {n_cells}L) AS cell"), "text")
        .agg(
            F.expr(
                f"min(struct(doc_id IS NULL AS unnamed, {rank} AS rank, row_no, doc_id)) AS keeper"
            ),
            F.expr("count(*) AS n_rows"),
        )
        .groupBy("cell")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({routing_key} AS route, text, keeper, n_rows))) AS run"
            )
        )
    )


def _exchange_runs(runs: DataFrame, round_idx: int, digit_bits: int) -> DataFrame:
    """Split each run by this round's digest digit and assign each slice to the peer bucket with that digit."""
    digit_mask = (1 << digit_bits) - 1
    bit_offset = round_idx * digit_bits
    entry_digit = f"shiftright(entry.route, {_ROUTE_BITS - bit_offset - digit_bits}) & {digit_mask}"
    return runs.selectExpr(
        "cell", "run", f"explode(sequence(0L, {digit_mask}L)) AS digit"
    ).selectExpr(
        f"(cell & ~{digit_mask << bit_offset}L) | shiftleft(digit, {bit_offset}) AS cell",
        f"filter(run, entry -> ({entry_digit}) = digit) AS run",
    )


def _merge(slices: DataFrame) -> DataFrame:
    """Merge each bucket's sorted slices, keeping the first (smallest) entry per text and summing the row counts."""
    is_group_start = "at = 0 OR merged[at].text != merged[at - 1].text"
    return (
        slices.groupBy("cell")
        .agg(F.expr("sort_array(flatten(collect_list(run))) AS merged"))
        .selectExpr(
            "cell",
            "merged",
            f"filter(transform(merged, (entry, at) -> at), at -> {is_group_start}) AS heads",
        )
        .selectExpr(
            "cell",
            """
            transform(heads, (head, no) -> struct(
                merged[head].route AS route, merged[head].text AS text, merged[head].keeper AS keeper,
                aggregate(
                    sequence(head, coalesce(get(heads, no + 1), size(merged)) - 1), 0L, (n, at) -> n + merged[at].n_rows
                ) AS n_rows
            )) AS run
        """,
        )
    )
