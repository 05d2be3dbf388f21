import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.errors import InputError
from scoreloom.llm import repeats, suffix_index, suffixes
from scoreloom.llm.arrays import sizes_to_offsets
from scoreloom.llm.repeats import remove_indexed_repeats, remove_repeats
from scoreloom.llm.suffix_index import SuffixIndex
from scoreloom.llm.suffixes import Windows
from tests.llm.plain import collect_sorted, generate_prose, remove_repeated_spans

SHORT_WINDOWS = Windows(min_bytes=24, seed_bytes=9)


def collect_spans_and_bytes(df) -> list[tuple]:
    return [
        (list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in collect_sorted(df)
    ]


def generate_overlapping_texts(
    seed: int, n_texts: int, max_passage_length: int
) -> list[str]:
    """Generate texts that interleave shared passages of varying length with random words."""
    rng = random.Random(seed)
    shared_text = generate_prose(seed, 15 * max_passage_length)

    def sample_passage() -> str:
        return shared_text[
            (start := rng.randrange(len(shared_text))) : start
            + rng.randint(1, max_passage_length)
        ]

    return [
        "".join(
            sample_passage() + generate_prose(rng.random(), 3)
            for _ in range(rng.randint(0, 4))
        )
        for _ in range(n_texts)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a" * 11, "ab" * 9, "the quick brown", "é", "b", "\0" * 5])
        ).map("".join)
    ),
    st.sampled_from([SHORT_WINDOWS, Windows(8, 8), Windows(20, 17)]),
)
def test_sampled_suffix_array_finds_all_repeated_windows(texts, windows):
    data = "".join(texts).encode()
    offsets = sizes_to_offsets([len(text.encode()) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "_CHUNK", 7)
        patch.setattr(suffixes, "MAX_STRETCH_WINDOWS", 10)
        suffix_array = windows.suffix_array(data, offsets).to_pylist()
    assert [row["seed"] for row in suffix_array] == sorted(
        row["seed"] for row in suffix_array
    )

    spans = [(row["start"], row["end"]) for row in suffix_array if row["is_repeat"]]
    for seed in {row["seed"] for row in suffix_array if row["is_partial"]}:
        seed_rows = [
            row for row in suffix_array if row["is_partial"] and row["seed"] == seed
        ]
        segments = [data[row["start"] : row["end"]] for row in seed_rows]
        matches = windows.repeated(
            b"".join(segments), sizes_to_offsets(list(map(len, segments)))
        )
        spans += [
            (seed_rows[i]["start"] + start, seed_rows[i]["start"] + end)
            for i, start, end in zip(*matches)
        ]
    keep_mask = np.ones(len(data), bool)
    for start, end in spans:
        keep_mask[start:end] = False
    expected = b"".join(
        kept_bytes for _, kept_bytes in remove_repeated_spans(texts, windows.min_bytes)
    )
    assert np.frombuffer(data, np.uint8)[keep_mask].tobytes() == expected


def test_remove_repeats_edge_cases(corpus):
    first, second, third = (
        generate_prose(i, 60).encode("ascii", "ignore").decode()[:200] for i in range(3)
    )
    texts = [
        f"<{first}>",
        f"é{first}",
        second[:199],
        f"{second[:199]}!",
        third[:100],
        third[100:],
        third,
        "z" * 201,
    ]
    texts += ["y" * 200, None, "", f"{first}é", f"{first}è"]
    rows = collect_sorted(remove_repeats(corpus(texts).coalesce(1), n_batches=1))
    assert [(row.n_bytes, row.n_removed) for row in rows] == [
        (202, 200),
        (202, 200),
        (199, 0),
        (200, 0),
        (100, 0),
        (100, 0),
        (200, 0),
        (201, 201),
        (200, 0),
        (0, 0),
        (0, 0),
        (202, 201),
        (202, 201),
    ]
    assert [rows[i].kept_text for i in (0, 1, 11)] == [
        "<>",
        "é",
        "\N{REPLACEMENT CHARACTER}",
    ]


@pytest.mark.parametrize(
    "windows, longest, hot_bytes", [(Windows(), 500, 2**21), (SHORT_WINDOWS, 60, 100)]
)
def test_remove_repeats_matches_brute_force(
    corpus, monkeypatch, windows, longest, hot_bytes
):
    monkeypatch.setattr(suffix_index, "BLOCK_BYTES", 10 * longest)
    monkeypatch.setattr(repeats, "HOT_BYTES", hot_bytes)
    footer = generate_prose(9, 40)
    texts = [
        *generate_overlapping_texts(1, 300, longest),
        *(generate_prose(i, 5) + footer for i in range(100)),
        "ab" * 3000,
        "\0" * 5000,
    ]
    assert collect_spans_and_bytes(
        remove_repeats(corpus(texts), windows, n_batches=5)
    ) == remove_repeated_spans(texts, windows.min_bytes)


def test_hot_key_spans_do_not_cross_document_boundaries(corpus, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_BYTES", 100)
    texts = [
        "ab" * 150,
        "xyz" * 120,
        "",
        "cd" * 130 + generate_prose(1, 20),
        generate_prose(2, 20) + "ef" * 140,
        "gh" * 110,
    ]
    assert collect_spans_and_bytes(
        remove_repeats(corpus(texts).coalesce(1), n_batches=1)
    ) == remove_repeated_spans(texts, 200)


def test_long_documents_are_fully_scanned(corpus):
    body = random.Random(0).randbytes(3_000_000).hex()
    passage = generate_prose(1, 40)
    rows = collect_sorted(
        remove_repeats(
            corpus([f"{passage}<{body}>{passage}", "x" * 5_000_000]), n_batches=1
        )
    )
    assert [row.kept_text for row in rows] == [f"<{body}>", ""]


def test_index_compacts_levels_and_recovers_from_failure(
    spark, corpus, folder, monkeypatch
):
    texts = generate_overlapping_texts(2, 120, 60)
    sizes = []
    batches = [corpus(texts).where(f"doc_id % 6 = {i}") for i in range(6)]
    index = SuffixIndex(spark, folder, SHORT_WINDOWS, n_buckets=3)
    for batch_df in batches[:5]:
        index.add(batch_df)
        sizes.append(index.level_sizes)
    assert (
        sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
        and len(list(Path(folder).glob("level_*"))) == 2
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(suffix_index, "_merge_scan", lambda *levels: 1 / 0)
        SuffixIndex(spark, folder).add(batches[5])
    assert collect_spans_and_bytes(
        remove_indexed_repeats(SuffixIndex(spark, folder))
    ) == remove_repeated_spans(texts, SHORT_WINDOWS.min_bytes)
    assert not spark.catalog.listTables(pattern="suffixes*")


def test_levels_join_without_shuffle_and_texts_are_shuffled_once(spark, corpus, folder):
    index = SuffixIndex(spark, folder, SHORT_WINDOWS)
    index.add(corpus(generate_overlapping_texts(3, 60, 60)), n_batches=2)
    levels = [index._level(table) for _, table in index._state.levels]
    for merge_fn in (suffix_index._merge_scan, suffix_index._merge):
        plan = merge_fn(*levels)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan

    result_df = remove_indexed_repeats(index)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan .*data#", plan)) == 1
    with pytest.raises(InputError, match="one type"):
        index.add(corpus(["x"]), doc_id="text")
