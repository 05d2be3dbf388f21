import random
from dataclasses import astuple

import pytest

from scoreloom.llm import lexical_search
from scoreloom.llm.lexical_search import BM25Settings, search
from tests.llm.plain import bm25_top_k
from tests.support.compare import assert_same_rows

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
WORDS = [
    "the",
    "The",
    "fox",
    "É",
    "é",
    "a_b",
    "7up",
    "🧾",
    "x\N{NO-BREAK SPACE}y",
    "\N{KELVIN SIGN}",
    "k",
    "!!",
    "\0",
]


def generate_texts(seed: int, n_texts: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 10 * n_texts), n_texts)
    return [
        (
            text_id,
            " ".join(
                rng.choices(
                    WORDS, range(len(WORDS), 0, -1), k=rng.randint(0, max_words)
                )
            ),
        )
        for text_id in ids
    ]


def test_score_matches_hand_computed_value(table):
    docs = table(DOCS, [(1, "Fox, fox and hen"), (2, "hen hen"), (3, None), (4, "?")])
    # With 2 documents and 6 terms, the IDF of 'fox' is floor(1000 ln 2) and document 1 has length norm 50 + 400 div 6.
    expected = 693 * (2 * 10**9 // (2000 + 20 * 116))
    assert_same_rows(
        search(docs, table(ITEMS, [(8, "fox FOX owl"), (9, "owl")])),
        [(8, 1, 1, expected)],
    )


@pytest.mark.parametrize(
    "ranking",
    [BM25Settings(), BM25Settings(top_k=3, k1_tenths=12, b_percent=100)],
    ids=str,
)
def test_hits_match_brute_force_bm25(table, monkeypatch, ranking):
    monkeypatch.setattr(lexical_search, "PRODUCTS", 2000)
    edge_cases = [
        (None, "fox"),
        (None, "fox"),
        (5, "7up"),
        (5, "7up"),
        (6, None),
        (7, "owl " * 700_000 + "hen"),
    ]
    docs = [*generate_texts(0, 1500, 6), *edge_cases]
    queries = [
        *generate_texts(1, 25, 4),
        (None, "fox"),
        (3, None),
        (4, "hen"),
        (4, "owl"),
    ]
    hits_df = search(table(DOCS, docs).repartition(7), table(ITEMS, queries), ranking)
    assert_same_rows(hits_df, bm25_top_k(docs, queries, *astuple(ranking)))


def test_ties_across_large_equivalence_classes_break_by_smallest_doc_id(table):
    docs = [
        (i, ("fox", "hen", f"fox w{i}", f"hen w{i}")[i % 4]) for i in range(4000, 0, -1)
    ]
    queries = [(1, "fox hen"), (2, "hen")]
    hits_df = search(
        table(DOCS, docs).repartition(40), table(ITEMS, queries), BM25Settings(top_k=6)
    )
    assert_same_rows(hits_df, bm25_top_k(docs, queries, 6, 20, 50))
    assert [
        row.doc_id for row in hits_df.where("item_id = 1").orderBy("rank").collect()
    ] == [1, 4, 5, 8, 9, 12]


def test_documents_differing_only_in_non_query_terms_share_equivalence_class(
    table, monkeypatch
):
    classes = []
    build_classes = lexical_search._classes
    monkeypatch.setattr(
        lexical_search,
        "_classes",
        lambda *args: classes.extend(build_classes(*args).collect())
        or build_classes(*args),
    )
    docs = table(
        DOCS, [(i, f"fox w{i}") for i in range(300)] + [(300, "fox fox")]
    ).repartition(6)
    search(docs, table(ITEMS, [(1, "fox")]), BM25Settings(top_k=2))
    assert sorted(row.members for row in classes) == [[0, 1], [300]]


def test_supports_multiple_query_blocks_and_string_ids(table, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 600)
    docs, queries = (
        [(f"id {text_id}", text) for text_id, text in generate_texts(seed, size, 5)]
        for seed, size in ((2, 200), (3, 30))
    )
    hits_df = search(
        table("doc_id string, text string", docs),
        table("item_id string, text string", queries),
    )
    assert_same_rows(hits_df, bm25_top_k(docs, queries, 50, 20, 50))


def test_returns_empty_result_without_queries(table):
    hits_df = search(table(DOCS, [(1, "fox")]), table(ITEMS, []))
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert not hits_df.collect()
