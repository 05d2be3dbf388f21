import hashlib
import random

import pytest
from pyspark.sql import functions as F

from scoreloom.errors import InputError
from scoreloom.llm import exact_dedup
from scoreloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "keep, pick, fan_in, run_length",
    [("smallest", min, 2, 100), ("largest", max, 8, 5)],
)
def test_duplicate_groups_match_reference(table, keep, pick, fan_in, run_length):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 900)]
    rows = [
        (doc_id, "hot" if i % 3 < 1 or i < 2 else str(rng.randrange(400)))
        for i, doc_id in enumerate(ids)
    ]
    expected = []
    for doc_id, text in rows:
        group = [other_id for other_id, other_text in rows if other_text == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, pick(group), len(group), doc_id == pick(group), digest)
        )
    assert_same_rows(
        find_exact_duplicates(
            table("doc_id bigint, text string", rows), keep, fan_in, run_length
        ),
        expected,
    )


def test_keeps_one_row_per_text_for_edge_cases(table):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (5, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (6, "c"),
        (6, "c"),
        (6, "d"),
        (7, "x" * 3_000_000),
        (8, "x" * 3_000_000),
        (9, "x" * 2_999_999 + "y"),
    ]
    docs = table("doc_id bigint, text string", rows)
    assert_same_rows(
        find_exact_duplicates(docs).drop("text_sha256"),
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (None, 4, 2, False),
            (None, None, 2, True),
            (None, None, 2, False),
            (6, 6, 2, True),
            (6, 6, 2, False),
            (6, 6, 1, True),
            (7, 7, 2, True),
            (8, 7, 2, False),
            (9, 9, 1, True),
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs), [rows[i] for i in (0, 2, 3, 4, 6, 8, 10, 11, 13)]
    )


def test_runs_stay_sorted_and_bounded_in_every_merge_round(spark, monkeypatch):
    rounds, original_merge = [], exact_dedup._merge
    monkeypatch.setattr(
        exact_dedup,
        "_merge",
        lambda slices: rounds.append(original_merge(slices)) or rounds[-1],
    )
    skewed_df = spark.range(9600).selectExpr(
        "id AS doc_id", "string(least(id, 6400)) AS text"
    )
    find_exact_duplicates(skewed_df, fan_in=4, run_length=150)
    assert len(rounds) == 3
    for runs_df in rounds:
        max_length, is_sorted = runs_df.agg(
            F.max(F.size("run")), F.min(F.col("run") == F.sort_array("run"))
        ).first()
        assert is_sorted and max_length < 150


def test_fan_in_must_be_power_of_two(corpus):
    with pytest.raises(InputError):
        find_exact_duplicates(corpus([]), fan_in=3)
