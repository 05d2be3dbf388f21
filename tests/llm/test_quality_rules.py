import pytest

from scoreloom.llm.quality_rules import QualityRules, clean_documents
from tests.llm.plain import collect_sorted, generate_prose


# The low-quality lines are synthetic test data.
@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | News | Sport | About our team", "navigation"),
        ("Shop > Garden > Tools", "navigation"),
        ("Read more…", "navigation"),
        ("This site uses cookies to improve your visit.", "boilerplate"),
        ("buy buy buy cheap cheap cheap now now.", "boilerplate"),
        ("Posted in misc", "punctuation"),
        ("Win$$$ big*** prizes### today.", "punctuation"),
        ("AMAZING!! OFFER!! INSIDE!!", "punctuation"),
        ("Yes.", None),
        ("It costs $5 & up.", None),
        ("The steps are as follows:", None),
        ("这是一个完整的句子。", None),
        ("a wrapped line of ordinary prose need not end where its sentence does", None),
    ],
)
def test_each_line_rule(line, rule):
    assert QualityRules().failed_rule(line, is_repeat=False) == rule


def test_removes_failing_lines_and_preserves_the_rest(corpus):
    body = generate_prose(1, 200)
    footer = "Thanks for reading this little page."
    text = f"Home | News | Sport\n{body}\n\n{footer}\n{footer}\nmisc"
    row = clean_documents(corpus([text])).first()
    assert row.clean_text == f"{body}\n\n{footer}"
    assert (tuple(row.removed_lines), row.n_dup_lines, row.n_symbols, row.kept) == (
        (1, 1, 1),
        1,
        2,
        True,
    )


def test_document_thresholds_are_inclusive(corpus):
    passage = "one two three four five"
    seventy_char_line = "a b c d e f g h i " + "j" * 51 + "."
    cases = {
        "a b c d e f g h i j.": None,
        "a b c d e f g h i.": "too_short",
        f"{passage} {generate_prose(1, 40)} {passage}": None,
        f"{passage} {generate_prose(1, 39)} {passage}": "repetitive",
        f"{seventy_char_line}\n{'#' * 30}": None,
        f"{seventy_char_line}\n{'#' * 31}": "lost_too_much",
        generate_prose(2, 400_000): None,
        "": "too_short",
        None: "too_short",
    }
    rows = collect_sorted(clean_documents(corpus(cases)))
    assert [(row.reject_reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_repeated_ngrams_are_counted_per_document(corpus):
    rows = collect_sorted(
        clean_documents(
            corpus(["a b c d e", "a b c d e", "x x x x x x é😀", "x x x"]).coalesce(1)
        )
    )
    counts = [(row.n_words, row.word_chars, row.n_repeat_words) for row in rows]
    assert counts == [(5, 5, 0), (5, 5, 0), (7, 8, 6), (3, 3, 0)]
