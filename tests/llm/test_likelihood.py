import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.likelihood import (
    fit_language_model,
    score_texts,
    score_with_baseline,
)
from tests.llm.plain import collect_sorted, generate_prose, segmentations, split_words


def test_score_sums_over_all_segmentations(corpus, vocabulary):
    texts = ["Hello there", "naïve\t\n 𓀀x 42", "unseen▁mark", "a", "", None]
    for text, row in zip(texts, collect_sorted(score_texts(corpus(texts), vocabulary))):
        word_log_probs = [
            np.logaddexp.reduce(list(segmentations(f" {word}", vocabulary).values()))
            for word in split_words(text)
        ]
        assert row.n_tokens == len(word_log_probs) + 1
        assert row.score == pytest.approx(
            (sum(word_log_probs) + vocabulary.log_probs[vocabulary.end_id])
            / math.log(10)
        )


def test_em_step_adds_expected_piece_counts_to_pretrained_prior(corpus, vocabulary):
    model = fit_language_model(
        corpus(["there There", "other", None]), vocabulary, prior_pieces=5
    )
    expected = 5 * np.exp(vocabulary.log_probs)
    expected[vocabulary.end_id] += 3
    for word in ("there", "there", "other"):
        log_probs = segmentations(f" {word}", vocabulary)
        for ids, log_prob in log_probs.items():
            np.add.at(
                expected,
                list(ids),
                math.exp(log_prob - np.logaddexp.reduce(list(log_probs.values()))),
            )
    assert (model.n_tokens, model.n_distinct, model.n_texts) == (6, 3, 3)
    np.testing.assert_allclose(
        np.exp(model.vocabulary.log_probs), expected / expected.sum(), rtol=1e-9
    )


def test_fitted_model_favors_held_out_prose_over_noise(corpus, vocabulary):
    model = fit_language_model(
        corpus([generate_prose(seed, 400) for seed in range(30)]), vocabulary, n_steps=2
    )
    held_out_df = corpus([generate_prose(99, 200), generate_prose(99, 200)[::-1]])
    before, after = (
        collect_sorted(score_texts(held_out_df, vocab))
        for vocab in (vocabulary, model.vocabulary)
    )
    assert (
        after[0].score > 0.7 * before[0].score and after[0].score > 0.7 * after[1].score
    )


@pytest.mark.parametrize("broadcast_words", [0, 2, 1000])
def test_baseline_is_independent_of_broadcast_size(
    table, corpus, vocabulary, broadcast_words
):
    training_texts = ["a a a b b c", "A " + "long" * 20, None]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), ""]
    )
    rows = [(1, "a c c new"), (1, "a c c new"), (None, "long" * 20), (None, None)]
    model = fit_language_model(corpus(training_texts), vocabulary, n_steps=0)
    result_df = score_with_baseline(
        table("doc_id bigint, text string", rows), model, broadcast_words
    )
    for (doc_id, text), row in zip(
        rows, result_df.orderBy(-result_df.n_tokens).collect(), strict=True
    ):
        token_counts = [counts[token] for token in [*split_words(text), ""]]
        assert (row.doc_id, row.n_tokens, row.n_known) == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.word_score == pytest.approx(
            sum(math.log10((n + 1) / (11 + 5 + 1)) for n in token_counts)
        )


def test_empty_corpus_preserves_pretrained_log_probs(corpus, vocabulary):
    model = fit_language_model(corpus([]), vocabulary)
    np.testing.assert_allclose(model.vocabulary.log_probs, vocabulary.log_probs)
    row = score_with_baseline(corpus(["two words"]), model).first()
    assert (row.n_tokens, row.n_known, row.word_score) == (3, 0, 0.0)


def test_very_long_word_does_not_underflow(corpus, vocabulary):
    short_row, long_row = collect_sorted(
        score_texts(corpus(["ab" * 20_000, "ab" * 40_000]), vocabulary)
    )
    assert long_row.score == pytest.approx(2 * short_row.score, rel=1e-3)


def test_splitting_long_words_does_not_affect_scoring_or_training(
    corpus, vocabulary, monkeypatch
):
    # Synthetic inputs: a base64 blob, text without spaces and a repeated character sequence that cannot be split.
    blob = base64.b64encode(random.Random(0).randbytes(3000)).decode()
    docs = corpus(
        [f"see {blob} {blob} there", "数据处理𓀀naïve。" * 200, "a" * 700, None]
    )
    results = []
    for part_bytes in (2**30, 3):
        monkeypatch.setattr("scoreloom.llm.likelihood.PART_BYTES", part_bytes)
        fitted_vocab = fit_language_model(docs, vocabulary).vocabulary
        results.append(
            [
                *np.exp(fitted_vocab.log_probs),
                *(row.score for row in collect_sorted(score_texts(docs, fitted_vocab))),
            ]
        )
    np.testing.assert_allclose(*results, rtol=1e-8)


def test_splits_text_without_spaces_into_short_parts(vocabulary):
    text = "数据处理。" * 5000
    parts, parent_indices = vocabulary.split_long(pa.array(["short", text, "end"]), 128)
    first, *middle, last = parts.to_pylist()
    assert (first, b"".join(middle).decode(), last) == (b"short", text, b"end")
    assert max(map(len, middle)) < 140 and parent_indices.tolist() == [
        0,
        *[1] * len(middle),
        2,
    ]
