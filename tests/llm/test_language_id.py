"""Tests for language identification: held-out accuracy and parity with unhashed naive Bayes."""

import math
from collections import Counter

import pytest

from feedpulse.llm import queries
from feedpulse.llm.language_id import (
    UNKNOWN_ODDS,
    LanguageModel,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpora import SYLLABLES, count_rows_by, documents, generate_text


def extract_ngrams(text: str) -> list[str]:
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_accuracy_on_held_out_documents(spark, week):
    predictions = queries.predicted_languages(spark, week).filter("held_out")
    labels = queries.read_table(spark, week, "documents")
    match_counts = count_rows_by(
        predictions.join(labels, "doc_id").selectExpr("lang_pred = lang"), "*"
    )
    assert 200 < match_counts.total() < 300
    assert match_counts[True,] / match_counts.total() > 0.98


def test_scores_match_naive_bayes_posteriors(spark):
    train_texts = {"x": ["ab abc", "Ba"], "y": ["abb cb ca"]}
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = LanguageModel.fit(
        documents(spark, [*rows, (1, "cb cb cb", None)]), smoothing=1.0
    )

    def joint_likelihood(lang: str) -> float:
        counts = Counter(extract_ngrams(" ".join(train_texts[lang])))
        total = counts.total() + model.log_probabilities.shape[1]
        return len(train_texts[lang]) * math.prod(
            (counts[g] + 1) / total for g in extract_ngrams("ab cb")
        )

    (prediction,) = identify_languages(
        documents(spark, [(1, "AB, 12 cb!")]), model
    ).collect()
    assert prediction.lang_pred == "y"
    unknown_likelihood = (
        len(rows)
        * UNKNOWN_ODDS
        / model.log_probabilities.shape[1] ** len(extract_ngrams("ab cb"))
    )
    evidence = sum(map(joint_likelihood, "xy")) + unknown_likelihood
    assert prediction.score == pytest.approx(joint_likelihood("y") / evidence, rel=1e-4)


def test_handles_edge_case_texts_and_scores_long_texts_in_full(spark):
    train_rows = [
        (n, generate_text(n, 30, lang), lang) for lang in SYLLABLES for n in range(40)
    ]
    model = LanguageModel.fit(documents(spark, [*train_rows, (0, None, "de")]), 20)
    mostly_german = (
        generate_text(1, 15_000, "fr") + " " + generate_text(2, 60_000, "de")
    )
    unspaced_russian = generate_text(3, 30_000, "ru").replace(" ", "").upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301 ²"),
        (4, mostly_german, "fr"),
        (5, unspaced_russian),
    ]
    corpus = documents(spark, [*rows, (None, "thing"), (None, "thing")])

    result = identify_languages(corpus, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    assert count_rows_by(result, "*") == Counter(
        [
            *((n, "und", 0) for n in (1, 2, 3)),
            (4, "de", 1),
            (5, "ru", 1),
            *[(None, "en", 1)] * 2,
        ]
    )
    identified = drop_unidentified(corpus, model)
    assert count_rows_by(identified, "doc_id", "score") == {
        (4, "extra"): 1,
        (5, "extra"): 1,
        (None, "extra"): 2,
    }


def test_text_in_unseen_language_is_rejected(spark):
    train_rows = [
        (n, generate_text(n, 300, lang), lang)
        for lang in ("de", "en")
        for n in range(40)
    ]
    model = LanguageModel.fit(documents(spark, train_rows))
    english = generate_text(50, 60)
    russian = generate_text(51, 60, "ru")
    known_lang_texts = [
        english,
        "thing",
        f"{english} {russian[:60]}",
        f"{english} {generate_text(52, 40, 'de')}",
    ]
    corpus = documents(
        spark, list(enumerate([*known_lang_texts, russian, "山川草木" * 5000]))
    )

    assert count_rows_by(drop_unidentified(corpus, model), "text") == Counter(
        zip(known_lang_texts)
    )
    for row in (
        identify_languages(corpus, model)
        .filter(f"doc_id >= {len(known_lang_texts)}")
        .collect()
    ):
        assert row.lang_pred in model.languages and 0 <= row.score < 0.01


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    corpus = documents(spark, [(1, "the same words", "y"), (2, "the same words", "x")])
    model = LanguageModel.fit(corpus)
    assert count_rows_by(identify_languages(corpus, model), "lang_pred", "score") == {
        ("x", 0.5): 2
    }
    assert drop_unidentified(corpus, model).isEmpty()


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    corpus = documents(spark, [(1, "word"), (2, "12")])
    model = LanguageModel.fit(corpus)
    assert count_rows_by(identify_languages(corpus, model), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert count_rows_by(drop_unidentified(corpus, model), "doc_id") == {(1,): 1}
