"""Tests for sentiment scoring with inlined and joined lexicons."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import with_tokens
from tests import datasets, plain
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    small_lexicon,
    texts,
)

PIECES = st.tuples(
    st.sampled_from(datasets.WORDS), st.sampled_from(datasets.SEPARATORS + [""])
)
TEXTS = st.lists(PIECES.map("".join), max_size=10).map("".join)


@pytest.fixture(scope="module")
def inlined(spark):
    return small_lexicon(spark)


@pytest.fixture(scope="module")
def joined(spark):
    return small_lexicon(spark, max_inlined_words=5)


@pytest.mark.parametrize("way", ["inlined", "joined"])
def test_scores_match_known_values(spark, request, way):
    cases = {
        "I love Spark": (0.8, 0.0, 0.2),
        "not good": (0.0, 0.713, 0.287),
        "good": (1.0, 0.0, 0.0),
        "very bad!!": (0.0, 0.814, 0.186),
        "good but AWFUL": (0.208, 0.687, 0.104),
        "good stupid!!!": (0.5, 0.5, 0.0),
        "I": (0.0, 0.0, 0.0),
        "": (0.0, 0.0, 0.0),
        None: (None, None, None),
    }
    scored = request.getfixturevalue(way).score(texts(spark, list(cases)))
    assert {row[1]: row[2:] for row in collect_sorted_rows(scored)} == cases


def test_context_rules_adjust_word_valences(spark, inlined):
    cases = {
        "GOOD day": [2.733, 0],
        "GOOD DAY": [2, 0],
        "GOOD 42": [2.733, 0],
        "very xx yy good": [0, 0, 0, 2 + 0.293 * 0.9],
        "very xx yy zz good": [0, 0, 0, 0, 2],
        "very not good": [0, 0, 2 * -0.74 - 0.293 * 0.95],
        "super good": [1.5, 2],
        "slightly faint": [0, 0.1 - 0.293],
        "not meh": [0, 0],
        "good BUT bad but good": [1, 0, -3.75, 0, 3],
        ":D (good) :-)": [2.733, 2],
    }
    explained = inlined.explain(texts(spark, list(cases))).select(
        "text", "word_no", "valence"
    )
    expected = [
        (t, pos, v)
        for t, values in cases.items()
        for pos, v in enumerate(values, start=1)
    ]
    assert_same_rows(explained, expected)


@given(st.lists(TEXTS, min_size=60, max_size=60))
def test_scores_match_reference_for_arbitrary_text(spark, inlined, values):
    scored = inlined.score(texts(spark, values)).drop("text")
    assert collect_sorted_rows(scored) == collect_sorted_rows(
        [(i, *plain.sentiment_scores(v)) for i, v in enumerate(values)]
    )


def test_joined_and_inlined_lexicons_give_same_results(spark, awkward, inlined, joined):
    assert inlined.is_inlined and not joined.is_inlined
    tweets = spark.read.parquet(f"{awkward}/tweets.parquet").select("row_id", "text")
    assert_same_rows(joined.score(tweets), inlined.score(tweets))
    assert_same_rows(
        joined.explain(tweets).drop("text"), inlined.explain(tweets).drop("text")
    )
    posts = with_tokens(tweets)
    assert_same_rows(joined.score_tokens(posts), inlined.score_tokens(posts))


def test_score_tokens_ignores_negations_removed_by_tokenization(spark, inlined):
    scored = inlined.score_tokens(with_tokens(texts(spark, ["not good", "never good"])))
    assert dict(scored.select("token_text", "positive_sentiment").collect()) == {
        "good": 1.0,
        "never good": 0.0,
    }


def test_lexicon_words_support_special_characters(spark):
    words = ["\\o/", ":'(", '"q"', "${x}", "😀😀", "%s%"]
    lexicon_df = frame(spark, "sentiment_lexicon", [(word, 1.0) for word in words])
    lexicon = Lexicon(lexicon_df, frame(spark, "sentiment_modifiers", []))
    explained = lexicon.explain(texts(spark, words)).select("word", "valence")
    assert dict(explained.collect()) == dict.fromkeys(words, 1.0)
