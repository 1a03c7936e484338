"""Tests for text cleaning, tokenization and date parsing."""

from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st

from feedpulse.functions import text, times
from feedpulse.operators import tokens
from tests import datasets, plain
from tests.support import assert_same_rows, collect_sorted_rows, texts

FRAGMENTS = [
    *datasets.WORDS,
    *datasets.SEPARATORS,
    "http://",
    "https:é//",
    "…",
    "~",
    "#",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


def test_tokenizes_known_cases(spark):
    cases = {
        "RT @Ann_B: I LOVE #Spark &amp; Kafka! https://t.co/Ab1": [
            "ann",
            "love",
            "spark",
            "kafka",
        ],
        "café naïve 😀": ["caf", "nave"],
        "see http://x.io/a#frag~tail": ["see", "frag", "tail"],
        "HTTP://X.IO/ab": ["http", "io", "ab"],
        "http://t.co/a…next word": ["word"],
        "not good, don't go, isn't bad": ["good", "go", "isn", "bad"],
        "go go 42 x": ["go", "go", "42"],
    }
    result = tokens.with_tokens(texts(spark, [*cases, "the a I !!!", "", None]))
    assert dict(result.select("text", "tokens").collect()) == cases


def test_posts_without_tokens_can_be_kept(spark):
    result = tokens.with_tokens(texts(spark, ["go", "the", None]), keep_empty=True)
    assert collect_sorted_rows(result.select("row_id", "tokens")) == [
        (0, ["go"]),
        (1, None),
        (2, None),
    ]


def test_stop_words_are_configurable(spark):
    posts = texts(spark, ["the spark"])
    assert tokens.with_tokens(posts, stop_words=["spark", "it's"]).first().tokens == [
        "the"
    ]
    assert tokens.with_tokens(posts, stop_words=[]).first().tokens == ["the", "spark"]


@given(st.lists(TEXTS, min_size=40, max_size=40))
def test_cleaning_and_tokenization_match_reference(spark, values):
    result = texts(spark, values).select(
        "row_id", text.clean_text().alias("clean"), text.tokens()
    )
    result = result.withColumn("cleaned_again", text.clean_text("clean"))
    expected = [
        (i, plain.clean(v), plain.tokens(v), plain.clean(v))
        for i, v in enumerate(values)
    ]
    assert_same_rows(result, expected)


def test_parses_only_feed_date_format(spark):
    valid_dates = {
        "Mon Feb 26 09:05:00 +0000 2024": datetime(2024, 2, 26, 9, 5),
        "Sun Feb 29 00:10:00 +0530 2024": datetime(2024, 2, 28, 18, 40),
        "Wed Dec 31 15:59:59 -0800 1969": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_dates = [
        "Wed Feb 29 09:05:00 +0000 2023",
        "Mon Feb 26 24:00:00 +0000 2024",
        "Mon Feb 26 09:05:60 +0000 2024",
        "Mon Feb 26 09:05:00 +0060 2024",
        "Mon Feb 26 09:05:00 +0000 0000",
        "Mon FEB 26 09:05:00 +0000 2024",
        "Xyz Feb 26 09:05:00 +0000 2024",
        "Mon Feb  6 09:05:00 +0000 2024",
        "Mon Feb 26 09:05:00 +0000 2024 ",
        "2024-02-26T09:05:00Z",
        "",
        None,
    ]
    dates = texts(spark, [*valid_dates, *invalid_dates], "created_at")
    result = dict(
        collect_sorted_rows(dates.select("created_at", times.parse_created_at()))
    )
    assert result == valid_dates | dict.fromkeys(invalid_dates)


def test_truncates_to_day_and_hour_in_utc(spark):
    dates = ["Mon Feb 26 23:45:00 +0000 2024", "Wed Dec 31 23:59:59 +0000 1969"]
    timestamp = times.parse_created_at("text")
    result = texts(spark, dates).select(
        "row_id", times.utc_date(timestamp), times.utc_hour(timestamp)
    )
    assert collect_sorted_rows(result) == [
        (0, date(2024, 2, 26), datetime(2024, 2, 26, 23)),
        (1, date(1969, 12, 31), datetime(1969, 12, 31, 23)),
    ]
