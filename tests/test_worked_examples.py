"""Tests that check reports against hand-calculated results on a small synthetic feed."""

from datetime import date, datetime, timedelta

import pytest

from feedpulse.plans.catalog import named_queries
from tests import datasets
from tests.datasets import format_feed_date
from tests.support import assert_same_rows

MONDAY = date(2024, 2, 26)
WEDNESDAY = date(2024, 2, 28)

# "good spark" has positive weight 3, neutral 1. In "not good rain", "good" scores -1.48: negative weight 2.48, neutral 2.
GOOD = (0.75, 0.0, 0.25)
BAD = (0.0, 0.75, 0.25)
PLAIN = (0.0, 0.0, 1.0)
UNSCORED = (None,) * 3


def timestamp_at(hours: float, seconds: int = 0) -> datetime:
    return datasets.START + timedelta(hours=hours, seconds=seconds)


def make_tweet(
    row_id, received_at, tweet_id, created_at, text, lang, favorites=None, of=None
) -> tuple:
    return (
        row_id,
        received_at,
        tweet_id,
        created_at,
        text,
        lang,
        None,
        99,
        favorites,
        of,
    )


BEFORE_TEN = format_feed_date(timestamp_at(10, -1))
MONDAY_NIGHT = "Tue Feb 27 00:30:00 +0100 2024"

TABLES = {
    "tweets": [
        make_tweet(
            1,
            timestamp_at(9),
            10,
            format_feed_date(timestamp_at(9)),
            "good spark",
            "en",
            favorites=1,
        ),
        make_tweet(
            2, timestamp_at(10), 11, BEFORE_TEN, "good spark", "en", of=(10, 5, 7)
        ),
        # Redelivered two hours and one second after its event time.
        make_tweet(
            3, timestamp_at(12), 11, BEFORE_TEN, "good spark", "en", of=(10, 5, 8)
        ),
        # The retweet count has decreased, and the record arrives exactly two hours before its event time.
        make_tweet(
            4,
            timestamp_at(49),
            12,
            format_feed_date(timestamp_at(51)),
            "#Spark spark",
            None,
            of=(10, 3, None),
        ),
        make_tweet(
            5,
            timestamp_at(24, -1),
            21,
            MONDAY_NIGHT,
            "bad rain",
            "und",
            of=(20, 5, None),
        ),
        make_tweet(
            6, timestamp_at(48), 31, None, "not good rain", "en", of=(30, None, 9)
        ),
        make_tweet(7, timestamp_at(50), 30, "2024-02-28", "not good rain", "en"),
        make_tweet(
            8,
            timestamp_at(51),
            40,
            format_feed_date(timestamp_at(51)),
            "zzz",
            "EN",
            favorites=9,
        ),
        make_tweet(
            9, timestamp_at(51.5), 50, format_feed_date(timestamp_at(51.5)), "", "fr"
        ),
        make_tweet(
            10,
            timestamp_at(52),
            60,
            format_feed_date(timestamp_at(52)),
            None,
            "fr",
            favorites=2,
        ),
        (11, timestamp_at(53)),
    ],
    "topic_log": [
        ("raw_feed", 0, 0, timestamp_at(9), None, b'{"id":1,"text":"bad rain"}'),
        ("raw_feed", 0, 1, timestamp_at(10, -1), None, b'{"limit":null}'),
        ("raw_feed", 0, 5, timestamp_at(10), None, None),
        ("raw_feed", 0, 6, timestamp_at(9.5), None, b"false"),
        ("raw_feed", 0, 7, timestamp_at(10), None, b'{"id":"2","text":"zzz"}'),
        ("raw_feed", 0, 8, timestamp_at(10), None, b"{}"),
        (
            "tweet_input",
            0,
            0,
            timestamp_at(50),
            None,
            b'{"id":1,"text":"bad rain","favorite_count":4}',
        ),
        ("tweet_input", 0, 1, timestamp_at(1), None, b'{"id":1,"text":"older"}'),
        (
            "tweet_input",
            0,
            20,
            timestamp_at(1),
            None,
            b'{"id":2,"text":"good spark","favorite_count":1}',
        ),
        ("tweet_input", 1, 10, timestamp_at(1), None, b'{"id":2,"text":"zzz"}'),
        (
            "tweet_input",
            1,
            14,
            timestamp_at(1),
            None,
            b'{"id":2,"favorite_count":"100+"}',
        ),
        ("tweet_input", 1, 15, timestamp_at(1), None, b'{"text":"no id"}'),
    ],
    "offset_commits": [
        ("analysis", "tweet_input", 1, 15, timestamp_at(1)),
        ("analysis", "tweet_input", 1, 9, timestamp_at(2)),
        *[("analysis", "tweet_input", 1, 12, timestamp_at(2))] * 2,
        ("analysis", "tweet_input", 7, 1, timestamp_at(2)),
        ("relay", "raw_feed", 0, 99, timestamp_at(2)),
    ],
    "feed_lines": [
        ("a", "{}"),
        ("a", '{"limit":1}'),
        ("a", ""),
        ("b", '"é"'),
        *[("b", "{}")] * 2,
    ],
    "word_vectors": [("spark", [1, 0]), ("rain", [0, 1]), ("Good", [9, 9])],
    "sentiment_lexicon": [("good", 2.0), ("bad", -2.0)],
    "sentiment_modifiers": [("not", "negator")],
    # The zero vector of "zzz" is equidistant from the first two centers.
    "saved_model": [(2, [0, 1], 1.0), (1, [1, 0], 1.0), (3, [9, 9], 1.0)],
}

EXPECTED = {
    "consumer_lag": [
        ("analysis", "tweet_input", 0, None, 21, 21, 3),
        ("analysis", "tweet_input", 1, 12, 16, 4, 2),
        ("relay", "raw_feed", 0, 99, 9, 0, 0),
    ],
    "dump_quality_by_file": [("a", 3, 13, 1, 1, 1), ("b", 3, 8, 2, 0, 1)],
    "stream_feed_health": [
        (timestamp_at(9), 3, 1, 1, 1, 45),
        (timestamp_at(10), 3, 2, 0, 1, 25),
    ],
    "stream_tag_with_saved_model": [
        (0, 0, 1, 2, *BAD),
        (0, 7, None, 1, *PLAIN),
        (0, 8, None, None, *UNSCORED),
    ],
    "stream_upsert_posts": [
        (1, 0, 0, "bad rain", 4, *BAD),
        (2, 1, 14, None, None, *UNSCORED),
    ],
    "engagement_leaderboard": [
        ("retweets", 1, 10, 5, "good spark"),
        ("retweets", 2, 20, 5, None),
        ("retweets", 3, 30, 0, "not good rain"),
        ("retweets", 4, 40, 0, "zzz"),
        ("retweets", 5, 50, 0, ""),
        ("retweets", 6, 60, 0, None),
        ("favorites", 1, 30, 9, "not good rain"),
        ("favorites", 2, 40, 9, "zzz"),
        ("favorites", 3, 10, 8, "good spark"),
        ("favorites", 4, 60, 2, None),
    ],
    "retweet_growth_by_day": [
        (10, MONDAY, 1, 5, None),
        (10, WEDNESDAY, 1, 5, 0),
        (20, MONDAY, 1, 5, None),
    ],
    "unseen_originals": [(20, 1, 5, timestamp_at(24, -1))],
    "latest_versus_newest": [(10, 11, 5, 12, 3, timestamp_at(51))],
    "stream_engagement_leaders": [
        (MONDAY, "retweets", 10, 11, 5),
        (MONDAY, "favorites", 10, 11, 8),
        (WEDNESDAY, "retweets", 10, 11, 5),
        (WEDNESDAY, "favorites", 40, 40, 9),
    ],
    "stream_latest_engagement": [
        (10, 11, 5, 7, BEFORE_TEN, 4),
        (20, 21, 5, None, MONDAY_NIGHT, 1),
        (30, 30, 0, None, "2024-02-28", 2),
        (40, 40, 0, 9, format_feed_date(timestamp_at(51)), 1),
        (50, 50, 0, None, format_feed_date(timestamp_at(51.5)), 1),
        (60, 60, 0, 2, format_feed_date(timestamp_at(52)), 1),
    ],
    "vocabulary_counts": [
        ("good", 5, 5, False, True),
        ("spark", 5, 4, True, False),
        ("bad", 1, 1, False, True),
        ("rain", 3, 3, True, False),
        ("zzz", 1, 1, False, False),
    ],
    "vector_coverage": [
        ("en", 5, 0, 0, 10, 5, 0.5),
        ("und", 3, 1, 0, 4, 3, 0.75),
        ("EN", 1, 0, 1, 1, 0, 0.0),
        ("fr", 2, 2, 0, 0, 0, None),
    ],
    "stream_trending_words": [
        (MONDAY, 1, "good", 3, 3.0),
        (MONDAY, 2, "spark", 3, 3.0),
        (MONDAY, 3, "bad", 1, 1.0),
        (MONDAY, 4, "rain", 1, 1.0),
        (WEDNESDAY, 1, "good", 2, 3.8),
        (WEDNESDAY, 2, "spark", 1, 2.8),
        (WEDNESDAY, 3, "rain", 2, 2.6),
        (WEDNESDAY, 4, "zzz", 1, 1.0),
        (WEDNESDAY, 5, "bad", 0, 0.6),
    ],
    "sentiment_by_hour": [
        (timestamp_at(9), 3, *GOOD),
        (timestamp_at(23), 1, *BAD),
        (timestamp_at(51), 3, 0.0, 0.0, 2 / 3),
    ],
    "stream_sentiment_windows": [
        *((timestamp_at(hour), 2, *GOOD) for hour in range(4, 10)),
        *((timestamp_at(hour), 1, *BAD) for hour in range(18, 24)),
        *((timestamp_at(hour), 3, 0.0, 0.0, 2 / 3) for hour in range(46, 52)),
    ],
    "keyword_sentiment": [
        ("good", 5, 0.45, 0.2216, 0.3284),
        ("spark", 4, 0.5625, 0.0, 0.4375),
        ("bad", 1, *BAD),
        ("rain", 3, 0.0, 1.858 / 3, 1.142 / 3),
        ("zzz", 1, *PLAIN),
    ],
    "engagement_by_sentiment": [
        ("positive", 1, 1, 5, 7),
        ("negative", 1, 0, 0, 0),
        ("neutral", 2, 0, 0, 9),
        ("unscored", 1, 0, 0, 2),
    ],
    "sentiment_drivers_by_day": [
        (MONDAY, "positive", 1, "good", 3, 6.0),
        (MONDAY, "negative", 1, "bad", 1, -2.0),
        (WEDNESDAY, "negative", 1, "good", 2, -2.96),
    ],
    "sentiment_lost_by_cleaning": [
        ("positive", "positive", 3, 1.0),
        ("negative", "negative", 1, 1 / 3),
        ("negative", "positive", 2, 2 / 3),
        ("neutral", "neutral", 2, 1.0),
    ],
    "cluster_top_words": [
        (1, 1, "spark", 4, 1.0),
        (1, 2, "good", 3, 0.6),
        (1, 3, "zzz", 1, 1.0),
        (2, 1, "rain", 3, 1.0),
        (2, 2, "good", 2, 0.4),
        (2, 3, "bad", 1, 1.0),
    ],
    "cluster_exemplars": [
        (1, 1, 1, "good spark", 3, 0.0),
        (1, 2, 4, "spark spark", 1, 0.0),
        (2, 1, 5, "bad rain", 1, 0.0),
        (2, 2, 6, "good rain", 2, 0.0),
    ],
    "cluster_engagement": [(1, 2, 5, 16, 10), (2, 2, 5, 0, 20)],
    "cluster_trend_by_day": [
        (MONDAY, 1, 3, 0.75, None, 0.75, 0.0),
        (MONDAY, 2, 1, 0.25, None, 0.0, 0.75),
        (MONDAY, 3, 0, 0.0, None, None, None),
        (WEDNESDAY, 1, 2, 1.0, -1, 0.0, 0.0),
        (WEDNESDAY, 2, 0, 0.0, -1, None, None),
        (WEDNESDAY, 3, 0, 0.0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(spark, tiny, name):
    assert_same_rows(named_queries()[name](spark, tiny), EXPECTED[name])
