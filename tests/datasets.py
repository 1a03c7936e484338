"""Builders for small test datasets. All messages, valid or malformed, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 2, 26, tzinfo=UTC)
VECTOR_DIM = 100

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COUNT_FIELDS = [("retweet_count", pa.int64()), ("favorite_count", pa.int64())]
_MODEL_FIELDS = [
    ("cluster_id", pa.int64()),
    ("center", pa.list_(pa.float64())),
    ("weight", pa.float64()),
]
TABLE_SCHEMAS = {
    "tweets": [
        ("row_id", pa.int64()),
        ("received_at", _TIMESTAMP_TYPE),
        ("id", pa.int64()),
        ("created_at", pa.string()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("user_id", pa.int64()),
        *_COUNT_FIELDS,
        ("retweeted_status", pa.struct([("id", pa.int64()), *_COUNT_FIELDS])),
    ],
    "feed_lines": [("file_name", pa.string()), ("raw_line", pa.string())],
    "topic_log": [
        ("topic", pa.string()),
        ("partition_id", pa.int64()),
        ("msg_offset", pa.int64()),
        ("msg_ts", _TIMESTAMP_TYPE),
        ("msg_key", pa.binary()),
        ("payload", pa.binary()),
    ],
    "offset_commits": [
        ("group_name", pa.string()),
        ("topic", pa.string()),
        ("partition_id", pa.int64()),
        ("next_offset", pa.int64()),
        ("committed_at", _TIMESTAMP_TYPE),
    ],
    "word_vectors": [("word", pa.string()), ("vector", pa.list_(pa.float32()))],
    "sentiment_lexicon": [("word", pa.string()), ("valence", pa.float64())],
    "sentiment_modifiers": [("word", pa.string()), ("kind", pa.string())],
    "start_model": _MODEL_FIELDS,
    "saved_model": _MODEL_FIELDS,
}
TABLE_SCHEMAS["deletion_log"] = TABLE_SCHEMAS["topic_log"]

VALENCES = {
    "love": 3.0,
    "best": 3.0,
    "good": 2.0,
    "super": 1.5,
    "meh": 0.0,
    "faint": 0.1,
    "no": -1.0,
    "stupid": -2.0,
    "bad": -2.5,
    "awful": -3.0,
    "naïve": -1.1,
    "well-made": 1.8,
    ":)": 1.6,
    ":d": 2.0,
    "<3": 2.4,
}
MODIFIERS = {
    "very": "booster",
    "really": "booster",
    "super": "booster",
    "slightly": "dampener",
    "not": "negator",
    "never": "negator",
    "don't": "negator",
}

TOPIC_WORDS = (
    "spark kafka stream table rain snow storm wind goal match team coach 42".split()
)
WORDS = [
    *TOPIC_WORDS * 2,
    *VALENCES,
    *MODIFIERS,
    *"GOOD AWFUL NAÏVE VERY BUT but But, :D (good) bad!! good? ?? !!! the I x RT @Ann_B:".split(),
    *"#Spark &amp; https://t.co/Ab1 http://x.io/a#frag HTTP://X.IO/ab café 😀 日本語 zzz".split(),
    *['"quoted"', "back\\slash", "good\u00a0bad", "line\u2028break", "\x01\x02"],
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\r\n", "\x0b", "\x0c"]

EDGE_CASE_LINES = [
    "",
    " ",
    "plain text about a limit",
    '{"id":1,"text":"cut',
    '{"id":1}{"id":2}',
    '{"id":1} x',
    "{'id':1}",
    "false",
    "null",
    "420",
    '"limit"',
    '["limit"]',
    '[{"id":1}]',
    "{}",
    ' \t{"id":5,"text":"padded good"} ',
    '{"limit":null}',
    '{ "timestamp_ms": "1", "limit" : {"track": 97} }',
    '{"\\u006cimit":1}',
    '{"Limit":1,"ID":7,"user":{"limit":1}}',
    '{"delete":{"status":{"id":1}}}',
    '{"id":"8","text":8,"created_at":{},"favorite_count":"100+","user":"ann"}',
    '{"id":9.0,"text":["good"],"favorite_count":1e2,"user":{"screen_name":5}}',
    '{"id":9223372036854775807,"text":"\\ud83d\\ude00 \\"good\\" \\/ \\\\"}',
    '{"id":9223372036854775808,"text":null,"retweeted_status":null}',
    '{"id":10,"retweeted_status":[{"id":1}],"reply_count":1}',
    '{"id":11,"retweeted_status":"yes","reply_count":1}',
    '{"id":12,"retweeted_status":{},"reply_count":-1,"entities":{"hashtags":{}}}',
    '{"id":13,"retweeted_status":{"id":1},"reply_count":1.0}',
    '{"id":14,"retweeted_status":{"id":1,"retweet_count":"100+","user":{"screen_name":null}},'
    '"reply_count":2,"entities":{"hashtags":[{"text":"A"},null,7,{"text":7},{},[],{"text":"A"}]}}',
    '{"k1":[[1,2.5],[],["x:\\"1"]],"k2":{"a":true,"b":-0.5e-3},"k3":"\\":"}',
]
EDGE_CASE_PAYLOADS = [
    None,
    b"\xff\xfe{}",
    b'{"text":"\xc3"}',
    b'{"id":3,\n"text":"two lines"}',
]


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write a Parquet dataset from tuple or dict rows. Omitted tables are written empty."""
    for table_name, fields in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def to_arrow(table_name: str, rows: list) -> pa.Table:
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def read(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def format_feed_date(timestamp: datetime) -> str:
    return timestamp.strftime("%a %b %d %H:%M:%S +0000 %Y")


def make_static_tables() -> dict[str, list]:
    """Build the word lookup tables and models with non-contiguous, unsorted cluster ids."""
    rng = np.random.RandomState(1)
    vocabulary = [*TOPIC_WORDS, "good", "bad", "love", "Spark", "unused"]
    centers = (rng.standard_normal((2, 4, VECTOR_DIM)) / 10).tolist()
    return {
        "word_vectors": [
            (word, rng.standard_normal(VECTOR_DIM).tolist()) for word in vocabulary
        ],
        "sentiment_lexicon": list(VALENCES.items()),
        "sentiment_modifiers": list(MODIFIERS.items()),
        "start_model": list(zip([7, 2, 30, 4], centers[0], [1.0] * 4)),
        "saved_model": [
            *zip([7, 2, 30, 4], centers[1], [5.0, 50.0, 1.0, 9.0]),
            (5, centers[1][0], 2.0),
            (11, [9.0] * VECTOR_DIM, 1e-9),
        ],
    }


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with low-cardinality ids and counts, so that ties and duplicates are common."""
    rng = random.Random(7)
    tweets = [
        _random_tweet(rng, row_id) for row_id in rng.sample(range(-50, 5000), 400)
    ]
    tweets.append(
        tweets[0] | {"row_id": 6000, "text": "very GOOD spark, but not bad! " * 800}
    )
    # Add a day with only a control message, and rows on both sides of a day boundary.
    tweets.append({"row_id": 6001, "received_at": START + timedelta(days=2, hours=1)})
    midnight = START + timedelta(days=1)
    tweets.append(tweets[1] | {"row_id": 6002, "received_at": midnight})
    tweets.append(
        tweets[1] | {"row_id": 6003, "received_at": midnight - timedelta.resolution}
    )

    lines = [_random_message(rng) for _ in range(120)] + EDGE_CASE_LINES
    lines += rng.sample(lines, 20)
    payloads = [line.encode() for line in lines] + EDGE_CASE_PAYLOADS
    records = []
    for topic in ("raw_feed", "tweet_input"):
        offsets = {0: 0, 1: 3_000_000_000, 2: 5}
        for payload in rng.sample(payloads, len(payloads)):
            partition = rng.choice([0, 0, 0, 1, 1, 2])
            key = rng.choice([None] * 5 + [b"key", b"\xff"])
            records.append(
                (
                    topic,
                    partition,
                    offsets[partition],
                    _random_arrival_time(rng),
                    key,
                    payload,
                )
            )
            offsets[partition] += rng.choice([1, 1, 1, 4])
    records.append(("tweet_input", 3, 0, START + timedelta(days=2), None, b"broken"))
    records.append(("Raw_Feed", 0, 2, START, None, b"{}"))

    commits = [
        ("analysis", "tweet_input", 0, 90, START),
        ("analysis", "tweet_input", 0, 20, START + timedelta(hours=1)),
        ("analysis", "tweet_input", 0, 25, START + timedelta(hours=1)),
        ("analysis", "tweet_input", 0, 25, START + timedelta(hours=1)),
        ("analysis", "tweet_input", 1, 4_000_000_000, START),
        ("analysis", "raw_feed", 2, 40, START),
        ("Analysis", "tweet_input", 2, 30, START),
        ("relay", "raw_feed", 1, 7, START),
        ("counter", "raw_feed", 9, 1, START),
        ("counter", "gone", 0, 1, START),
    ]
    return make_static_tables() | {
        "tweets": tweets,
        "feed_lines": [(f"dump-{rng.randrange(3)}.txt", line) for line in lines],
        "topic_log": records,
        "offset_commits": commits,
    }


def _random_arrival_time(rng: random.Random) -> datetime:
    return START + timedelta(days=rng.choice([0, 1, 4]), minutes=30 * rng.randrange(48))


def _random_tweet(rng: random.Random, row_id: int) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_count() -> int | None:
        return maybe_null(rng.randrange(4))

    def random_id() -> int | None:
        return maybe_null(2**53 + rng.randrange(90))

    received_at = _random_arrival_time(rng)
    delay = timedelta(seconds=rng.choice([0, 5, 5, 5, 7200, 7201, -7200, -7201, 90000]))
    date = format_feed_date(received_at - delay)
    dates = [date] * 14 + [
        date.replace("+0000", "+0530"),
        date.replace("+0000", "-0100"),
    ]
    dates += [
        None,
        "",
        date.lower(),
        date + "\n",
        "Fri Feb 30 09:05:00 +0000 2024",
        "2024-02-26",
    ]
    words = rng.choices(WORDS, k=rng.randrange(1, 12))
    text = "".join(word + rng.choice(SEPARATORS) for word in words)
    snapshot = {
        "id": random_id(),
        "retweet_count": random_count(),
        "favorite_count": random_count(),
    }
    return {
        "row_id": row_id,
        "received_at": received_at,
        "id": random_id(),
        "created_at": rng.choice(dates),
        "text": rng.choice(
            [text] * 14 + ["RT viral spark good"] * 6 + [None, "", " ", "zzz"]
        ),
        "lang": rng.choice(["en", "en", "EN", "und", None]),
        "user_id": maybe_null(rng.randrange(40)),
        "retweet_count": random_count(),
        "favorite_count": random_count(),
        "retweeted_status": rng.choice([None, snapshot, snapshot]),
    }


def _random_message(rng: random.Random) -> str:
    tweet = _random_tweet(rng, 0)
    message = {key: tweet[key] for key in list(tweet)[2:] if rng.random() > 0.05}
    message["user"] = {
        "id": message.pop("user_id", 0),
        "screen_name": rng.choice(["ann", "bo"]),
    }
    if rng.random() < 0.5:
        message["reply_count"] = rng.randrange(3)
        message["entities"] = {
            "hashtags": [{"text": tag} for tag in rng.sample(TOPIC_WORDS, 2)]
        }
    return json.dumps(message, ensure_ascii=rng.random() < 0.5)
