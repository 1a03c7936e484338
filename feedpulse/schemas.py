"""Spark DDL schemas for tables shared across jobs."""

SNAPSHOT = "struct<id: bigint, retweet_count: bigint, favorite_count: bigint>"

TWEETS = f"""
    row_id bigint, received_at timestamp, id bigint, created_at string, text string, lang string,
    user_id bigint, retweet_count bigint, favorite_count bigint, retweeted_status {SNAPSHOT}"""

# JSON message fields that are parsed into typed columns. All others remain in the raw message.
MESSAGE_FIELDS = f"""
    id bigint, created_at string, text string, lang string,
    user struct<id: bigint, screen_name: string>,
    retweet_count bigint, favorite_count bigint, retweeted_status {SNAPSHOT}"""

FEED_LINES = "file_name string, raw_line string"

RECORDS = """
    topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp,
    msg_key binary, payload binary"""

REJECTS = f"{RECORDS}, reason string"

COMMITS = """
    group_name string, topic string, partition_id bigint, next_offset bigint,
    committed_at timestamp"""

SENTIMENT_SCORES = (
    "positive_sentiment double, negative_sentiment double, neutral_sentiment double"
)

POSTS = f"""
    topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp,
    {MESSAGE_FIELDS}, {SENTIMENT_SCORES}, message string"""

DOCUMENTS = f"_id string, {POSTS}"

WORD_VECTORS = "word string, vector array<float>"

LEXICON = "word string, valence double"

MODIFIERS = "word string, kind string"

CLUSTER_MODEL = "cluster_id bigint, center array<double>, weight double"
