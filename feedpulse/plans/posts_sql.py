"""DuckDB SQL equivalents of the queries in `posts`."""

from feedpulse.plans.shared_sql import (
    ASSIGNED_CTE,
    RECORDS_CTE,
    SENTIMENT_COLUMNS,
    json_string,
    posts,
    scored_cte,
    tokenized_cte,
)

_SCORED_INPUT = f"""{RECORDS_CTE},
    {posts("records WHERE topic = 'tweet_input' AND kind IN ('kept', 'notice')")},
    {scored_cte("posts")}"""

ENRICH_AND_STORE_STREAM = f"""WITH {_SCORED_INPUT}
    SELECT partition_id, msg_offset, id, text, {json_string("user.screen_name")} AS screen_name,
        {SENTIMENT_COLUMNS}
    FROM scored"""

STREAM_UPSERT_POSTS = f"""WITH {_SCORED_INPUT}
    SELECT id, partition_id, msg_offset, text, favorite_count, {SENTIMENT_COLUMNS}
    FROM scored WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1"""

STREAM_TAG_WITH_SAVED_MODEL = f"""WITH {RECORDS_CTE},
    {posts("records WHERE topic = 'raw_feed' AND kind = 'kept'")}, {scored_cte("posts")},
    {tokenized_cte("posts")}, {ASSIGNED_CTE}
    SELECT partition_id, msg_offset, id, cluster_id, {SENTIMENT_COLUMNS}
    FROM scored LEFT JOIN (SELECT row_id, cluster_id FROM assigned) USING (row_id)"""

COMPACT_REDELIVERED_TWEETS = """
    SELECT id, row_id, text, favorite_count, retweeted_status.favorite_count AS rt_favorite_count,
        count(*) OVER (PARTITION BY id) AS n_copies
    FROM tweets WHERE id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY id)"""

EXPORT_SCORED_TWEETS_JSON = f"""WITH {scored_cte()}
    SELECT row_id, id, text, retweeted_status.id AS rt_id, {SENTIMENT_COLUMNS} FROM scored"""
