"""DuckDB SQL equivalents of the queries in `ingest`."""

from feedpulse.plans.shared_sql import (
    LINES_CTE,
    RECORDS_CTE,
    json_integer,
    json_string,
    posts,
    to_utc,
)

_KEPT_POSTS = posts("lines WHERE kind = 'kept'")

_FIELDS = r"""fields AS (
    SELECT posts.*, regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
        CASE WHEN node.type LIKE '%BIGINT' THEN 'integer' WHEN node.type = 'DOUBLE' THEN 'float'
            WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type
    FROM posts, json_tree(message) node WHERE node.fullkey <> '$')"""

LOAD_DUMP_TO_TOPIC = """
    SELECT 'raw_feed' AS topic, NULL::VARCHAR AS key_text, raw_line AS message FROM feed_lines"""

RELAY_FILTERED_STREAM = f"""WITH {RECORDS_CTE}
    SELECT partition_id, msg_offset, message FROM records
    WHERE topic = 'raw_feed' AND kind = 'kept'"""

QUARANTINED_RECORDS = f"""WITH {RECORDS_CTE}
    SELECT partition_id, msg_offset, kind AS reason, message FROM records
    WHERE topic = 'raw_feed' AND kind IN ('malformed', 'non_object')"""

DUMP_QUALITY_BY_FILE = f"""WITH {LINES_CTE}
    SELECT file_name, count(*) AS n_messages, sum(strlen(message))::BIGINT AS n_bytes,
        count(*) FILTER (kind = 'kept') AS n_kept, count(*) FILTER (kind = 'notice') AS n_notices,
        n_messages - n_kept - n_notices AS n_rejects
    FROM lines GROUP BY file_name"""

INGEST_DUMP = f"""WITH {LINES_CTE},
    stages(stage, kinds) AS (VALUES
        ('raw_feed', ['kept', 'notice', 'malformed', 'non_object']), ('tweet_input', ['kept']),
        ('notices', ['notice']), ('rejects', ['malformed', 'non_object']))
    SELECT stage, count(kind) AS n_messages, coalesce(sum(strlen(message)), 0)::BIGINT AS n_bytes
    FROM stages LEFT JOIN lines ON list_contains(kinds, kind) GROUP BY stage"""

CLASSIFY_MESSAGES = f"WITH {LINES_CTE} SELECT file_name, raw_line, kind FROM lines"

PARSE_TWEETS = f"""WITH {LINES_CTE}, {_KEPT_POSTS}
    SELECT id, created_at, text, favorite_count, retweeted_status IS NOT NULL AS is_retweet,
        retweeted_status.id AS rt_id, retweeted_status.retweet_count AS rt_retweet_count,
        retweeted_status.favorite_count AS rt_favorite_count
    FROM posts"""

INFER_MESSAGE_SCHEMA = f"""WITH {LINES_CTE}, {_KEPT_POSTS}, {_FIELDS}
    SELECT path, json_type, count(DISTINCT row_id) AS n_messages FROM fields GROUP BY ALL"""

SCHEMA_DRIFT_BY_DAY = f"""WITH {RECORDS_CTE},
    {posts("records WHERE topic = 'tweet_input' AND kind IN ('kept', 'notice')")}, {_FIELDS},
    days AS (
        SELECT batch_day, lag(batch_day) OVER (ORDER BY batch_day) AS day_before
        FROM (SELECT DISTINCT {to_utc("msg_ts")}::DATE AS batch_day FROM posts)),
    present AS (
        SELECT DISTINCT {to_utc("msg_ts")}::DATE AS batch_day, path, json_type FROM fields
        WHERE json_type <> 'null'),
    earlier AS (
        SELECT days.batch_day, path, json_type
        FROM days JOIN present ON present.batch_day = day_before)
    SELECT *, 'added' AS drift FROM (FROM present EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM present)"""

FIND_STORED_MESSAGES = f"""WITH {LINES_CTE}, {_KEPT_POSTS}
    SELECT id, {json_integer("reply_count")} AS reply_count,
        {json_string("user.screen_name")} AS screen_name,
        {json_string("retweeted_status.user.screen_name")} AS original_author,
        list_filter(
            list_transform(json_extract(message, '$.entities.hashtags[*]'),
                lambda tag: {json_string("text", "tag")}),
            lambda tag: tag IS NOT NULL) AS hashtags
    FROM posts WHERE reply_count IS NOT NULL AND retweeted_status IS NOT NULL"""
