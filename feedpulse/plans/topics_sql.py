"""DuckDB reference SQL for the `topics` queries."""

from feedpulse.plans.shared_sql import RECORDS_CTE, to_utc

_POSITIONS = """positions AS (
    SELECT group_name, topic, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_id
        ORDER BY committed_at DESC, next_offset DESC) = 1)"""

TOPIC_MESSAGE_COUNTS = f"""WITH {RECORDS_CTE}
    SELECT topic, count(*) AS n_messages, count(*) FILTER (kind = 'malformed') AS n_invalid
    FROM records GROUP BY topic"""

TOPIC_TAIL = f"""WITH {RECORDS_CTE}
    SELECT topic, partition_id, msg_offset, {to_utc("msg_ts")} AS msg_ts,
        try(decode(msg_key)) AS key_text, message, kind <> 'malformed' AS is_json
    FROM records
    QUALIFY msg_offset > max(msg_offset) OVER (PARTITION BY topic, partition_id) - 10"""

FOLLOW_TOPIC_TAIL = TOPIC_TAIL

TOPIC_END_OFFSETS = """
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
        greatest(end_offset - 10, 0) AS rewind_offset, count(*) AS n_records,
        end_offset - first_offset - n_records AS n_missing
    FROM topic_log GROUP BY topic, partition_id"""

TOPIC_RESUME_FROM_COMMITS = f"""WITH {RECORDS_CTE}, {_POSITIONS}
    SELECT partition_id, msg_offset, {to_utc("msg_ts")} AS msg_ts, message
    FROM records
    LEFT JOIN (FROM positions WHERE group_name = 'analysis') USING (topic, partition_id)
    WHERE topic = 'tweet_input' AND msg_offset >= coalesce(next_offset, 0)"""

CONSUMER_LAG = f"""WITH {_POSITIONS}
    SELECT group_name, topic, partition_id, next_offset AS committed_offset,
        max(msg_offset) + 1 AS end_offset,
        greatest(end_offset - coalesce(next_offset, 0), 0) AS lag_offsets,
        count(*) FILTER (msg_offset >= coalesce(next_offset, 0)) AS n_unread
    FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
    JOIN topic_log USING (topic) LEFT JOIN positions USING (group_name, topic, partition_id)
    GROUP BY group_name, topic, partition_id, next_offset"""

STREAM_FEED_HEALTH = f"""WITH {RECORDS_CTE}
    SELECT date_trunc('hour', {to_utc("msg_ts")}) AS hour_start, count(*) AS n_messages,
        count(*) FILTER (kind = 'kept') AS n_kept, count(*) FILTER (kind = 'notice') AS n_notices,
        n_messages - n_kept - n_notices AS n_rejects,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
    FROM records WHERE topic = 'raw_feed' GROUP BY hour_start"""
