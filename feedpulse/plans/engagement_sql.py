"""DuckDB SQL equivalents of the exact queries in `engagement`."""

from feedpulse.plans.shared_sql import (
    LINES_CTE,
    POSTED_AT,
    RECORDS_CTE,
    SENTIMENT_COLUMNS,
    json_string,
    observations,
    posts,
    scored_cte,
    to_utc,
)

_OBSERVATION = "row_id, id, orig_id, ret_count, favorite_count, created_at, is_retweet"
_LATEST = "orig_id, latest_id, latest_ret_count, latest_fav_count, latest_date"
_ARRIVAL_DAY = f"{to_utc('received_at')}::DATE"

_COUNTS = """counts AS (
    SELECT *, 'retweets' AS metric, ret_count AS peak FROM observations WHERE peak IS NOT NULL
    UNION ALL
    SELECT *, 'favorites', favorite_count AS peak FROM observations WHERE peak IS NOT NULL)"""

ENGAGEMENT_OBSERVATIONS = (
    f"WITH {observations()} SELECT {_OBSERVATION} FROM observations"
)

LATEST_DATE_PER_TWEET = f"WITH {observations()} SELECT orig_id, latest_date FROM latest"

LATEST_COUNTS_PER_TWEET = f"""WITH {observations()}
    SELECT orig_id, latest_ret_count, latest_fav_count FROM latest"""

MOST_RETWEETED_TWEET = f"""{ENGAGEMENT_OBSERVATIONS}
    ORDER BY ret_count DESC NULLS LAST, is_retweet, row_id LIMIT 1"""

MOST_FAVORITED_TWEET = f"""{ENGAGEMENT_OBSERVATIONS}
    ORDER BY favorite_count DESC NULLS LAST, is_retweet, row_id LIMIT 1"""

BUILD_ENGAGEMENT_TABLES = f"WITH {observations()} SELECT {_LATEST} FROM latest"

_BY_CONTENT = "id, favorite_count DESC NULLS LAST, created_at NULLS LAST"

DUMP_TO_ENGAGEMENT = f"""WITH {LINES_CTE}, {posts("lines WHERE kind = 'kept'")}, {scored_cte("posts")},
    {observations("scored", _BY_CONTENT)}
    SELECT {_LATEST}, n_observations, mean_positive, mean_negative
    FROM latest JOIN (
        SELECT orig_id, count(*) AS n_observations, avg(positive_sentiment) AS mean_positive,
            avg(negative_sentiment) AS mean_negative
        FROM observations GROUP BY orig_id) USING (orig_id)"""

DOCUMENT_STORE_ROUND_TRIP = f"""WITH {RECORDS_CTE},
    {posts("records WHERE topic = 'tweet_input' AND kind IN ('kept', 'notice')")},
    {scored_cte("posts")}, {observations("scored", _BY_CONTENT + ", partition_id, msg_offset")}
    SELECT {_LATEST}, {json_string("user.screen_name")} AS screen_name, {SENTIMENT_COLUMNS}, n_observations
    FROM latest JOIN (
        SELECT orig_id, count(*) AS n_observations FROM observations GROUP BY ALL
    ) USING (orig_id)"""

MERGE_LATEST_ENGAGEMENT = f"""WITH {observations()},
    earlier AS (FROM observations WHERE {_ARRIVAL_DAY} < (SELECT max({_ARRIVAL_DAY}) FROM tweets))
    SELECT {_LATEST},
        CASE WHEN orig_id NOT IN (SELECT orig_id FROM earlier) THEN 'inserted'
            WHEN row_id NOT IN (SELECT row_id FROM earlier) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM latest"""

ENGAGEMENT_LEADERBOARD = f"""WITH {observations()}, {_COUNTS}
    SELECT metric,
        row_number() OVER (PARTITION BY metric ORDER BY peak DESC, orig_id)::INT AS place,
        orig_id, peak, original_text
    FROM (SELECT metric, orig_id, max(peak) AS peak FROM counts GROUP BY ALL)
    LEFT JOIN (
        SELECT orig_id, first(text ORDER BY row_id) AS original_text
        FROM observations WHERE NOT is_retweet GROUP BY orig_id) USING (orig_id)
    QUALIFY place <= 100"""

RETWEET_GROWTH_BY_DAY = f"""WITH {observations()},
    days AS (
        SELECT orig_id, ({POSTED_AT})::DATE AS tweet_day, count(DISTINCT id) AS n_retweets,
            max(ret_count) AS day_peak
        FROM observations WHERE is_retweet AND ret_count IS NOT NULL AND tweet_day IS NOT NULL
        GROUP BY ALL),
    peaks AS (
        SELECT orig_id, tweet_day, n_retweets,
            max(day_peak) OVER (PARTITION BY orig_id ORDER BY tweet_day) AS peak_count
        FROM days)
    SELECT *, peak_count - lag(peak_count) OVER (PARTITION BY orig_id ORDER BY tweet_day) AS gain
    FROM peaks"""

UNSEEN_ORIGINALS = f"""WITH {observations()}
    SELECT orig_id, count(DISTINCT id) AS n_retweets, max(ret_count) AS peak_ret_count,
        min({to_utc("received_at")}) AS first_received_at
    FROM observations WHERE orig_id NOT IN (SELECT id FROM observations WHERE NOT is_retweet)
    GROUP BY orig_id"""

LATEST_VERSUS_NEWEST = f"""WITH {observations()},
    newest AS (
        SELECT orig_id, id AS newest_id, ret_count AS newest_ret_count, {POSTED_AT} AS newest_at
        FROM observations WHERE ret_count IS NOT NULL AND newest_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY orig_id ORDER BY newest_at DESC, ret_count DESC, row_id) = 1)
    SELECT orig_id, latest_id, latest_ret_count, newest_id, newest_ret_count, newest_at
    FROM latest JOIN newest USING (orig_id) WHERE newest_ret_count < latest_ret_count"""

STREAM_LATEST_ENGAGEMENT = f"""WITH {observations()}
    SELECT {_LATEST}, n_observations FROM latest
    JOIN (SELECT orig_id, count(*) AS n_observations FROM observations GROUP BY ALL)
    USING (orig_id)"""

STREAM_ENGAGEMENT_LEADERS = f"""WITH {observations()}, {_COUNTS}
    SELECT batch_day, metric, orig_id, id, peak
    FROM (SELECT DISTINCT {_ARRIVAL_DAY} AS batch_day FROM tweets)
    JOIN counts ON {_ARRIVAL_DAY} <= batch_day
    QUALIFY row_number() OVER (
        PARTITION BY batch_day, metric ORDER BY peak DESC, is_retweet, row_id) = 1"""
