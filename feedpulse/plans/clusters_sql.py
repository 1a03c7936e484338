"""DuckDB SQL equivalents of the exact queries in `clusters`."""

from feedpulse.plans.shared_sql import (
    ASSIGNED_CTE,
    MEAN_SENTIMENT_COLUMNS,
    POSTED_AT,
    observations,
    scored_cte,
    tokenized_cte,
)

_ASSIGNED = f"{tokenized_cte()}, {ASSIGNED_CTE}"
_SCORED = f"{_ASSIGNED}, {scored_cte('assigned', 'token_text')}"

ASSIGN_CLUSTERS = (
    f"WITH {_ASSIGNED} SELECT row_id, cluster_id, sq_distance FROM assigned"
)

CLUSTER_SENTIMENT = f"""WITH {_SCORED}
    SELECT cluster_id, count(*) AS n_tweets, sum(positive_sentiment) AS sum_positive,
        sum(negative_sentiment) AS sum_negative, sum(neutral_sentiment) AS sum_neutral,
        {MEAN_SENTIMENT_COLUMNS}
    FROM scored GROUP BY cluster_id"""

CLUSTER_TOP_WORDS = f"""WITH {_ASSIGNED},
    counts AS (
        SELECT cluster_id, word, count(DISTINCT row_id) AS n_tweets
        FROM (SELECT cluster_id, row_id, unnest(tokens) AS word FROM assigned) GROUP BY ALL)
    SELECT cluster_id,
        row_number() OVER (PARTITION BY cluster_id ORDER BY n_tweets DESC, word)::INT AS place,
        word, n_tweets, n_tweets / sum(n_tweets) OVER (PARTITION BY word) AS share_of_word
    FROM counts QUALIFY place <= 10"""

CLUSTER_EXEMPLARS = f"""WITH {_ASSIGNED},
    candidates AS (
        SELECT cluster_id, min(row_id) AS row_id, token_text, count(*) AS n_tweets,
            min(sq_distance) AS sq_distance
        FROM assigned WHERE n_matched > 0 GROUP BY cluster_id, token_text)
    SELECT cluster_id, row_number() OVER (
            PARTITION BY cluster_id ORDER BY round(sq_distance, 9), row_id)::INT AS place,
        row_id, token_text, n_tweets, sq_distance
    FROM candidates QUALIFY place <= 5"""

CLUSTER_ENGAGEMENT = f"""WITH {_ASSIGNED}, {observations()}
    SELECT cluster_id, count(*) AS n_originals,
        coalesce(sum(latest_ret_count), 0)::BIGINT AS total_retweets,
        coalesce(sum(latest_fav_count), 0)::BIGINT AS total_favorites,
        first(orig_id ORDER BY latest_ret_count DESC NULLS LAST, orig_id) AS top_orig_id
    FROM latest JOIN assigned USING (row_id) GROUP BY cluster_id"""

CLUSTER_TREND_BY_DAY = f"""WITH {_SCORED},
    dated AS (SELECT *, ({POSTED_AT})::DATE AS tweet_day FROM scored WHERE tweet_day IS NOT NULL),
    cells AS (
        SELECT tweet_day, cluster_id, count(row_id) AS n_tweets, {MEAN_SENTIMENT_COLUMNS}
        FROM (SELECT * FROM (SELECT DISTINCT tweet_day FROM dated), saved_model)
        LEFT JOIN dated USING (tweet_day, cluster_id) GROUP BY ALL)
    SELECT tweet_day, cluster_id, n_tweets,
        n_tweets / sum(n_tweets) OVER (PARTITION BY tweet_day) AS day_share,
        n_tweets - lag(n_tweets) OVER (PARTITION BY cluster_id ORDER BY tweet_day) AS n_gained,
        mean_positive, mean_negative
    FROM cells"""
