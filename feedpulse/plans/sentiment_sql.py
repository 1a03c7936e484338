"""DuckDB reference SQL for the `sentiment` queries that have exact results."""

from feedpulse.plans.shared_sql import (
    MEAN_SENTIMENT_COLUMNS,
    POSTED_AT,
    SENTIMENT_COLUMNS,
    sentiment_label,
    observations,
    scored_cte,
    tokenized_cte,
    to_utc,
)

SENTIMENT_WORD_VALENCES = f"WITH {scored_cte()} SELECT * FROM scored_words"

SENTIMENT_SCORES = (
    f"WITH {scored_cte()} SELECT row_id, id, {SENTIMENT_COLUMNS} FROM scored"
)

TOKEN_SENTIMENT_SCORES = f"""WITH {tokenized_cte()}, {scored_cte("tokenized", "token_text")}
    SELECT row_id, token_text, {SENTIMENT_COLUMNS} FROM scored"""

SENTIMENT_LOST_BY_CLEANING = f"""WITH {tokenized_cte()}, {scored_cte()},
    {scored_cte("tokenized", "token_text", "cleaned")},
    pairs AS (
        SELECT {sentiment_label("scored")} AS raw_mood, {sentiment_label("cleaned")} AS token_mood, count(*) AS n_tweets
        FROM scored JOIN cleaned USING (row_id) GROUP BY ALL)
    SELECT *, n_tweets / sum(n_tweets) OVER (PARTITION BY raw_mood) AS share_of_raw_mood
    FROM pairs"""

SENTIMENT_BY_HOUR = f"""WITH {scored_cte()}
    SELECT date_trunc('hour', {POSTED_AT}) AS hour_start, count(*) AS n_tweets, {MEAN_SENTIMENT_COLUMNS}
    FROM scored WHERE text IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL"""

KEYWORD_SENTIMENT = f"""WITH {tokenized_cte()}, {scored_cte("tokenized")}
    SELECT word, count(*) AS n_tweets, {MEAN_SENTIMENT_COLUMNS}
    FROM (SELECT unnest(list_distinct(tokens)) AS word, {SENTIMENT_COLUMNS} FROM scored) GROUP BY word"""

ENGAGEMENT_BY_SENTIMENT = f"""WITH {observations()}, {scored_cte()}
    SELECT {sentiment_label("scored")} AS mood, count(*) AS n_originals,
        count(*) FILTER (latest_ret_count > 0) AS n_retweeted,
        coalesce(sum(latest_ret_count), 0)::BIGINT AS total_retweets,
        coalesce(sum(latest_fav_count), 0)::BIGINT AS total_favorites
    FROM (
        SELECT orig_id, min(row_id) AS first_row FROM observations WHERE NOT is_retweet GROUP BY 1)
    JOIN latest USING (orig_id) JOIN scored ON scored.row_id = first_row GROUP BY ALL"""

SENTIMENT_DRIVERS_BY_DAY = f"""WITH {scored_cte()},
    counts AS (
        SELECT {to_utc("received_at")}::DATE AS batch_day,
            CASE WHEN valence > 0 THEN 'positive' ELSE 'negative' END AS polarity,
            lower(word) AS word, count(*) AS n_occurrences, sum(valence) AS total_valence
        FROM scored_words JOIN tweets USING (row_id) WHERE valence <> 0 GROUP BY 1, 2, 3)
    SELECT batch_day, polarity, row_number() OVER (
            PARTITION BY batch_day, polarity ORDER BY n_occurrences DESC, word)::INT AS place,
        word, n_occurrences, total_valence
    FROM counts QUALIFY place <= 10"""

STREAM_SENTIMENT_WINDOWS = f"""WITH {scored_cte()},
    counted AS (
        SELECT {POSTED_AT} AS posted_at, unnest(range(6)) AS hours_back, {SENTIMENT_COLUMNS} FROM scored
        WHERE text IS NOT NULL AND abs(epoch_us(posted_at) - epoch_us(received_at)) <= 7200e6)
    SELECT date_trunc('hour', posted_at) - to_hours(hours_back) AS window_start,
        count(*) AS n_tweets, {MEAN_SENTIMENT_COLUMNS}
    FROM counted GROUP BY ALL"""
