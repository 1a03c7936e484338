"""DuckDB reference SQL for the `text` queries that have exact results."""

from feedpulse.plans.shared_sql import CLEAN_TEXT, EMBEDDED_CTE, tokenized_cte, to_utc

CLEAN_TWEET_TEXT = (
    f"SELECT row_id, {CLEAN_TEXT} AS clean_text FROM tweets WHERE text <> ''"
)

TWEET_TOKENS = f"""WITH {tokenized_cte()}
    SELECT row_id, id, tokens, len(tokens)::INT AS n_tokens FROM tokenized"""

VOCABULARY_COUNTS = f"""WITH {tokenized_cte()}
    SELECT word, count(*) AS n_occurrences, count(DISTINCT row_id) AS n_tweets,
        word IN (SELECT word FROM word_vectors) AS has_vector,
        word IN (SELECT word FROM sentiment_lexicon) AS in_lexicon
    FROM (SELECT row_id, unnest(tokens) AS word FROM tokenized) GROUP BY word"""

STREAM_TRENDING_WORDS = f"""WITH {tokenized_cte()},
    days AS (
        SELECT batch_day, row_number() OVER (ORDER BY batch_day) AS day_no
        FROM (SELECT DISTINCT {to_utc("received_at")}::DATE AS batch_day FROM tweets)),
    counts AS (
        SELECT day_no AS seen_no, word, count(*) AS n
        FROM (SELECT {to_utc("received_at")}::DATE AS batch_day, unnest(list_distinct(tokens)) AS word
            FROM tokenized)
        JOIN days USING (batch_day) GROUP BY ALL),
    scores AS (
        SELECT batch_day, word, coalesce(sum(n) FILTER (seen_no = day_no), 0)::BIGINT AS n_tweets,
            sum(n * pow(0.6, day_no - seen_no)) AS score
        FROM days JOIN counts ON seen_no <= day_no GROUP BY batch_day, word)
    SELECT batch_day, row_number() OVER (
            PARTITION BY batch_day ORDER BY round(score, 6) DESC, word)::INT AS place,
        word, n_tweets, score
    FROM scores QUALIFY place <= 20"""

TWEET_VECTORS = f"""WITH {tokenized_cte()}, {EMBEDDED_CTE}
    SELECT row_id, len(tokens)::INT AS n_tokens, n_matched, vector FROM embedded"""

VECTOR_COVERAGE = f"""WITH {tokenized_cte()}, {EMBEDDED_CTE}
    SELECT coalesce(tweets.lang, 'und') AS lang, count(*) AS n_rows,
        count(*) FILTER (tokens IS NULL) AS n_without_tokens,
        count(*) FILTER (embedded.n_matched = 0) AS n_unmatched,
        coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
        coalesce(sum(embedded.n_matched), 0)::BIGINT AS n_matched,
        sum(embedded.n_matched) / sum(len(tokens)) AS coverage
    FROM tweets LEFT JOIN embedded USING (row_id) GROUP BY 1"""
