"""DuckDB SQL fragments shared by the reference queries in the `*_sql` modules.

The SQL deliberately uses the simplest approach, with windows and joins over exploded rows, so
that it validates the Spark plans independently instead of mirroring them.
"""

from feedpulse.functions.text import STOP_WORDS

SENTIMENT_COLUMNS = "positive_sentiment, negative_sentiment, neutral_sentiment"

MEAN_SENTIMENT_COLUMNS = """avg(positive_sentiment) AS mean_positive, avg(negative_sentiment) AS mean_negative,
    avg(neutral_sentiment) AS mean_neutral"""

POSTED_AT = r"""CASE WHEN regexp_full_match(created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
    THEN try_strptime(created_at[5:20] || created_at[27:30], '%b %d %H:%M:%S %Y')
        - to_minutes((created_at[21] || '1')::INT
            * (created_at[22:23]::INT * 60 + created_at[24:25]::INT)) END"""

CLEAN_TEXT = r"""lower(regexp_replace(regexp_replace(regexp_replace(text,
    '[^\x00-\x7F]', '', 'g'), 'https?://[!$-_a-z]+', '', 'g'), '[[:punct:]]', ' ', 'g'))"""

TOKENS = f"""list_filter(regexp_split_to_array({CLEAN_TEXT}, '[[:space:]]+'),
    lambda word: length(word) > 1 AND word NOT IN {STOP_WORDS})"""


def to_utc(timestamp_expr: str) -> str:
    """Build SQL that converts `timestamp_expr` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def json_integer(path: str) -> str:
    """Build SQL that extracts the 64-bit integer at `path` in `message`, or null if none."""
    return f"""CASE WHEN json_type(message, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(message, '$.{path}') AS BIGINT) END"""


def json_string(path: str, json_col: str = "message") -> str:
    """Build SQL that extracts the string at `path` in `json_col`, or null if none."""
    return f"""CASE WHEN json_type({json_col}, '$.{path}') = 'VARCHAR'
        THEN json_extract_string({json_col}, '$.{path}') END"""


def sentiment_label(table: str) -> str:
    """Build SQL that derives a sentiment label from the scores in `table`."""
    return f"""CASE WHEN {table}.positive_sentiment IS NULL THEN 'unscored'
        WHEN {table}.positive_sentiment > {table}.negative_sentiment THEN 'positive'
        WHEN {table}.positive_sentiment < {table}.negative_sentiment THEN 'negative'
        ELSE 'neutral' END"""


_KIND = """CASE WHEN NOT coalesce(json_valid(message), false) THEN 'malformed'
    WHEN json_type(message) <> 'OBJECT' THEN 'non_object'
    WHEN list_contains(json_keys(message), 'limit') THEN 'notice' ELSE 'kept' END"""

LINES_CTE = f"""lines AS MATERIALIZED (
    SELECT *, {_KIND} AS kind FROM (SELECT *, raw_line AS message FROM feed_lines))"""

RECORDS_CTE = f"""records AS MATERIALIZED (
    SELECT *, {_KIND} AS kind FROM (SELECT *, try(decode(payload)) AS message FROM topic_log))"""


def posts(source: str) -> str:
    """Build the `posts` CTE, which adds a `row_id` and typed JSON fields to `source`."""
    return f"""objects AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {source}),
    posts AS MATERIALIZED (
        SELECT *, {json_integer("id")} AS id, {json_string("created_at")} AS created_at,
            {json_string("text")} AS text, {json_integer("favorite_count")} AS favorite_count,
            CASE WHEN json_type(message, '$.retweeted_status') = 'OBJECT' THEN struct_pack(
                id := {json_integer("retweeted_status.id")},
                retweet_count := {json_integer("retweeted_status.retweet_count")},
                favorite_count := {json_integer("retweeted_status.favorite_count")})
            END AS retweeted_status
        FROM objects)"""


def observations(source: str = "tweets", tiebreaker: str = "row_id") -> str:
    """Build the `observations` and `latest` CTEs. Both keep the other columns of `source`."""
    return f"""observations AS (
        SELECT * FROM (
            SELECT *, id AS orig_id, 0::BIGINT AS ret_count, false AS is_retweet
            FROM {source} WHERE retweeted_status IS NULL
            UNION ALL
            SELECT * REPLACE (retweeted_status.favorite_count AS favorite_count),
                retweeted_status.id, retweeted_status.retweet_count, true
            FROM {source} WHERE retweeted_status IS NOT NULL)
        WHERE id IS NOT NULL AND orig_id IS NOT NULL),
    latest AS (
        SELECT *, id AS latest_id, ret_count AS latest_ret_count,
            favorite_count AS latest_fav_count, created_at AS latest_date
        FROM observations
        QUALIFY row_number() OVER (
            PARTITION BY orig_id ORDER BY ret_count DESC NULLS LAST, is_retweet, {tiebreaker}) = 1)"""


def tokenized_cte(source: str = "tweets") -> str:
    """Build the `tokenized` CTE: add `tokens` and `token_text`, and drop rows without tokens."""
    return f"""tokenized AS MATERIALIZED (
        SELECT *, array_to_string(tokens, ' ') AS token_text
        FROM (SELECT *, {TOKENS} AS tokens FROM {source}) WHERE len(tokens) > 0)"""


def scored_cte(
    source: str = "tweets", text_col: str = "text", name: str = "scored"
) -> str:
    """Build the CTE `name`, which adds sentiment scores for `text_col` to `source`.

    Per-word valences are available in the `<name>_words` CTE.
    """
    valence_expr = "stressed"
    for distance, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
        valence_expr = f"""CASE kind_{distance} WHEN 'negator' THEN ({valence_expr}) * -0.74
            ELSE ({valence_expr}) + sign({valence_expr}) * 0.293::DOUBLE * {decay}
                * CASE kind_{distance} WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
            END"""
    share_sql = "floor(({} / greatest(p + n + u, 1) + 1e-9) * 1000 + 0.5) / 1000".format
    return f"""{name}_pieces AS (
        SELECT row_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
        FROM (
            SELECT row_id, regexp_split_to_array({text_col}, '[[:space:]]+') AS pieces FROM {source})),
    {name}_plain AS (
        SELECT row_id, word, row_number() OVER (PARTITION BY row_id ORDER BY piece_no) AS word_no
        FROM (
            SELECT *, CASE WHEN lower(piece) IN (SELECT word FROM sentiment_lexicon) THEN piece
                ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS word
            FROM {name}_pieces)
        WHERE length(word) > 1),
    {name}_listed AS (
        SELECT w.*, coalesce(l.valence, 0) AS listed,
            CASE WHEN l.word IS NULL THEN m.kind END AS kind,
            regexp_matches(w.word, '[A-Z]') AND NOT regexp_matches(w.word, '[a-z]') AS capitals
        FROM {name}_plain w
        LEFT JOIN sentiment_lexicon l ON l.word = lower(w.word)
        LEFT JOIN sentiment_modifiers m ON m.word = lower(w.word)),
    {name}_context AS (
        SELECT row_id, word_no, word,
            listed + CASE WHEN capitals AND NOT bool_and(capitals) OVER whole
                THEN sign(listed) * 0.733::DOUBLE ELSE 0 END AS stressed,
            lag(kind, 1) OVER ordered AS kind_1, lag(kind, 2) OVER ordered AS kind_2,
            lag(kind, 3) OVER ordered AS kind_3,
            min(CASE WHEN lower(word) = 'but' THEN word_no END) OVER whole AS but_no
        FROM {name}_listed
        WINDOW whole AS (PARTITION BY row_id), ordered AS (PARTITION BY row_id ORDER BY word_no)),
    {name}_words AS (
        SELECT row_id, word_no::INT AS word_no, word, ({valence_expr})
            * CASE WHEN word_no < but_no THEN 0.5 WHEN word_no > but_no THEN 1.5 ELSE 1 END
            + 0.0 AS valence
        FROM {name}_context),
    {name}_mass AS (
        SELECT s.row_id, coalesce(m.p, 0) AS plain_p, coalesce(m.n, 0) AS plain_n,
            coalesce(m.u, 0) AS u,
            length({text_col}) - length(replace({text_col}, '?', '')) AS questions,
            least(length({text_col}) - length(replace({text_col}, '!', '')), 4) * 0.292::DOUBLE
                + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN questions * 0.18
                    ELSE 0 END AS emphasis,
            plain_p + CASE WHEN plain_p - plain_n > 1e-9 THEN emphasis ELSE 0 END AS p,
            plain_n + CASE WHEN plain_n - plain_p > 1e-9 THEN emphasis ELSE 0 END AS n
        FROM {source} s LEFT JOIN (
            SELECT row_id, sum(valence + 1) FILTER (valence > 0) AS p,
                sum(1 - valence) FILTER (valence < 0) AS n, count(*) FILTER (valence = 0) AS u
            FROM {name}_words GROUP BY row_id) m USING (row_id)
        WHERE {text_col} IS NOT NULL),
    {name} AS (
        SELECT * FROM {source} LEFT JOIN (
            SELECT row_id, {share_sql("p")} AS positive_sentiment, {share_sql("n")} AS negative_sentiment,
                {share_sql("u")} AS neutral_sentiment
            FROM {name}_mass) USING (row_id))"""


# The `embedded` CTE adds `n_matched` and the mean word `vector` to each row of `tokenized`.
EMBEDDED_CTE = """matches AS (
        SELECT row_id, list(vector::DOUBLE[]) AS found
        FROM (SELECT row_id, unnest(tokens) AS word FROM tokenized) JOIN word_vectors USING (word)
        GROUP BY row_id),
    embedded AS MATERIALIZED (
        SELECT tokenized.*, coalesce(len(found), 0)::INT AS n_matched, coalesce(
            list_transform(
                list_reduce(found,
                    lambda a, b: list_transform(list_zip(a, b), lambda x: x[1] + x[2])),
                lambda total: total / n_matched),
            (SELECT list_transform(any_value(vector), lambda x: 0::DOUBLE) FROM word_vectors)
        ) AS vector
        FROM tokenized LEFT JOIN matches USING (row_id))"""

# The `assigned` CTE assigns each row of `embedded` to the nearest cluster in the saved model.
ASSIGNED_CTE = f"""{EMBEDDED_CTE},
    assigned AS MATERIALIZED (
        SELECT * FROM embedded JOIN (
            SELECT row_id, cluster_id, list_distance(vector, center) ** 2 AS sq_distance
            FROM embedded, saved_model
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sq_distance, cluster_id) = 1
        ) USING (row_id))"""
