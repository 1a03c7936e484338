"""Aggregate retweet and favorite counts by original tweet.

Every tweet is an *observation* of an original tweet's counts: an original reports its own, and a
retweet reports its embedded snapshot of the original. Counts are assumed to only increase, so the
*latest* observation is the one with the highest retweet count, regardless of timestamps.

All groupings here use partial aggregation before the shuffle, so viral tweets do not cause data
skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from feedpulse.functions.expressions import (
    asc_sort_keys,
    desc_sort_keys,
    first_row,
    first_row_where,
)
from feedpulse.functions.times import parse_created_at, utc_date
from feedpulse.operators.relational import broadcast_if_small, top_per_group

OBSERVATION_SCHEMA = """
    id bigint, orig_id bigint, ret_count bigint, favorite_count bigint, created_at string,
    is_retweet boolean"""

LATEST_SCHEMA = """
    orig_id bigint, latest_id bigint, latest_ret_count bigint, latest_fav_count bigint,
    latest_date string"""

# Maps each metric to the observation column used for ranking.
METRICS = {"retweets": "ret_count", "favorites": "favorite_count"}


def observations(
    tweets: DataFrame, carry: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Return the `carry` columns and one observation per tweet with non-null `id` and `orig_id`.

    Original tweets get a `ret_count` of 0, regardless of their own retweet count. `id` and
    `created_at` always refer to the tweet itself.
    """
    is_retweet = col("retweeted_status").isNotNull()

    def get_original_field(field: str, default: Column) -> Column:
        return when(is_retweet, col("retweeted_status")[field]).otherwise(default)

    return tweets.select(
        *carry,
        "id",
        get_original_field("id", col("id")).alias("orig_id"),
        get_original_field("retweet_count", lit(0)).alias("ret_count"),
        get_original_field("favorite_count", col("favorite_count")).alias(
            "favorite_count"
        ),
        "created_at",
        is_retweet.alias("is_retweet"),
    ).filter(col("id").isNotNull() & col("orig_id").isNotNull())


def stored_order() -> list[Column]:
    """Return sort keys that break ties by `row_id`, preferring the earliest stored row."""
    return [col("row_id")]


def content_order() -> list[Column]:
    """Return sort keys that break ties for unordered rows, such as the lines of a dump."""
    return [col("id"), *desc_sort_keys("favorite_count"), *asc_sort_keys("created_at")]


def ranking_order(count_col: str, ties: Sequence[Column] | None = None) -> list[Column]:
    """Return sort keys: `count_col` descending, originals first, `ties` (default `stored_order`)."""
    return [*desc_sort_keys(count_col), col("is_retweet"), *(ties or stored_order())]


def latest_value_columns() -> list[Column]:
    """Return the observation columns aliased to their `LATEST_SCHEMA` names."""
    return [
        col("id").alias("latest_id"),
        col("ret_count").alias("latest_ret_count"),
        col("favorite_count").alias("latest_fav_count"),
        col("created_at").alias("latest_date"),
    ]


def latest(
    observations_df: DataFrame,
    *aggregates: Column,
    ties: Sequence[Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `latest_value_columns` and `carry` from the latest observation of each original tweet.

    Any `aggregates` are computed over all of its observations in the same shuffle and appended.
    """
    latest_row = first_row(
        [*latest_value_columns(), *carry], ranking_order("ret_count", ties)
    )
    aggregated_df = observations_df.groupBy("orig_id").agg(
        latest_row.alias("state"), *aggregates
    )
    return aggregated_df.select("orig_id", "state.*", *aggregated_df.columns[2:])


def get_top_observations(
    observations_df: DataFrame,
    metric: str,
    n: int = 1,
    ties: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the top `n` observations by `metric`, either 'retweets' or 'favorites'.

    All observations are ranked, not only the latest. The counts belong to the tweet in `orig_id`.
    """
    return observations_df.orderBy(*ranking_order(METRICS[metric], ties)).limit(n)


def build_leaderboard(tweets: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` distinct original tweets by `peak` count per metric, with their text.

    Text is joined in after ranking, for the top tweets only, to avoid shuffling it.
    """
    observations_df = observations(tweets, ["row_id", "text"])
    peaks_df = (
        observations_df.groupBy("orig_id")
        .agg(*[F.max(count_col).alias(metric) for metric, count_col in METRICS.items()])
        .unpivot("orig_id", list(METRICS), "metric", "peak")
        .filter(col("peak").isNotNull())
    )
    top_df = broadcast_if_small(
        top_per_group(peaks_df, ["metric"], [desc("peak"), "orig_id"], n)
    )
    originals_df = observations_df.filter(~col("is_retweet")).join(top_df, "orig_id")
    return (
        top_df.unionByName(originals_df, allowMissingColumns=True)
        .groupBy("metric", "place", "orig_id", "peak")
        .agg(min_by("text", "row_id").alias("original_text"))
    )


def compute_daily_growth(tweets: DataFrame) -> DataFrame:
    """Compute distinct retweets, running peak count and its gain per original and posting day."""
    daily_df = (
        observations(tweets, [utc_date(parse_created_at()).alias("tweet_day")])
        .filter(col("is_retweet"))
        .dropna(subset=["ret_count", "tweet_day"])
        .groupBy("orig_id", "tweet_day")
        .agg(
            count_distinct("id").alias("n_retweets"),
            F.max("ret_count").alias("peak_count"),
        )
    )
    window = Window.partitionBy("orig_id").orderBy("tweet_day")
    peaks_df = daily_df.withColumn("peak_count", F.max("peak_count").over(window))
    return peaks_df.withColumn(
        "gain", col("peak_count") - lag("peak_count").over(window)
    )


def unseen_originals(tweets: DataFrame) -> DataFrame:
    """Find original tweets that appear only through their retweets."""
    return (
        observations(tweets, ["received_at"])
        .groupBy("orig_id")
        .agg(
            count_distinct("id").alias("n_retweets"),
            F.max("ret_count").alias("peak_ret_count"),
            F.min("received_at").alias("first_received_at"),
            bool_and("is_retweet").alias("is_unseen"),
        )
        .filter("is_unseen")
        .drop("is_unseen")
    )


def find_decreased_counts(tweets: DataFrame) -> DataFrame:
    """Find original tweets whose most recent retweet count by timestamp is below their peak."""
    observations_df = observations(
        tweets, ["row_id", unix_seconds(parse_created_at()).alias("second")]
    )
    most_recent_row = first_row_where(
        col("second").isNotNull() & col("ret_count").isNotNull(),
        ["id", "ret_count", "second"],
        [*desc_sort_keys("second"), *desc_sort_keys("ret_count"), "row_id"],
    )
    return (
        latest(observations_df, most_recent_row.alias("newest"))
        .filter(col("newest.ret_count") < col("latest_ret_count"))
        .select(
            "orig_id",
            "latest_id",
            "latest_ret_count",
            col("newest.id").alias("newest_id"),
            col("newest.ret_count").alias("newest_ret_count"),
            timestamp_seconds("newest.second").alias("newest_at"),
        )
    )


def totals() -> list[Column]:
    """Sum `latest` rows into `total_retweets` and `total_favorites`, treating nulls as 0."""
    return [
        F.sum(zeroifnull("latest_ret_count")).alias("total_retweets"),
        F.sum(zeroifnull("latest_fav_count")).alias("total_favorites"),
    ]


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Keep the last stored row per `id` and add `n_copies`. Rows with a null `id` are dropped."""
    last_row = max_by(struct(*tweets.columns), "row_id")
    return (
        tweets.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(last_row.alias("last"), count("*").alias("n_copies"))
        .select("last.*", "n_copies")
    )
