"""Maintenance jobs for the tweet store: compaction and export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedpulse import schemas
from feedpulse.operators.engagement import deduplicate_tweets
from feedpulse.operators.sentiment import Lexicon
from feedpulse.sources.tables import OutputTable

EXPORT_SCHEMA = f"""
    row_id bigint, id bigint, created_at string, text string, lang string, user_id bigint,
    retweet_count bigint, favorite_count bigint, retweeted_status {schemas.SNAPSHOT},
    {schemas.SENTIMENT_SCORES}"""


def compact(tweets: DataFrame, output_dir: str) -> OutputTable:
    """Overwrite `output_dir/compacted` with the latest record per tweet and return that table.

    Rows with a null id cannot be deduplicated, so they overwrite `output_dir/without_id` instead.
    """
    spark = tweets.sparkSession
    null_id_table = OutputTable(spark, f"{output_dir}/without_id", schemas.TWEETS)
    null_id_table.replace(tweets.filter(col("id").isNull()))
    compacted_table = OutputTable(
        spark, f"{output_dir}/compacted", f"{schemas.TWEETS}, n_copies bigint"
    )
    compacted_table.replace(deduplicate_tweets(tweets))
    return compacted_table


def export_json(tweets: DataFrame, lexicon: Lexicon, output_dir: str) -> OutputTable:
    """Score tweets, overwrite the JSON Lines export in `output_dir` and return that table."""
    export_table = OutputTable(
        tweets.sparkSession, output_dir, EXPORT_SCHEMA, file_format="json"
    )
    export_table.replace(lexicon.score(tweets))
    return export_table
