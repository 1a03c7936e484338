"""Queries that populate, compact and export the post stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse.functions.sentiment import SHARE_COLUMNS
from feedpulse.jobs import archive
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.topics import FILTERED_TOPIC, RAW_TOPIC
from feedpulse.streaming.posts import (
    LatestPosts,
    Enrichment,
    TopicTagging,
    DeletionAwareEnrichment,
)

_POSITION = ("partition_id", "msg_offset")


def enrich_and_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message in the filtered topic, store it with all fields, and read it back."""
    data = Dataset(spark, data_dir)
    job = Enrichment(spark, data.scratch("enrichment"), data.lexicon())
    job.run(data.record_stream(FILTERED_TOPIC))
    return job.posts.read().select(
        *_POSITION, "id", "text", "user.screen_name", *SHARE_COLUMNS
    )


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store the posts in `deletion_log`, excluding those with a deletion message."""
    data = Dataset(spark, data_dir)
    job = DeletionAwareEnrichment(
        spark, data.scratch("undeleted-posts"), data.lexicon()
    )
    job.run(data.record_stream(FILTERED_TOPIC, "deletion_log"))
    return job.posts.read().select(*_POSITION, "id", "text", *SHARE_COLUMNS)


def stream_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored posts from the filtered topic, keeping the latest record per tweet ID."""
    data = Dataset(spark, data_dir)
    job = LatestPosts(spark, data.scratch("current-posts"), data.lexicon())
    job.run(data.record_stream(FILTERED_TOPIC))
    return job.posts.read().select(
        "id", *_POSITION, "text", "favorite_count", *SHARE_COLUMNS
    )


def stream_tag_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw topic, score it and tag it with the saved model's topics, all in one job."""
    data = Dataset(spark, data_dir)
    job = TopicTagging(spark, data.scratch("tagging"), data.lexicon(), data.tagger())
    job.run(data.record_stream(RAW_TOPIC))
    return job.posts.read().select(*_POSITION, "id", "cluster_id", *SHARE_COLUMNS)


def compact_redelivered_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored tweets by ID, returning the latest record and the number of copies."""
    data = Dataset(spark, data_dir)
    compacted = archive.compact(data.table("tweets"), data.scratch("compaction")).read()
    rt_favorite_count = col("retweeted_status.favorite_count").alias(
        "rt_favorite_count"
    )
    return compacted.select(
        "id", "row_id", "text", "favorite_count", rt_favorite_count, "n_copies"
    )


def export_scored_tweets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored tweets as JSON Lines, and read the files back."""
    data = Dataset(spark, data_dir)
    exported = archive.export_json(
        data.texts(), data.lexicon(), data.scratch("export")
    ).read()
    rt_id = col("retweeted_status.id").alias("rt_id")
    return exported.select("row_id", "id", "text", rt_id, *SHARE_COLUMNS)
