"""Queries on raw messages: loading, filtering, parsing and schema inference."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    spark_partition_id,
)

from feedpulse import schemas
from feedpulse.functions.strict_json import decode_utf8
from feedpulse.functions.times import utc_date
from feedpulse.jobs.ingest import IngestJob
from feedpulse.operators import messages, schema_inference
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.documents import Collection
from feedpulse.sources.dumps import stream_dump
from feedpulse.sources.tables import AppendTable
from feedpulse.sources.topics import FILTERED_TOPIC, RAW_TOPIC, FolderTopic
from feedpulse.streaming.ingest import DumpLoader, Relay


def load_dump_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dump line unchanged with a null key, and read the raw topic back."""
    data = Dataset(spark, data_dir)
    topic = FolderTopic(spark, data.scratch("topic"), RAW_TOPIC)
    with data.dump() as dump_dir:
        DumpLoader(spark, data.scratch("loader"), topic).run(
            stream_dump(spark, dump_dir)
        )
    return topic.read().select(
        "topic",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("payload").alias("message"),
    )


def relay_filtered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the raw topic, filtering out notices and rejects, and read the filtered topic back."""
    data = Dataset(spark, data_dir)
    target = FolderTopic(spark, data.scratch("topic"), FILTERED_TOPIC)
    Relay(spark, data.scratch("relay"), target).run(data.record_stream(RAW_TOPIC))
    return target.read().select(
        "partition_id", "msg_offset", decode_utf8("payload").alias("message")
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, reason and text of each raw record the relay quarantines."""
    data = Dataset(spark, data_dir)
    target = FolderTopic(spark, data.scratch("topic"), FILTERED_TOPIC)
    relay = Relay(spark, data.scratch("relay"), target)
    relay.run(data.record_stream(RAW_TOPIC))
    message = decode_utf8("payload").alias("message")
    return relay.rejects.read().select("partition_id", "msg_offset", "reason", message)


def ingest_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and relay the dump, and return message and byte counts per stage."""
    data = Dataset(spark, data_dir)
    with data.dump() as dump_dir:
        job = IngestJob(spark, dump_dir, data.scratch("ingest"))
        job.run()
        return job.account()


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line as kept, notice, non_object or malformed, and quarantine the last two."""
    data = Dataset(spark, data_dir)
    classified = messages.classify(data.lines(), "raw_line")
    rejects_table = AppendTable(
        spark, data.scratch("rejects"), f"{schemas.FEED_LINES}, reason string"
    )
    rejects_table.append(messages.rejects(classified))
    return classified


def dump_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, bytes, notices and rejects per dump file to detect a failing collector."""
    classified = messages.classify(Dataset(spark, data_dir).lines(), "raw_line")
    return classified.groupBy("file_name").agg(
        *messages.volume_aggregates("raw_line"), *messages.outcome_aggregates()
    )


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into the typed columns used by downstream analyses."""
    parsed = messages.parse_json_fields(
        _get_valid_messages(Dataset(spark, data_dir).lines())
    )
    retweeted_status = col("retweeted_status")
    return parsed.select(
        "id",
        "created_at",
        "text",
        "favorite_count",
        retweeted_status.isNotNull().alias("is_retweet"),
        *[
            retweeted_status[name].alias(f"rt_{name}")
            for name in ("id", "retweet_count", "favorite_count")
        ],
    )


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid messages containing each combination of field path and JSON type."""
    return schema_inference.count_fields(
        _get_valid_messages(Dataset(spark, data_dir).lines())
    )


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types added or removed day over day in the filtered topic."""
    classified = messages.classify_records(
        Dataset(spark, data_dir).records(FILTERED_TOPIC)
    )
    json_objects = classified.filter(~messages.is_rejected()).select(
        utc_date("msg_ts").alias("batch_day"),
        col("payload").cast("string").alias("message"),
    )
    return schema_inference.detect_schema_drift(json_objects, "batch_day")


def find_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages in batches, then find the retweets that have a reply count."""
    data = Dataset(spark, data_dir)
    collection = Collection(spark, data.scratch("collection"))
    lines = data.lines()
    for batch_filter in _build_file_batch_filters(data.table("feed_lines"), 3):
        collection.append(_get_valid_messages(lines.filter(batch_filter)))
    hashtags = array_compact("entities.hashtags.text")
    return collection.find(
        """id bigint, reply_count bigint, user struct<screen_name: string>,
        retweeted_status struct<user: struct<screen_name: string>>,
        entities struct<hashtags: array<struct<text: string>>>""",
        where=col("reply_count").isNotNull() & col("retweeted_status").isNotNull(),
        select=[
            "id",
            "reply_count",
            "user.screen_name",
            col("retweeted_status.user.screen_name").alias("original_author"),
            coalesce(hashtags, array()).alias("hashtags"),
        ],
    )


def _build_file_batch_filters(lines: DataFrame, n: int) -> list[Column]:
    """Build up to `n` predicates that split the date-based file names into contiguous ranges."""
    file_names = lines.select("file_name").distinct().repartitionByRange(n, "file_name")
    upper_bounds = (
        file_names.groupBy(spark_partition_id()).agg(F.max("file_name")).collect()
    )
    bound_filters = [
        col("file_name") <= bound
        for bound in sorted(bound for _, bound in upper_bounds)
    ]
    return bound_filters[:1] + [
        current & ~previous for previous, current in pairwise(bound_filters)
    ]


def _get_valid_messages(lines: DataFrame) -> DataFrame:
    classified = messages.classify(lines.select(col("raw_line").alias("message")))
    return classified.filter(messages.is_valid_message())
