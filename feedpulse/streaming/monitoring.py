"""Streaming aggregations for monitoring topic volume and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from feedpulse.functions.times import utc_hour
from feedpulse.operators import messages
from feedpulse.streaming.job import RunningAggregate

# Partial aggregation leaves only a few groups to shuffle, so the state needs few partitions.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class MessageCounts(RunningAggregate):
    """Counts total records and malformed JSON payloads per topic."""

    key = "topic"
    schema = "topic string, n_messages bigint, n_invalid bigint"
    settings = _SMALL_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        n_invalid = count_if(col("kind") == messages.MALFORMED)
        by_topic = messages.classify_records(stream).groupBy("topic")
        return by_topic.agg(
            count("*").alias("n_messages"), n_invalid.alias("n_invalid")
        )


class FeedHealth(RunningAggregate):
    """Tracks message volume, rate-limit notices and rejects per UTC hour of event time."""

    key = "hour_start"
    schema = """
        hour_start timestamp, n_messages bigint, n_kept bigint, n_notices bigint,
        n_rejects bigint, n_bytes bigint"""
    settings = _SMALL_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_hour = messages.classify_records(stream).groupBy(
            utc_hour("msg_ts").alias("hour_start")
        )
        return by_hour.agg(
            *messages.volume_aggregates(), *messages.outcome_aggregates()
        )
