"""Topic monitoring queries: message counts, tails, offsets and feed health."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import offsets
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.topics import ANALYSIS_GROUP, FILTERED_TOPIC, RAW_TOPIC
from feedpulse.streaming.ingest import TopicConsumer
from feedpulse.streaming.monitoring import FeedHealth, MessageCounts


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each topic to the end and count its total records and invalid JSON records."""
    dataset = Dataset(spark, data_dir)
    job = MessageCounts(spark, dataset.scratch("counts"))
    job.run(dataset.record_stream())
    return job.result()


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the last ten offsets of each partition, decoded where possible."""
    return offsets.decode_records(
        offsets.tail(Dataset(spark, data_dir).table("topic_log"))
    )


def follow_topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records starting ten offsets before the end of each partition."""
    dataset = Dataset(spark, data_dir)
    job = TopicConsumer(
        spark,
        dataset.scratch("follower"),
        offsets.get_rewound_positions(dataset.table("topic_log")),
    )
    job.run(job.stream(*map(dataset.topic, sorted(job.starts) or [RAW_TOPIC])))
    return offsets.decode_records(job.records.read())


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's first, end and rewind (end - 10) offsets and missing offset count."""
    return offsets.end_offsets(Dataset(spark, data_dir).table("topic_log"))


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the filtered topic from the analysis group's last committed offsets."""
    dataset = Dataset(spark, data_dir)
    job = TopicConsumer(
        spark, dataset.scratch("follower"), dataset.positions(ANALYSIS_GROUP)
    )
    job.run(job.stream(dataset.topic(FILTERED_TOPIC)))
    decoded_df = offsets.decode_records(job.records.read())
    return decoded_df.select("partition_id", "msg_offset", "msg_ts", "message")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition, in offsets and in records."""
    dataset = Dataset(spark, data_dir)
    return offsets.consumer_lag(
        dataset.table("topic_log"), dataset.table("offset_commits")
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw topic's hourly message, byte, notice and reject counts."""
    dataset = Dataset(spark, data_dir)
    job = FeedHealth(spark, dataset.scratch("health"))
    job.run(dataset.record_stream(RAW_TOPIC))
    return job.result()
