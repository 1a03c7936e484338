"""Ingestion jobs: load dump files into a topic, relay between topics, and consume topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from feedpulse import schemas
from feedpulse.operators import messages, offsets
from feedpulse.operators.relational import broadcast_if_small
from feedpulse.scratch import cached
from feedpulse.session import run_concurrently
from feedpulse.sources.dumps import ROW_NUMBER_BITS
from feedpulse.sources.tables import AppendTable, SnapshotTable
from feedpulse.sources.topics import Topic
from feedpulse.streaming.job import StreamJob

_POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"

# A partition ID packs a hex prefix of the loader ID (high bits) with the task index (low bits).
_LOADER_ID_DIGITS = 10
_TASK_BITS = 20


class DumpLoader(StreamJob):
    """Publishes every line of a dump stream to `topic`, unparsed and without a key.

    Each task writes to a partition unique to this loader, continuing from its end offset.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic
        self._ends = SnapshotTable(spark, f"{folder}/ends", _POSITIONS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        base_partition_id = int(self.identity[:_LOADER_ID_DIGITS], 16) << _TASK_BITS
        records = batch.select(
            (spark_partition_id().cast("bigint") + base_partition_id).alias(
                "partition_id"
            ),
            (monotonically_increasing_id() % (1 << ROW_NUMBER_BITS)).alias(
                "msg_offset"
            ),
            current_timestamp().alias("msg_ts"),
            col("message").cast("binary").alias("payload"),
        )
        if batch_id:
            end_offsets = broadcast_if_small(self._ends_after(batch_id - 1))
            offset = col("msg_offset") + zeroifnull("next_offset")
            records = records.join(end_offsets, "partition_id", "left").withColumn(
                "msg_offset", offset
            )
        self.topic.publish(records, self.delivery(batch_id))

    def _ends_after(self, batch_id: int) -> DataFrame:
        # A retry may partition the batch differently, so derive end offsets from the stored records.
        batch_offsets = offsets.get_rewound_positions(
            self.topic.delivered(self.delivery(batch_id)), 0
        )
        by_partition = batch_offsets.union(self._ends.before(batch_id)).groupBy(
            *offsets.PARTITION_KEYS
        )
        end_offsets = by_partition.agg(F.max("next_offset").alias("next_offset"))
        return self._ends.replace(end_offsets, batch_id)


class Relay(StreamJob):
    """Republishes valid records to `target` with their payloads unchanged.

    Rate-limit notices are dropped. Payloads that are not JSON objects go to `rejects`; if
    `strict` is set, malformed JSON fails the job instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, target: Topic, strict: bool = False
    ):
        super().__init__(spark, folder)
        self.target = target
        self.strict = strict
        self.rejects = AppendTable(spark, f"{folder}/rejects", schemas.REJECTS)
        self._volumes = AppendTable(
            spark, f"{folder}/volumes", "kind string, n_messages bigint, n_bytes bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.classify_records(stream, self.strict)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_df = batch.filter(messages.is_valid_message())
            volumes_df = batch.groupBy("kind").agg(*messages.volume_aggregates())
            run_concurrently(
                self.spark,
                lambda: self.target.publish(valid_df, self.delivery(batch_id)),
                lambda: self.rejects.append(messages.rejects(batch), batch_id),
                lambda: self._volumes.append(volumes_df, batch_id),
            )

    def volumes(self) -> DataFrame:
        """Return cumulative `n_messages` and `n_bytes` for each `kind` seen so far."""
        sums = [F.sum(name).alias(name) for name in ("n_messages", "n_bytes")]
        return self._volumes.read().groupBy("kind").agg(*sums)


class TopicConsumer(StreamJob):
    """Consumes topics into the `records` table, starting at each partition's `next_offset`.

    `start_offsets` is persisted when the job is first created, so later commits cannot change
    where an existing job starts.
    """

    def __init__(self, spark: SparkSession, folder: str, start_offsets: DataFrame):
        super().__init__(spark, folder)
        offsets_table = SnapshotTable(spark, f"{folder}/positions", _POSITIONS_SCHEMA)
        self.starts = offsets.get_starting_offsets_by_topic(
            offsets_table.replace(start_offsets, version=0)
        )
        self.records = AppendTable(spark, f"{folder}/records", schemas.RECORDS)

    def stream(self, *topics: Topic) -> DataFrame:
        """Return the union of the streams of `topics`, each starting at its saved offsets."""
        return reduce(
            DataFrame.union,
            (topic.stream(self.starts.get(topic.name)) for topic in topics),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append(batch, batch_id)
