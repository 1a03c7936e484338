"""Topics: partitioned record logs backed by Kafka or by a folder of Parquet files.

Both backends return records in the `schemas.RECORDS` schema, so every job runs on either.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedpulse import schemas
from feedpulse.functions.expressions import build_constant_lookup
from feedpulse.sources import files

# Default topic names for the raw feed and for the feed with rate-limit notices filtered out.
RAW_TOPIC = "raw_feed"
FILTERED_TOPIC = "tweet_input"

# The consumer group that reads the filtered topic.
ANALYSIS_GROUP = "analysis"

_KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2

# Maximum records per micro-batch when consuming a backlog, unless overridden in the options.
_KAFKA_BATCH_RECORDS = 10_000_000

# Maximum number of start offset predicates to push down to the Parquet scan for data skipping.
_MAX_PUSHDOWN_RANGES = 32


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    name: str

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        """Read the topic's current records from the per-partition offsets in `start`.

        Partitions missing from `start` are read from the earliest offset.
        """

    def stream(self, start: Mapping[int, int] | None = None) -> DataFrame:
        """Stream existing and new records, interpreting `start` as in `read`."""

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        """Publish the payloads of `records` without keys. `delivery_id` identifies the batch."""

    def delivered(self, delivery_id: str) -> DataFrame:
        """Read the records of `delivery_id` that kept their producer-assigned partition and offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic called `name`, stored in a folder that may also contain other topics.

    Records keep their producer-assigned partition, offset and timestamp, so offsets can have
    gaps. Publishing is idempotent per delivery ID.
    """

    spark: SparkSession
    path: str
    name: str

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self._own(files.read_files(self.spark, paths, schemas.RECORDS), start)

    def stream(self, start: Mapping[int, int] | None = None) -> DataFrame:
        if not files.exists(self.spark, self.path):
            files.make_folder(self.spark, self.path)
        return self._own(
            files.stream_files(self.spark, self.path, schemas.RECORDS), start
        )

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        keyless_df = records.select(
            lit(self.name).alias("topic"),
            "partition_id",
            "msg_offset",
            "msg_ts",
            lit(None).cast("binary").alias("msg_key"),
            "payload",
        )
        files.write_if_absent(keyless_df, f"{self.path}/{delivery_id}")

    def delivered(self, delivery_id: str) -> DataFrame:
        return files.read_files(
            self.spark, f"{self.path}/{delivery_id}", schemas.RECORDS
        )

    def _own(self, records: DataFrame, start: Mapping[int, int] | None) -> DataFrame:
        topic_df = records.filter(col("topic") == self.name)
        return (
            topic_df.filter(_build_start_offset_predicate(start)) if start else topic_df
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector, to which `options` are passed.

    The broker assigns offsets. Delivery is at-least-once: a retried batch is published again.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, start: Mapping[int, int] | None = None) -> DataFrame:
        return self._records(self.spark.read, self._position(start))

    def stream(self, start: Mapping[int, int] | None = None) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(_KAFKA_BATCH_RECORDS)}
        return self._records(self.spark.readStream, self._position(start) | rate_limit)

    def partitions(self) -> list[int]:
        """List the topic's partition IDs using the Kafka client bundled with the connector."""
        consumer_config = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
            if key.startswith("kafka.")
        }
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            consumer_config, deserializer, deserializer
        )
        try:
            return sorted(
                info.partition() for info in consumer.partitionsFor(self.name)
            )
        finally:
            consumer.close()

    def publish(self, records: DataFrame, delivery_id: str) -> None:
        writer = records.select(col("payload").alias("value")).write.format(
            self.connector
        )
        writer.save(mode="append", topic=self.name, **self._connection())

    def delivered(self, delivery_id: str) -> DataFrame:
        return files.read_files(self.spark, [], schemas.RECORDS)

    def _position(self, start: Mapping[int, int] | None) -> dict[str, str]:
        # The connector requires an offset for every partition. Subscribing also discovers new ones.
        starting_offsets = "earliest"
        if start:
            offsets = {
                partition: start.get(partition, _KAFKA_EARLIEST)
                for partition in self.partitions()
            }
            starting_offsets = json.dumps({self.name: offsets})
        return {"subscribe": self.name, "startingOffsets": starting_offsets}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _records(self, reader, read_options: Mapping[str, str]) -> DataFrame:
        return reader.load(
            format=self.connector, **{**read_options, **self._connection()}
        ).select(
            "topic",
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_ts"),
            col("key").alias("msg_key"),
            col("value").alias("payload"),
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic (`kafka://host:port/name`) or a folder topic (`some/path/name`)."""
    address = address.rstrip("/")
    base_uri, _, name = address.rpartition("/")
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, base_uri.removeprefix(_KAFKA_SCHEME), name)
    return FolderTopic(spark, address, name)


def _build_start_offset_predicate(start: Mapping[int, int]) -> str:
    """Build a SQL predicate, suitable for pushdown, that selects records from `start` onwards.

    When there are too many partitions, adjacent ones are grouped into ranges that push down
    their minimum offset, and a per-partition lookup applies the exact filter.
    """
    partitions = sorted(start)
    chunk_size = math.ceil(len(partitions) / _MAX_PUSHDOWN_RANGES)
    conditions = [f"partition_id NOT IN ({', '.join(map(str, partitions))})"]
    for chunk in (
        partitions[i : i + chunk_size] for i in range(0, len(partitions), chunk_size)
    ):
        min_offset = min(map(start.get, chunk))
        conditions.append(
            f"partition_id BETWEEN {chunk[0]} AND {chunk[-1]} AND msg_offset >= {min_offset}"
        )
    pushdown_predicate = " OR ".join(reversed(conditions))
    if chunk_size == 1:
        return pushdown_predicate
    lookup_offset = build_constant_lookup(
        {str(key): offset for key, offset in start.items()}, "bigint"
    )
    return f"({pushdown_predicate}) AND msg_offset >= coalesce({lookup_offset('string(partition_id)')}, 0)"
