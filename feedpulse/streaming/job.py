"""Base classes and helpers for streaming jobs: query lifecycle and exactly-once output."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.times import utc_date
from feedpulse.session import overridden
from feedpulse.sources import files
from feedpulse.sources.replay import Replay
from feedpulse.sources.tables import UpsertTable

LIVE_TRIGGER_INTERVAL = "10 milliseconds"
PREVIEW_ROWS = 10


class StreamJob(ABC):
    """A streaming query that calls `process` on each micro-batch.

    After a stop or crash, Spark retries the uncommitted batch with the same batch ID. Jobs use
    that ID as the version of each output table, which makes writes idempotent. Recreating the
    job with the same `folder` therefore resumes it without data loss or duplicates.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch."""

    def start(
        self, stream: DataFrame, interval: str | None = LIVE_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if it is None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with overridden(self.spark, self.settings):
            return writer.start()

    def run(self, stream: DataFrame) -> None:
        """Process all currently available data, blocking until done."""
        self.start(stream, interval=None).awaitTermination()

    def backfill(self, replay: Replay) -> None:
        """Process all batches of `replay`, blocking until done."""
        for stream in replay.streams():
            query = self.start(stream, "0 seconds")
            try:
                query.processAllAvailable()
                while replay.release():
                    query.processAllAvailable()
            finally:
                query.stop()

    def delivery(self, batch_id: int) -> str:
        """Return the batch's delivery ID, which is unique to this job and stable across restarts."""
        return f"{self.identity}-{batch_id}"

    @cached_property
    def identity(self) -> str:
        """The job's unique hexadecimal ID, persisted across restarts."""
        folder = f"{self.folder}/identity"
        if not files.list_child_names(self.spark, folder):
            files.make_folder(self.spark, f"{folder}/{uuid.uuid4().hex}")
        return files.list_child_names(self.spark, folder)[0]


class RunningAggregate(StreamJob):
    """A job whose `prepare` aggregates the stream by `key` in Spark's state store.

    After each batch, the updated groups are upserted into `table`. There is no watermark,
    so late data is never dropped.
    """

    output_mode = "update"
    key: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.key)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch, batch_id):
            # The output already exists, but the state store only commits if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        """Return the current aggregate row for each key."""
        return self.table.read().drop("upserted_in")


def batch_day(batch: DataFrame, time_column: str) -> date | None:
    """Return the UTC date of the batch's latest row, or None if the batch is empty."""
    return batch.agg(utc_date(F.max(time_column))).collect()[0][0]


def print_stream(
    stream: DataFrame, checkpoint: str, interval: str = LIVE_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Print every row as a line of JSON until stopped, fetching one partition at a time."""

    def print_batch(batch: DataFrame, _: int) -> None:
        for (line,) in batch.select(to_json(struct("*"))).toLocalIterator():
            print(line, flush=True)

    writer = stream.writeStream.foreachBatch(print_batch).trigger(
        processingTime=interval
    )
    return writer.start(checkpointLocation=checkpoint)
