"""Access to the directory of Parquet tables used by the named queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse import schemas
from feedpulse.operators import offsets
from feedpulse.operators.clustering import ClusterModel
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.topic_reports import TopicTagger
from feedpulse.scratch import new_scratch_path, temporary_folder
from feedpulse.sources import files
from feedpulse.sources.dumps import write_dump
from feedpulse.sources.replay import DailyReplay, FolderReplay, Replay
from feedpulse.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "tweets": schemas.TWEETS,
    "feed_lines": schemas.FEED_LINES,
    "topic_log": schemas.RECORDS,
    "deletion_log": schemas.RECORDS,
    "offset_commits": schemas.COMMITS,
    "word_vectors": schemas.WORD_VECTORS,
    "sentiment_lexicon": schemas.LEXICON,
    "sentiment_modifiers": schemas.MODIFIERS,
    "start_model": schemas.CLUSTER_MODEL,
    "saved_model": schemas.CLUSTER_MODEL,
}

# This much compressed text justifies its own task, but Spark's input splits are several megabytes.
_MIN_BYTES_PER_TASK = 256 << 10
_TARGET_BYTES_PER_CORE = 8 << 20

# A table is already partitioned by UTC arrival date if all its subdirectories match this pattern.
_DAY_PARTITION_PATTERN = re.compile(r"day=\d{4}-\d\d-\d\d")


@dataclass(frozen=True)
class Dataset:
    """The tables in `TABLE_SCHEMAS`, stored in `folder` as `<name>.parquet` files or directories."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self._path(name))
            .drop("day")
        )

    def stream(self, name: str, **options) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        return files.stream_files(
            self.spark, self._path(name), TABLE_SCHEMAS[name], **options
        )

    def texts(self) -> DataFrame:
        """Read the tweets, repartitioned as needed for text processing."""
        return self._spread(self.table("tweets"), "tweets")

    def lines(self) -> DataFrame:
        """Read the feed lines, repartitioned as needed for JSON parsing."""
        return self._spread(self.table("feed_lines"), "feed_lines")

    def records(self, topic: str | None = None) -> DataFrame:
        """Read records from one or all topics, repartitioned as needed for payload processing."""
        return self._spread(
            _filter_by_topic(self.table("topic_log"), topic), "topic_log"
        )

    def record_stream(
        self, topic: str | None = None, log_table: str = "topic_log", **options
    ) -> DataFrame:
        """Stream the records in `log_table`, optionally filtered by topic."""
        return self._spread(
            _filter_by_topic(self.stream(log_table, **options), topic), log_table
        )

    def topic(self, name: str) -> FolderTopic:
        """Return a topic backed by `topic_log` that can be read from given offsets."""
        return FolderTopic(self.spark, self._path("topic_log"), name)

    def positions(self, group: str) -> DataFrame:
        """Return a consumer group's last committed offset for each partition."""
        commits = self.table("offset_commits").filter(col("group_name") == group)
        return offsets.committed_positions(commits)

    def tweet_days(self, *columns: str) -> AbstractContextManager[Replay]:
        """Replay tweets in one batch per arrival date, optionally projected to `columns`."""

        def prepare_tweets(tweets: DataFrame) -> DataFrame:
            projected = tweets.select("received_at", *columns) if columns else tweets
            return self._spread(projected, "tweets")

        return self._days("tweets", "received_at", prepare_tweets)

    def record_days(self, topic: str) -> AbstractContextManager[Replay]:
        """Replay a topic's records in daily batches."""
        return self._days(
            "topic_log", "msg_ts", lambda records: _filter_by_topic(records, topic)
        )

    @contextmanager
    def dump(self) -> Iterator[str]:
        """Write `feed_lines` to a temporary directory of text files and yield its path."""
        with temporary_folder(self.spark) as temp_dir:
            write_dump(self.lines(), "raw_line", f"{temp_dir}/dump")
            yield f"{temp_dir}/dump"

    def lexicon(self) -> Lexicon:
        """Load the sentiment lexicon and its modifiers."""
        return Lexicon(
            self.table("sentiment_lexicon"), self.table("sentiment_modifiers")
        )

    def word_vectors(self) -> WordVectors:
        """Load the pre-trained word vectors."""
        return WordVectors(self.table("word_vectors"))

    def model(self, name: str) -> ClusterModel:
        """Load a cluster model, either `start_model` or `saved_model`."""
        return ClusterModel.from_table(self.table(name))

    def tagger(self) -> TopicTagger:
        """Build a topic tagger from the word vectors and the saved model."""
        return TopicTagger(self.word_vectors(), self.model("saved_model"))

    def scratch(self, name: str) -> str:
        """Return a new scratch path for query output. The dataset itself is read-only."""
        return new_scratch_path(self.spark, name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @contextmanager
    def _days(
        self, name: str, time_column: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Iterator[Replay]:
        """Replay a table in place if it is partitioned by day; otherwise partition it first."""
        path = self._path(name)
        days = files.list_child_names(self.spark, path)
        if days and all(map(_DAY_PARTITION_PATTERN.fullmatch, days)):
            options = {"schema": TABLE_SCHEMAS[name], "maxBytesPerTrigger": None}
            streams = (
                files.stream_files(self.spark, f"{path}/{day}", **options)
                for day in days
            )
            yield FolderReplay(list(map(transform, streams)))
            return
        with temporary_folder(self.spark) as temp_dir:
            yield DailyReplay(transform(self.table(name)), time_column, temp_dir)

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a small table to use idle cores. Return a large table without shuffling."""
        size_bytes = files.size_in_bytes(self.spark, self._path(name))
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        is_small = size_bytes < num_cores * _TARGET_BYTES_PER_CORE
        return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def _filter_by_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.filter(col("topic") == topic)
