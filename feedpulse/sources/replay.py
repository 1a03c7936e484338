"""Backfill: replay stored rows through a streaming job in caller-defined batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date

from feedpulse.functions.times import utc_date
from feedpulse.sources import files


class Replay(Protocol):
    """A source that replays stored rows one batch at a time."""

    def streams(self) -> Iterator[DataFrame]:
        """Return the streams to process sequentially under a single checkpoint."""

    def release(self) -> bool:
        """Make the next batch available to the current stream. Return False if none remain."""


@dataclass(frozen=True)
class FolderReplay:
    """Replays a table with one folder per batch in place, using one stream in `parts` per folder."""

    parts: Sequence[DataFrame]

    def streams(self) -> Iterator[DataFrame]:
        return iter(self.parts)

    def release(self) -> bool:
        return False


class StagedReplay:
    """Replays `rows` with one micro-batch per value of the integer column `batch`.

    A file stream can only split batches at file boundaries. The rows are therefore staged once,
    in parallel and without a shuffle, partitioned by batch. Each partition folder is then moved
    into the stream's source folder. Reopening the same `folder` resumes with the pending batches.
    """

    def __init__(self, rows: DataFrame, batch: Column, folder: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{folder}/waiting"
        self._released = f"{folder}/released"
        batched_df = rows.withColumn("replay_no", batch)
        files.write_if_absent(
            batched_df, self._waiting, partitionBy="replay_no", **files.SMALL_ROW_GROUPS
        )
        files.make_folder(self._spark, self._released)

    def streams(self) -> Iterator[DataFrame]:
        yield files.stream_files(
            self._spark, self._released, self._schema, maxBytesPerTrigger=None
        )

    def release(self) -> bool:
        pending = files.list_child_names(self._spark, self._waiting)
        if pending:
            next_batch = min(pending, key=lambda name: int(name.partition("=")[2]))
            files.rename(
                self._spark,
                f"{self._waiting}/{next_batch}",
                f"{self._released}/{next_batch}",
            )
        return bool(pending)


class DailyReplay(StagedReplay):
    """Replays one batch per UTC date of `time_column`."""

    def __init__(self, rows: DataFrame, time_column: str, folder: str):
        super().__init__(rows, unix_date(utc_date(time_column)), folder)
