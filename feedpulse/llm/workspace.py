"""Intermediate tables on storage shared by all executors, used to truncate lineage in long jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedpulse.scratch import new_scratch_path, temporary_folder
from feedpulse.session import overridden

PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

# Once a table is written, its upstream shuffle files are no longer needed.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class Workspace:
    """A `folder` that holds a job's intermediate tables."""

    folder: str

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame`. The table survives executor loss but is deleted with the workspace."""
        return _copy(frame, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace that is cleaned up on exit."""
    with temporary_folder(spark) as folder:
        yield Workspace(folder)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Materialize `frame` to a scratch table that remains available to downstream readers."""
    return _copy(frame, new_scratch_path(frame.sparkSession, name))


def _copy(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    with overridden(spark, _RELEASE_SHUFFLES):
        frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
