"""Scratch storage for intermediate results, in the checkpoint directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.files import SMALL_ROW_GROUPS, get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory and delete it on exit. No other files are ever deleted."""
    temp_dir = new_scratch_path(spark, "temporary")
    fs, hadoop_path = get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` and read it back, so that it is computed only once.

    Unlike a cache, the files survive executor loss. They are retained for downstream readers.
    """
    return _copy(df, new_scratch_path(df.sparkSession, name))


@contextmanager
def stored(df: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize `df` in a temporary directory that is deleted on exit."""
    with temporary_folder(df.sparkSession) as temp_dir:
        yield _copy(df, f"{temp_dir}/table", partition_by)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` and unpersist it on exit. Spark recomputes partitions lost with an executor."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _copy(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    df.write.options(**SMALL_ROW_GROUPS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedpulse-"))
    return sc.getCheckpointDir()
