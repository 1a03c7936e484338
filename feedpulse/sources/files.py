"""File utilities for any Hadoop-compatible file system. This module never deletes data."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # Split a backlog into bounded micro-batches, so that a restart reprocesses at most one.
    "maxBytesPerTrigger": 256 << 30,
    # By default, Spark skips new files whose timestamp is over a week older than the newest file's.
    "maxFileAge": "36500d",
}

SUPERSEDED = "_superseded"

# A scan gets at most one task per row group, and text processing is expensive per byte.
SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if `target` already exists."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Archive the directory `path` by moving it into the hidden sibling directory `SUPERSEDED`."""
    parent, name = posixpath.split(path.rstrip("/"))
    archive_dir = posixpath.join(parent, SUPERSEDED)
    make_folder(spark, archive_dir)
    rename(spark, path, f"{archive_dir}/{name}-{uuid.uuid4().hex}")


def write_staging(
    frame: DataFrame, path: str, file_format: str = "parquet", **options
) -> str:
    """Write `frame` to a hidden staging directory next to `path` and return the staging path."""
    staging_dir = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    frame.write.save(staging_dir, format=file_format, **options)
    return staging_dir


def write_if_absent(
    frame: DataFrame, path: str, file_format: str = "parquet", **options
) -> bool:
    """Write `frame` to the directory `path` unless it exists, and return whether it was written.

    Files go to a hidden staging directory that is renamed on completion, so the write is atomic
    for readers. Retrying after a crash neither loses nor duplicates rows.
    """
    spark = frame.sparkSession
    if exists(spark, path):
        return False
    rename(spark, write_staging(frame, path, file_format, **options), path)
    return True


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all files under `paths` recursively."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(paths, file_format, schema, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream existing and newly arriving files at or under `path`.

    `options` are passed to Spark's file source; a value of None unsets a default option.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    options = _STREAM_OPTIONS | options
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.readStream.load(path, file_format, schema, **reader_options)
