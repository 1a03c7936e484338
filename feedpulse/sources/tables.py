"""Output tables whose writes are safe to retry after a crash.

Batch jobs use `OutputTable`, a plain folder of files. Streaming jobs use versioned tables, with
one `version=N` subfolder per write. Each version is committed atomically and at most once, so a
job gets exactly-once output by using its batch ID as the version. The append, snapshot and upsert
tables differ in their read semantics.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from feedpulse.operators.relational import broadcast_if_small, collect_if_small
from feedpulse.sources import files

_VERSION_PREFIX = "version="


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at `path`, or only its latest version if it is versioned."""
    versions = _list_versions(spark, path)
    return spark.read.parquet(
        f"{path}/{_VERSION_PREFIX}{versions[-1]}" if versions else path
    )


class OutputTable:
    """An unversioned table that each write overwrites. `path` contains only the current files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        Existing data stays in place until the staging write completes, and is then archived rather
        than deleted. Raises FileExistsError if the folder is non-empty and not a previous output.
        """
        has_success_marker = files.exists(self.spark, f"{self.path}/_SUCCESS")
        if not has_success_marker and files.list_child_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds something other than an earlier output"
            )
        staging_path = files.write_staging(
            df.to(self.schema), self.path, self.file_format
        )
        if files.exists(self.spark, self.path):
            files.set_aside(self.spark, self.path)
        files.rename(self.spark, staging_path, self.path)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current rows."""
        return files.read_files(self.spark, self.path, self.schema, self.file_format)


class VersionedTable:
    """Base class for tables stored as numbered, immutable versions with a shared schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return _list_versions(self.spark, self.path)

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 if there are no versions."""
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether `version` exists."""
        return files.exists(self.spark, self.folder(version))

    def folder(self, version: int) -> str:
        """Return the folder path for `version`."""
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows stored in `versions`."""
        return self._read([self.folder(version) for version in versions])

    def _read_all(self) -> DataFrame:
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def _read(self, folders: list[str]) -> DataFrame:
        return files.read_files(self.spark, folders, self.schema, self.file_format)

    def _write(self, df: DataFrame, version: int | None) -> bool:
        folder = self.folder(self.next_version() if version is None else version)
        return files.write_if_absent(df.to(self.schema), folder, self.file_format)


class AppendTable(VersionedTable):
    """A table whose contents are the union of all versions."""

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append `df`. Return False without writing if `version` already exists."""
        return self._write(df, version)

    def read(self) -> DataFrame:
        """Read the rows of all versions."""
        return self._read_all()

    def remove(self, keys_df: DataFrame, removal_id: str) -> None:
        """Delete the rows matching `keys_df` by rewriting the affected versions.

        The old files are archived. `removal_id` identifies this set of keys; after a crash, retry
        with the same ID to complete the deletion.
        """
        keys_df = broadcast_if_small(keys_df)
        path_suffix = substring_index(col("_metadata.file_path"), _VERSION_PREFIX, -1)
        version_col = (
            substring_index(path_suffix, "/", 1).cast("bigint").alias("version")
        )
        affected_versions = set()
        if self.versions():
            matched_df = (
                self.read()
                .select(*keys_df.columns, version_col)
                .join(keys_df, keys_df.columns, "semi")
            )
            affected_versions = {
                row.version for row in matched_df.select("version").distinct().collect()
            }
        staging_path = f"{self.path}/_removal-{removal_id}"
        if affected_versions:
            retained_df = (
                self.read_versions(affected_versions)
                .select("*", version_col)
                .join(keys_df, keys_df.columns, "anti")
            )
            files.write_if_absent(
                retained_df, staging_path, self.file_format, partitionBy="version"
            )
        staged_versions = set(_list_versions(self.spark, staging_path))
        for version in affected_versions | staged_versions:
            if version in affected_versions:
                files.set_aside(self.spark, self.folder(version))
            if version in staged_versions:
                files.rename(
                    self.spark,
                    f"{staging_path}/{_VERSION_PREFIX}{version}",
                    self.folder(version),
                )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot. Earlier versions remain readable."""

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as a snapshot unless `version` exists, and return that version's stored rows."""
        version = self.next_version() if version is None else version
        self._write(df, version)
        return self.read_versions([version])

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_versions(self.versions()[-1:])

    def before(self, version: int) -> DataFrame:
        """Read the snapshot preceding `version`. The result is empty for version 0."""
        return self.read_versions([version - 1] if version else [])

    def history(self) -> DataFrame:
        """Read the rows of all snapshots."""
        return self._read_all()

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job may delete. A retry may still need the previous snapshot."""
        return [self.folder(version) for version in self.versions()[:-2]]


class UpsertTable(VersionedTable):
    """A merge-on-read table with one current row per key.

    The current row is the greatest by the `newest_by` columns, with ties going to the latest write.
    An upsert writes only its input rows, and reads deduplicate by key. Compaction is tiered: every
    `FAN_IN`th upsert merges the writes since the last compaction, every `FAN_IN`th compaction merges
    those results, and so on. Read and write amplification are therefore logarithmic in the number
    of upserts. Versions must be consecutive, starting at 0.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        newest_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, upserted_in bigint")
        self.key = key
        self.newest_by = newest_by

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert `df`, which must have unique keys. Return False if `version` already exists."""
        df = df.withColumn("upserted_in", lit(version)).to(self.schema)
        versions_to_compact = sorted(
            set(self._live(version)) - set(self._live(version + 1))
        )
        if versions_to_compact and not self.has(version):
            df = self._current(df.unionByName(self.read_versions(versions_to_compact)))
        return self._write(df, version)

    def read(self) -> DataFrame:
        """Read the current row for each key, with the version of its upsert in `upserted_in`.

        If the deltas on top of the base version are small, only rows with their keys are shuffled.
        """
        live_versions = self._live(self.next_version())
        if len(live_versions) < 2:
            return self.read_versions(live_versions)
        base_df = self.read_versions(live_versions[-1:])
        delta_df = self.read_versions(live_versions[:-1])
        delta_keys = collect_if_small(delta_df.select(col(self.key).alias("later_key")))
        if delta_keys is None:
            return self._current(base_df.union(delta_df))
        delta_keys = broadcast(self.spark.createDataFrame(delta_keys))
        join_condition = col(self.key).eqNullSafe(col("later_key"))
        merged_df = self._current(
            base_df.join(delta_keys, join_condition, "semi").union(delta_df)
        )
        return base_df.join(delta_keys, join_condition, "anti").union(merged_df)

    def read_copies(self) -> DataFrame:
        """Read without deduplicating. This avoids a shuffle but may include superseded rows."""
        return self.read_versions(self._live(self.next_version()))

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job may delete because no read or retry needs them."""
        n_upserts = self.next_version()
        required_versions = {*self._live(n_upserts), *self._live(n_upserts - 1)}
        return [
            self.folder(version)
            for version in self.versions()
            if version not in required_versions
        ]

    def _live(self, n_upserts: int) -> list[int]:
        """List the versions that make up the table after `n_upserts` upserts, latest first."""
        live_versions, span = [], 1
        while n_upserts > 0:
            while n_upserts % (span * self.FAN_IN) == 0:
                span *= self.FAN_IN
            live_versions.append(n_upserts - 1)
            n_upserts -= span
        return live_versions

    def _current(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), struct(*self.newest_by, "upserted_in"))
        return df.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = files.list_child_names(spark, path)
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    )
