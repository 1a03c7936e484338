"""Topic offset operations: end offsets, tail reads, committed positions and consumer lag."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    nvl2,
    struct,
    zeroifnull,
)

from feedpulse.functions.strict_json import is_json, decode_utf8
from feedpulse.operators.relational import broadcast_if_small, collect_if_small

PARTITION_KEYS = ["topic", "partition_id"]
DEFAULT_REWIND = 10

_MAX_PUSHDOWN_RANGES = 32


def end_offsets(records: DataFrame, rewind: int = DEFAULT_REWIND) -> DataFrame:
    """Return each partition's offset range, rewind offset, and record and missing offset counts."""
    first = F.min("msg_offset")
    end = F.max("msg_offset") + 1
    count = F.count("*")
    return records.groupBy(*PARTITION_KEYS).agg(
        first.alias("first_offset"),
        end.alias("end_offset"),
        greatest(end - rewind, lit(0)).alias("rewind_offset"),
        count.alias("n_records"),
        (end - first - count).alias("n_missing"),
    )


def get_rewound_positions(
    records: DataFrame, rewind: int = DEFAULT_REWIND
) -> DataFrame:
    """Return positions with `next_offset` set `rewind` offsets before each partition's end."""
    return end_offsets(records, rewind).selectExpr(
        *PARTITION_KEYS, "rewind_offset AS next_offset"
    )


def tail(records: DataFrame, rewind: int = DEFAULT_REWIND) -> DataFrame:
    """Return the records in each partition's last `rewind` offsets. Gaps yield fewer records."""
    positions = get_rewound_positions(records, rewind)
    if collected := collect_if_small(positions):
        # Unlike the join, this predicate is pushed down to the scan, which skips most payloads.
        records = records.filter(
            _build_offset_range_predicate(collected["next_offset"].to_numpy(), rewind)
        )
        positions = records.sparkSession.createDataFrame(collected)
    return filter_from_positions(records, positions)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode keys and payloads for display. Invalid UTF-8 becomes null; no record is dropped."""
    return records.select(
        *PARTITION_KEYS,
        "msg_offset",
        "msg_ts",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("payload").alias("message"),
    ).withColumn("is_json", expr(is_json("message")))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` per group and partition, even if it is a rewind."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", *PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def get_starting_offsets_by_topic(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Collect `positions`, one row per partition, as `{topic: {partition_id: next_offset}}`."""
    rows = collect_if_small(positions.select(*PARTITION_KEYS, "next_offset"))
    if rows is None:
        raise ValueError(
            "There are more partitions than a source can be told to seek in"
        )
    starting_offsets: dict[str, dict[int, int]] = {}
    for topic, partition_id, next_offset in zip(*rows.to_pydict().values()):
        starting_offsets.setdefault(topic, {})[partition_id] = next_offset
    return starting_offsets


def with_batch_numbers(
    backlog: DataFrame, offsets_per_batch: int | None = None, n_batches: int = 10
) -> DataFrame:
    """Add a 1-based `batch_no` by bucketing offsets, starting at each partition's first record.

    `offsets_per_batch` defaults to a size that splits the widest offset range into `n_batches`.
    """
    ranges = end_offsets(backlog).selectExpr(
        *PARTITION_KEYS, "first_offset", "end_offset - first_offset AS span"
    )
    ranges = broadcast_if_small(ranges)
    if offsets_per_batch is None:
        offsets_per_batch = math.ceil(
            (ranges.agg(F.max("span")).first()[0] or 1) / n_batches
        )
    if offsets_per_batch < 1:
        raise ValueError("A batch spans at least one offset")
    batch_no = expr(f"int(1 + (msg_offset - first_offset) DIV {offsets_per_batch})")
    return backlog.join(ranges, PARTITION_KEYS).select(
        *backlog.columns, batch_no.alias("batch_no")
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's `next_offset`, or all if it has no position."""
    starting_offsets = broadcast_if_small(
        positions.select(*PARTITION_KEYS, "next_offset")
    )
    is_unread = col("msg_offset") >= coalesce("next_offset", lit(0))
    return (
        records.join(starting_offsets, PARTITION_KEYS, "left")
        .filter(is_unread)
        .drop("next_offset")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of the topics it consumes.

    `lag_offsets` counts offsets and `n_unread` counts records; they differ where offsets have gaps.
    A partition without a commit is treated as unread from offset 0.
    """
    positions = committed_positions(commits).withColumnRenamed(
        "next_offset", "committed_offset"
    )
    unread_counts = (
        records.join(broadcast_if_small(positions), PARTITION_KEYS)
        .filter(col("msg_offset") >= col("committed_offset"))
        .groupBy("group_name", *PARTITION_KEYS)
        .agg(F.count("*").alias("n_after_commit"))
    )
    subscriptions = commits.select("group_name", "topic").distinct()
    lag = greatest(col("end_offset") - zeroifnull("committed_offset"), lit(0))
    n_unread = nvl2("committed_offset", zeroifnull("n_after_commit"), "n_records")
    return (
        subscriptions.join(end_offsets(records), "topic")
        .join(positions, ["group_name", *PARTITION_KEYS], "left")
        .join(unread_counts, ["group_name", *PARTITION_KEYS], "left")
        .select(
            "group_name",
            *PARTITION_KEYS,
            "committed_offset",
            "end_offset",
            lag.alias("lag_offsets"),
            n_unread.alias("n_unread"),
        )
    )


def _build_offset_range_predicate(starts: np.ndarray, length: int) -> str:
    """Build a bounded-size SQL range predicate covering `length` offsets from each of `starts`."""
    starts = np.unique(starts)
    widest_gaps = np.sort(np.argsort(-np.diff(starts))[: _MAX_PUSHDOWN_RANGES - 1])
    ranges = [(run[0], run[-1] + length) for run in np.split(starts, widest_gaps + 1)]
    return " OR ".join(
        f"msg_offset >= {first} AND msg_offset < {end}" for first, end in ranges
    )
