"""Bounded-size sketches for approximate distinct counts, quantiles and frequent items."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    zeroifnull,
)

from feedpulse.functions.times import utc_date
from feedpulse.operators.copies import total_copies, with_copies
from feedpulse.operators.engagement import observations

REACH_SKETCH_SCHEMA = """
    batch_day date, n_observations bigint, tweets binary, originals binary, users binary"""

FREQUENT_ITEMS_SCHEMA = (
    "n_total bigint, counters array<struct<count: bigint, key: bigint>>"
)

# Theta sketches of 2**14 hashes are exact up to that cardinality, with about 0.8% error above it.
_REACH_PRECISION = 14
_REACH_COLUMNS = {"tweets": "id", "originals": "orig_id", "users": "user_id"}


def build_reach_sketches(tweets: DataFrame) -> DataFrame:
    """Build mergeable sketches of the distinct tweets, originals and users per arrival day.

    A theta sketch depends only on the set of values, so order and duplicates do not affect it.
    """
    observed = observations(
        tweets, [utc_date("received_at").alias("batch_day"), "user_id"]
    )
    return observed.groupBy("batch_day").agg(
        count("*").alias("n_observations"),
        *[
            theta_sketch_agg(column, _REACH_PRECISION).alias(name)
            for name, column in _REACH_COLUMNS.items()
        ],
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from the output of `build_reach_sketches`."""
    # There is only one row per day, so an unpartitioned window is safe.
    window = Window.orderBy("batch_day")
    daily = [theta_sketch_estimate(name).alias(f"n_{name}") for name in _REACH_COLUMNS]
    cumulative = [
        theta_sketch_estimate(
            theta_union_agg(name, _REACH_PRECISION).over(window)
        ).alias(f"n_{name}_so_far")
        for name in ("originals", "users")
    ]
    return sketches.select("batch_day", "n_observations", *daily, *cumulative)


def approx_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    permilles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return `n_values` and an approximate quantile `estimate` per group and `permille`.

    The estimate is one of the input values, with a rank error of at most `n_values / accuracy`.
    Nulls are ignored.
    """
    fractions = [permille / 1000 for permille in permilles]
    estimates = percentile_approx(value_col, fractions, accuracy)
    pairs = arrays_zip(
        lit(list(permilles)).alias("permille"), estimates.alias("estimate")
    )
    grouped = df.filter(col(value_col).isNotNull()).groupBy(group_col)
    aggregated = grouped.agg(count("*").alias("n_values"), pairs.alias("pairs"))
    exploded = aggregated.select(group_col, "n_values", inline("pairs"))
    return exploded.select(group_col, "permille", "n_values", "estimate")


def histogram_quantiles(
    df: DataFrame, group_col: str, value_col: str, permilles: Sequence[int]
) -> DataFrame:
    """Compute exact quantiles of a low-cardinality column from its histogram.

    Rows are weighted by `copies`. The output has the same columns as `approx_quantiles`.
    """
    histogram = with_copies(df).dropna(subset=value_col).groupBy(group_col, value_col)
    group_window = Window.partitionBy(group_col)
    ranked = histogram.agg(total_copies().alias("copies")).withColumns(
        {
            "n_values": total_copies().over(group_window),
            "last_rank": total_copies().over(group_window.orderBy(value_col)),
        }
    )
    return (
        ranked.withColumn("permille", explode(lit(list(permilles))))
        .filter("last_rank * 1000 >= n_values * permille")
        .groupBy(group_col, "permille", "n_values")
        .agg(F.min(value_col).alias("estimate"))
    )


def summarize_frequent_items_per_task(keys: DataFrame, capacity: int) -> DataFrame:
    """Build a Misra-Gries summary of `key` in each task.

    Each task emits up to `capacity` counters, plus its total row count under a null key.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        n_rows = 0
        for batch in batches:
            items, indices = np.unique(
                np.append(items, batch["key"]), return_inverse=True
            )
            counts = np.bincount(
                indices, np.append(counts, np.ones(len(batch)))
            ).astype(np.int64)
            if len(counts) > capacity:
                counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
            items = items[counts > 0]
            counts = counts[counts > 0]
            n_rows = n_rows + len(batch)
        output_keys = pa.array([*items, None], pa.int64())
        yield pa.record_batch({"count": np.append(counts, n_rows), "key": output_keys})

    return keys.select("key").mapInArrow(
        summarize_partition, "count bigint, key bigint"
    )


def update_frequent_items(
    summary: DataFrame, keys: DataFrame, capacity: int
) -> DataFrame:
    """Merge `keys` into a possibly empty `summary`, returning one `FREQUENT_ITEMS_SCHEMA` row.

    This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): keep
    the `capacity` highest counts and subtract the next highest from each. Regardless of
    partitioning and batching, counts are never overestimated and are underestimated by at most
    `n_total / (capacity + 1)`.
    """
    previous = summary.select(inline("counters")).union(
        summary.select("n_total", lit(None))
    )
    top_counts = (
        summarize_frequent_items_per_task(keys, capacity)
        .union(previous)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "key")
        .limit(capacity + 2)
    )
    counter = when(col("key").isNotNull(), struct("count", "key"))
    merged = top_counts.agg(
        zeroifnull(F.max("count")).alias("n_total"),
        sort_array(collect_list(counter), asc=False).alias("counters"),
    )
    threshold = zeroifnull(get("counters", capacity)["count"])
    decremented = transform(
        F.filter("counters", lambda counter: counter["count"] > threshold),
        lambda counter: counter.withField("count", counter["count"] - threshold),
    )
    return merged.withColumn("counters", decremented)


def get_frequent_keys(summary: DataFrame, min_share: float) -> DataFrame:
    """Return `key`, `count` and `n_total` where the count is at least `min_share` of all rows."""
    counters = summary.select(inline("counters"), "n_total")
    frequent = counters.filter(col("count") >= min_share * col("n_total"))
    return frequent.select("key", "count", "n_total")
