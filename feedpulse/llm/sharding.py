"""Shuffle a corpus into shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second
shuffles and writes each bucket. Concatenating the buckets gives a uniformly random permutation of
the corpus, and the shards are equal-sized contiguous ranges of that permutation.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from feedpulse.llm.batches import rebatch_by_group
from feedpulse.llm.documents import document_key, text_bytes
from feedpulse.llm.skew import with_exclusive_cumsum
from feedpulse.llm.workspace import PARQUET_OPTIONS, workspace

# Estimated size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 128

# Only a heavily duplicated row, not random variation, can overfill a bucket by this factor.
_BUCKET_OVERFLOW_FACTOR = 8


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int = 8,
    seed: int = 42,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Write `documents` to a new directory `path`, partitioned by shard, and return that table.

    Each row gets a `shard` and a `slot`, numbered consecutively from 0 within the shard; existing
    columns with those names are replaced. Shard row counts differ by at most one. The order depends
    on the IDs, texts and arguments, but not on the cluster. Every row is written, nulls are
    preserved, and duplicate texts are placed independently. Only rows with the same ID and text
    always share a bucket. Long texts and other columns pass through unchanged. Empty input
    produces an empty table.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = documents.sparkSession
    documents = documents.drop("shard", "slot")
    shuffle_key = xxhash64(lit(seed), document_key()).alias("draw")
    with workspace(spark) as work:
        row_size = (
            octet_length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES
        ).alias("size")
        keys_df = work.store(documents.select(shuffle_key, row_size))
        n_rows, n_bytes = keys_df.agg(count("*"), F.sum("size")).first()
        bucket = pmod("draw", lit(math.ceil((n_bytes or 1) / bucket_bytes))).alias(
            "bucket"
        )
        counts_df = keys_df.groupBy(bucket).count()
        offsets_df = with_exclusive_cumsum(
            counts_df, "start", col("count"), ["bucket"], work
        )

        rows_df = documents.select(struct("*").alias("row"), shuffle_key).select(
            "*", bucket
        )
        bucketed_df = rows_df.repartition("bucket").join(
            offsets_df.drop("count"), "bucket"
        )
        assign_slots = partial(
            _assign_shard_slots,
            shard_starts=np.array(
                [n_rows * shard // shards for shard in range(shards)]
            ),
            seed=seed,
            max_bytes=_BUCKET_OVERFLOW_FACTOR * bucket_bytes,
        )
        output_schema = (
            StructType([rows_df.schema["row"]])
            .add("slot", "long")
            .add("shard", "integer")
        )
        assigned_df = bucketed_df.sortWithinPartitions("bucket", "draw").mapInArrow(
            assign_slots, output_schema
        )
        output_df = assigned_df.select("row.*", "slot", "shard").sortWithinPartitions(
            "shard", "slot"
        )
        output_df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy="shard")
    return spark.read.schema(output_df.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_shard_slots(
    batches: Iterator[pa.RecordBatch],
    shard_starts: np.ndarray,
    seed: int,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    end = 0
    for bucket in rebatch_by_group(batches, ["bucket"], max_bytes=max_bytes):
        start = max(bucket["start"][0].as_py(), end)
        end = start + len(bucket)
        permutation = fisher_yates(len(bucket), np.random.default_rng([seed, start]))
        positions = np.arange(start, end)
        shard_ids = shard_starts.searchsorted(positions, "right").astype(np.int32) - 1
        columns = {
            "row": bucket["row"].take(permutation),
            "slot": positions - shard_starts[shard_ids],
        }
        yield from pa.table(columns | {"shard": shard_ids}).to_batches()
