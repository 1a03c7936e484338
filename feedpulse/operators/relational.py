"""Join and ranking helpers that handle large inputs and skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sha2,
    spark_partition_id,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

# Up to this limit, Spark applies a window group limit in each task before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000
_RANKING_SALT_BUCKETS = 1024


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a narrow `df` as an Arrow table, or return None if it exceeds `max_rows`."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Prepare a narrow `df` for a broadcast join if it has at most `max_rows`.

    Spark cannot tell at planning time that an aggregate is small, and only finds out after
    shuffling the other side. A larger `df` is materialized, because adaptive query execution
    applies skew join optimization to a join with a table but not to a join with an aggregate.
    """
    rows = collect_if_small(df, max_rows)
    if rows is None:
        return materialize(df, "join-side")
    return broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group sorted by `order_by`, with a 1-based rank in `place`.

    A partial top-N runs first, so a large group is never shuffled in full to a single task.
    """

    def take_top_n(rows: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return rows.withColumn("place", rank).where(col("place") <= n)

    if n > _MAX_PUSHDOWN_LIMIT:
        df = take_top_n(df, pmod(F.hash("*"), lit(_RANKING_SALT_BUCKETS)))
    return take_top_n(df)


def join_word_lists(
    df: DataFrame, word_list: Column, word_table: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add `aggregates` over the rows of `word_table` whose `word` is in each row's `word_list`.

    Use this when the word table is too large to broadcast. A repeated word matches once per
    occurrence. The new columns are null for rows without a match.

    Identical lists within a partition are deduplicated before the lookup. The join key is salted
    with the partition ID to avoid skew from very frequent lists, and the rows are materialized so
    that the salt is stable across retries. Adaptive query execution splits partitions skewed by
    very frequent words.
    """
    digest = unhex(sha2(to_json("_words"), 256))
    list_key = F.struct(digest.alias("digest"), spark_partition_id().alias("salt"))
    with_words = df.withColumn("_words", word_list)
    keyed = materialize(with_words.withColumn("_list_key", list_key), "word-lists")
    distinct_lists = keyed.select("_list_key", "_words").distinct()
    occurrences = distinct_lists.select("_list_key", explode("_words").alias("word"))
    aggregated = (
        occurrences.join(word_table, "word").groupBy("_list_key").agg(*aggregates)
    )
    return keyed.drop("_words").join(aggregated, "_list_key", "left").drop("_list_key")
