"""Skew-resistant joins and cumulative sums that never send a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from feedpulse.llm.workspace import Workspace

_MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Join `df` with a materialized `lookup` whose `copies` column holds the row count per key.

    Rows with hot keys are salted by a hash of their content. Every other key accounts for less
    than 1/10,000 of the rows, or has at most `rows_per_salt` rows.
    """
    frequent_keys = lookup.filter(col("copies") > rows_per_salt).orderBy(
        desc("copies"), *join_keys
    )
    n_salts = ceil(col("copies") / rows_per_salt).alias("_salts")
    hot_keys = broadcast(frequent_keys.limit(_MAX_HOT_KEYS).select(*join_keys, n_salts))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, expr("if(_salts IS NULL, 0, pmod(xxhash64(*), _salts))"))
    replicated_lookup = add_salt(
        lookup, expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    ws: Workspace,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of each `within` group.

    Rows are ordered by `order_by` and range-partitioned evenly. Each partition computes a local
    cumulative sum, offset by the subtotals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    partition_key = struct(*within, spark_partition_id().alias("_range"))
    staged_df = ws.store(
        partitioned_df.withColumns(
            {"_cell": partition_key, "_value": value.cast("long")}
        )
    )

    def sum_preceding(window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("_value").over(preceding_rows), lit(0))

    subtotal_window = Window.partitionBy(
        *(f"_cell.{column}" for column in within)
    ).orderBy("_cell._range")
    subtotals = staged_df.groupBy("_cell").agg(F.sum("_value").alias("_value"))
    offsets = subtotals.select("_cell", sum_preceding(subtotal_window).alias("_start"))
    total = col("_start") + sum_preceding(
        Window.partitionBy("_cell").orderBy(*order_by)
    )
    return (
        staged_df.join(offsets, "_cell")
        .withColumn(output_col, total)
        .drop("_cell", "_value", "_start")
    )
