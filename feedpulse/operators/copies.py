"""Deduplicate texts so that each is processed only once.

About half of a feed's texts are duplicates due to retweets, and shuffling a text costs far less
than tokenizing, scoring or embedding it. Reports and model fitting therefore deduplicate first
and then weight each row by its `copies` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when


def count_by_text(posts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count `copies` per `group_cols` and `text`, with partial aggregation before the shuffle."""
    return posts.groupBy(*group_cols, "text").agg(count("*").alias("copies"))


def with_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` column set to 1 if `df` does not already have one."""
    return df if "copies" in df.columns else df.withColumn("copies", lit(1))


def total_copies(condition: Column | None = None) -> Column:
    """Sum `copies` to get the post count, optionally only over rows matching `condition`."""
    return F.sum(
        "copies" if condition is None else when(condition, col("copies")).otherwise(0)
    )
