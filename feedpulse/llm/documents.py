"""Helpers for reading document text, building document keys and selecting documents by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from `doc_id` and a `digest` of the text and `extra_columns`.

    The key distinguishes rows even when IDs are null or duplicated, and joins on it are null-safe.
    """
    # Match the stored key type exactly, so joins need no cast that would invalidate partitioning.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_columns))
    return key.cast("struct<doc_id: long, digest: long>")


def select_documents(
    documents: DataFrame, keys_df: DataFrame, join_key: Column
) -> DataFrame:
    """For each row of `keys_df`, return the document whose `join_key` matches its `key` column.

    All columns of `documents` are passed through, regardless of name. Documents are deduplicated
    by key, keeping the row whose non-text columns sort first as JSON.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    keyed_df = documents.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated_df = keyed_df.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated_df.join(keys_df.select("key"), "key").select("row.*")
