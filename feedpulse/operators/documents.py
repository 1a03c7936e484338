"""Convert posts to nested documents for a document store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws


def scored_documents(posts: DataFrame) -> DataFrame:
    """Return stored posts with schema `schemas.DOCUMENTS`.

    The schema is fixed, so one message cannot change the field types of another. Fields without a
    typed column and values of the wrong type are preserved in the raw `message`. The `_id` is the
    record's topic, partition and offset, so the store can detect redelivered posts.
    """
    return posts.select(
        concat_ws(":", "topic", "partition_id", "msg_offset").alias("_id"), "*"
    )
