"""Pre-trained word vectors."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources import files
from feedpulse.sources.tables import read_current


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read `word` and `vector` from a Parquet table or a saved MLlib Word2Vec model."""
    model_data_path = f"{path}/data"
    table_path = model_data_path if files.exists(spark, model_data_path) else path
    return read_current(spark, table_path).select("word", "vector")
