"""Queries on tweet tokens and word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from feedpulse import schemas
from feedpulse.operators import embedding, tokens, word_training
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.tables import OutputTable
from feedpulse.streaming.trends import TrendingWords


def clean_tweet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each tweet and remove non-ASCII characters, URLs and punctuation."""
    return tokens.with_clean_text(Dataset(spark, data_dir).texts()).select(
        "row_id", "clean_text"
    )


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each tweet, dropping tweets with no tokens."""
    tokenized_df = tokens.with_tokens(Dataset(spark, data_dir).texts())
    return tokenized_df.select(
        "row_id", "id", "tokens", size("tokens").alias("n_tokens")
    )


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token and flag whether it has a word vector and a lexicon entry."""
    dataset = Dataset(spark, data_dir)
    counts_df = tokens.word_counts(dataset.table("tweets"))
    counts_df = tokens.flag_listed_words(
        counts_df, dataset.table("word_vectors"), "has_vector"
    )
    return tokens.flag_listed_words(
        counts_df, dataset.table("sentiment_lexicon"), "in_lexicon"
    )


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words by exponentially decayed count after each arrival day."""
    dataset = Dataset(spark, data_dir)
    job = TrendingWords(spark, dataset.scratch("trending"))
    with dataset.tweet_days("text") as daily_batches:
        job.backfill(daily_batches)
    return job.rankings.read()


def tweet_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each tweet that has tokens as the mean vector of its in-vocabulary tokens."""
    dataset = Dataset(spark, data_dir)
    embedded_df = dataset.word_vectors().embed(tokens.with_tokens(dataset.texts()))
    return embedded_df.select(
        "row_id", size("tokens").alias("n_tokens"), "n_matched", "vector"
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost to tokenization and out-of-vocabulary words, per language."""
    dataset = Dataset(spark, data_dir)
    return embedding.compute_coverage_by_language(
        dataset.table("tweets"), dataset.word_vectors()
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 100-dimensional vectors for tokens that occur at least five times."""
    dataset = Dataset(spark, data_dir)
    vectors_df = word_training.train_vectors(
        tokens.token_lists(dataset.table("tweets"))
    )
    schema = f"{schemas.WORD_VECTORS}, n_occurrences bigint"
    saved_df = OutputTable(spark, dataset.scratch("word-vectors"), schema).replace(
        vectors_df
    )
    return saved_df.select("word", "n_occurrences", "vector")
