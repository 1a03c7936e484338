"""Tweet sentiment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse import schemas
from feedpulse.functions.sentiment import SHARE_COLUMNS
from feedpulse.operators import sentiment_reports, word_training
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import with_tokens
from feedpulse.plans.dataset import Dataset
from feedpulse.scratch import materialize
from feedpulse.sources.lexicons import read_modifiers, read_valences
from feedpulse.sources.tables import OutputTable
from feedpulse.streaming.trends import SentimentWindows


def sentiment_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's word valences, adjusted for capitalization, modifiers and contrast."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.lexicon()
        .explain(dataset.texts())
        .select("row_id", "word_no", "word", "valence")
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive, negative and neutral proportions of each tweet's raw text."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.lexicon().score(dataset.texts()).select("row_id", "id", *SHARE_COLUMNS)
    )


def score_with_default_lexicon(
    spark: SparkSession, data_dir: str, lexicon_file: str | None = None
) -> DataFrame:
    """Score each tweet with the built-in lexicon, or with a tab-separated lexicon file if given."""
    lexicon = Lexicon(read_valences(spark, lexicon_file), read_modifiers(spark))
    return lexicon.score(Dataset(spark, data_dir).texts()).select(
        "row_id", "id", *SHARE_COLUMNS
    )


def token_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment scores from each tweet's tokens, as used by the topic reports."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.lexicon().score_tokens(with_tokens(dataset.texts()))
    return scored_df.select("row_id", "token_text", *SHARE_COLUMNS)


def sentiment_lost_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the sentiment label differs between a tweet's tokens and its raw text."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.compare_raw_and_token_sentiment(
        dataset.table("tweets"), dataset.lexicon()
    )


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet count and mean sentiment by posting hour."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.by_hour(dataset.table("tweets"), dataset.lexicon())


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment of the tweets containing each word, hashtag or mention."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.sentiment_by_keyword(
        dataset.table("tweets"), dataset.lexicon()
    )


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the retweets and favorites of original tweets by sentiment label."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.engagement_by_mood(dataset.texts(), dataset.lexicon())


def sentiment_drivers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten positive and top ten negative words by frequency."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.top_sentiment_words_by_day(
        dataset.table("tweets"), dataset.lexicon()
    )


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over six-hour sliding windows for tweets that arrive within two hours."""
    dataset = Dataset(spark, data_dir)
    job = SentimentWindows(spark, dataset.scratch("windows"), dataset.lexicon())
    with dataset.tweet_days() as daily_batches:
        job.backfill(daily_batches)
    return job.result()


def extend_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a valence for each word with a vector; save proposed entries and the holdout MSE."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.word_vectors()
    lexicon_df = dataset.table("sentiment_lexicon")
    predictions_df = materialize(
        word_training.predict_valences(vectors, lexicon_df), "valences"
    )
    output_dir = dataset.scratch("lexicon")
    new_words_df = predictions_df.filter(col("word_role") == "new")
    proposals_df = new_words_df.withColumnRenamed("predicted_valence", "valence")
    OutputTable(spark, f"{output_dir}/proposals", schemas.LEXICON).replace(proposals_df)
    mse_table = OutputTable(
        spark, f"{output_dir}/error", "n_words bigint, mean_sq_error double"
    )
    mse_table.replace(word_training.compute_holdout_mse(predictions_df))
    return predictions_df
