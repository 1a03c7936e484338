"""Queries that report on the topics of the saved cluster model."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.sentiment import net_score
from feedpulse.operators import cluster_quality, sketches, topic_reports
from feedpulse.operators.copies import count_by_text
from feedpulse.operators.tokens import token_lists
from feedpulse.plans.dataset import Dataset


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest cluster and squared distance for each tweet that has tokens."""
    data = Dataset(spark, data_dir)
    return data.tagger().tag(data.texts()).select("row_id", "cluster_id", "sq_distance")


def cluster_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mean token sentiment per cluster."""
    return topic_reports.sentiment_totals(
        _tag_and_score_tweets(Dataset(spark, data_dir))
    )


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per cluster, ranked by tweet count."""
    data = Dataset(spark, data_dir)
    return topic_reports.top_words(
        data.tagger().tag(count_by_text(data.table("tweets")))
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five distinct tweets nearest to each cluster center."""
    data = Dataset(spark, data_dir)
    return topic_reports.exemplars(data.texts(), data.tagger())


def cluster_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum retweets and favorites of original tweets per cluster, and find the most retweeted."""
    data = Dataset(spark, data_dir)
    return topic_reports.engagement_totals(data.texts(), data.tagger())


def cluster_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's share of tweets and mean sentiment by posting date."""
    data = Dataset(spark, data_dir)
    return topic_reports.trend_by_day(
        data.table("tweets"), data.tagger(), data.lexicon()
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model's fit using each cluster's dispersion and exact mean silhouette."""
    data = Dataset(spark, data_dir)
    with data.word_vectors().stored_points(token_lists(data.table("tweets"))) as points:
        return cluster_quality.compute_silhouettes(points, data.model("saved_model"))


def approx_cluster_sentiment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net sentiment quantiles per cluster to distinguish polarized from neutral topics."""
    scores = _tag_and_score_tweets(Dataset(spark, data_dir)).withColumn(
        "net", net_score()
    )
    estimates = sketches.histogram_quantiles(
        scores, "cluster_id", "net", [100, 250, 500, 750, 900]
    )
    return estimates.withColumnRenamed("n_values", "n_tweets")


def _tag_and_score_tweets(data: Dataset) -> DataFrame:
    return data.lexicon().score_tokens(
        data.tagger().tag(count_by_text(data.table("tweets")))
    )
