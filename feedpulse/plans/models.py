"""Queries that build cluster models: initialization, batch fitting and online training."""

from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedpulse import schemas
from feedpulse.functions.matrices import to_matrix
from feedpulse.functions.times import utc_date
from feedpulse.jobs.retraining import retrain_topics
from feedpulse.operators import cluster_fitting, cluster_quality, clustering, offsets
from feedpulse.operators.clustering import DEFAULT_CLUSTERS, ClusterModel
from feedpulse.operators.points import Points
from feedpulse.operators.tokens import token_lists, with_tokens
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.tables import OutputTable, SnapshotTable
from feedpulse.sources.topics import ANALYSIS_GROUP, FILTERED_TOPIC
from feedpulse.streaming.clusters import (
    BacklogSentiment,
    ClusterAssignments,
    ModelTraining,
    OnlineKMeans,
    TopicSentiment,
)
from feedpulse.streaming.job import LIVE_TRIGGER_INTERVAL


def init_random_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a seeded random initial model with the same dimensionality as the word vectors."""
    data = Dataset(spark, data_dir)
    model = ClusterModel.random(data.word_vectors().width)
    return _model_table(data).replace(model.to_table(spark))


def seed_model_from_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model whose centers are 15 distinct tweet vectors, so no cluster starts empty."""
    data = Dataset(spark, data_dir)
    points = data.word_vectors().points(with_tokens(data.texts()))
    sampled = cluster_fitting.sample_distinct_vectors(
        points, "row_id", DEFAULT_CLUSTERS
    ).toArrow()
    model = ClusterModel.from_centers(
        to_matrix(sampled["vector"].combine_chunks(), points.width)
    )
    seeds = model.to_table(spark, row_id=np.asarray(sampled["row_id"]))
    _model_table(data).replace(seeds)
    return seeds.select("cluster_id", "row_id", "center", "weight")


def update_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one online update of the saved model with all tweets as the batch; save both versions."""
    data = Dataset(spark, data_dir)
    saved_model = data.model("saved_model")
    points = data.word_vectors().points(token_lists(data.table("tweets")))
    updated_model, totals = clustering.update(points, saved_model)
    versions = SnapshotTable(spark, data.scratch("models"), schemas.CLUSTER_MODEL)
    for model in (saved_model, updated_model):
        versions.replace(model.to_table(spark))
    return updated_model.to_table(spark, n_points=totals.counts)


def refit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to 20 k-means iterations on all tweets from `start_model`, and save the result."""
    data = Dataset(spark, data_dir)
    with _distinct_points(data) as points:
        fit = cluster_fitting.refit(points, data.model("start_model"))
    return _save_fitted_model(data, fit)


def train_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 15 topic clusters from scratch, and save a model that can warm-start online training."""
    data = Dataset(spark, data_dir)
    with _distinct_points(data) as points:
        (fit,) = cluster_fitting.train(points)
    return _save_fitted_model(data, fit)


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models with 5, 15 and 30 clusters, and return them with their costs to help choose k."""
    cluster_counts = (5, 15, 30)
    with _distinct_points(Dataset(spark, data_dir)) as points:
        fits = cluster_fitting.train(points, cluster_counts)
    tables = [
        fit.to_table(spark).select(lit(k).alias("k"), "*")
        for k, fit in zip(cluster_counts, fits)
    ]
    return reduce(DataFrame.unionByName, tables).drop("weight")


def compare_decay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model fit for decay factors 0.3, 0.6 and 0.9, before and after each daily update."""
    data = Dataset(spark, data_dir)
    arrival_day = utc_date("received_at").alias("batch_day")
    days = [
        row.batch_day
        for row in data.table("tweets").select(arrival_day).distinct().collect()
    ]
    posts = token_lists(data.table("tweets"), arrival_day)
    initial_model = data.model("start_model")
    with data.word_vectors().stored_points(posts, partition_by="batch_day") as points:
        return cluster_quality.compare_decays(
            points, days, initial_model, (0.3, 0.6, 0.9)
        )


def retrain_and_report_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain vectors and topics, keep the saved model's cluster IDs, and summarize each topic."""
    data = Dataset(spark, data_dir)
    output_dir = data.scratch("retraining")
    return retrain_topics(
        data.table("tweets"), data.tagger(), data.lexicon(), output_dir
    )


def stream_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online with one batch per arrival date, and return every model version."""
    data = Dataset(spark, data_dir)
    job = ModelTraining(spark, data.scratch("training"), _create_online_kmeans(data))
    with data.tweet_days("text") as daily_batches:
        job.backfill(daily_batches)
    return job.models.table.read().drop("batch_id")


def stream_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's token sentiment and its cluster after that day's model update."""
    data = Dataset(spark, data_dir)
    job = ClusterAssignments(
        spark, data.scratch("assignments"), _create_online_kmeans(data), data.lexicon()
    )
    with data.tweet_days("row_id", "text") as daily_batches:
        job.backfill(daily_batches)
    return job.assignments.read().drop("batch_id")


def cluster_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the filtered topic online in daily batches, and report each cluster's sentiment."""
    data = Dataset(spark, data_dir)
    job = TopicSentiment(
        spark,
        data.scratch("topic-sentiment"),
        _create_online_kmeans(data),
        data.lexicon(),
    )
    with data.record_days(FILTERED_TOPIC) as daily_batches:
        job.backfill(daily_batches)
    return job.totals.read().drop("batch_id")


def catch_up_topic_backlog(
    spark: SparkSession, data_dir: str, offsets_per_batch: int | None = None
) -> DataFrame:
    """Process the analysis consumer group's backlog, reporting topic sentiment after each batch.

    Each batch reads up to `offsets_per_batch` offsets per partition. The default is one tenth of
    the largest partition backlog.
    """
    data = Dataset(spark, data_dir)
    starting_offsets = offsets.get_starting_offsets_by_topic(
        data.positions(ANALYSIS_GROUP)
    ).get(FILTERED_TOPIC)
    job = BacklogSentiment(
        spark, data.scratch("backlog"), _create_online_kmeans(data), data.lexicon()
    )
    job.catch_up(data.topic(FILTERED_TOPIC).read(starting_offsets), offsets_per_batch)
    return job.result()


def cluster_sentiment_by_clock(
    spark: SparkSession, data_dir: str, batch_bytes: int = 1 << 30
) -> DataFrame:
    """Run the live topic sentiment job with random initial centers and a 10 ms trigger interval.

    The job is stopped once it has caught up with the topic. Each micro-batch reads the available
    files, up to `batch_bytes`.
    """
    data = Dataset(spark, data_dir)
    vectors = data.word_vectors()
    kmeans = OnlineKMeans(vectors, ClusterModel.random(vectors.width))
    job = TopicSentiment(spark, data.scratch("topic-sentiment"), kmeans, data.lexicon())
    records = data.record_stream(FILTERED_TOPIC, maxBytesPerTrigger=batch_bytes)
    query = job.start(records, LIVE_TRIGGER_INTERVAL)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.totals.read()


def _create_online_kmeans(data: Dataset) -> OnlineKMeans:
    return OnlineKMeans(data.word_vectors(), data.model("start_model"))


def _model_table(data: Dataset) -> OutputTable:
    return OutputTable(data.spark, data.scratch("model"), schemas.CLUSTER_MODEL)


def _save_fitted_model(data: Dataset, fit: cluster_fitting.FitResult) -> DataFrame:
    model_df = fit.to_table(data.spark)
    _model_table(data).replace(model_df)
    return model_df.drop("weight")


def _distinct_points(data: Dataset) -> AbstractContextManager[Points]:
    return data.word_vectors().stored_points(token_lists(data.table("tweets")))
