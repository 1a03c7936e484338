"""Queries on retweets and favorites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedpulse.functions.times import utc_date
from feedpulse.jobs import ingest
from feedpulse.jobs.engagement import (
    DocumentEngagementTables,
    EngagementTables,
    LatestStore,
)
from feedpulse.operators import engagement, influence, messages, sketches
from feedpulse.plans.dataset import Dataset
from feedpulse.sources.documents import JsonCollection
from feedpulse.sources.tables import OutputTable
from feedpulse.sources.topics import FILTERED_TOPIC
from feedpulse.streaming.engagement import (
    EngagementLeaders,
    LatestEngagement,
    ViralOriginals,
)
from feedpulse.streaming.posts import Enrichment


def engagement_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine original tweets and retweets into observations keyed by original tweet ID."""
    return engagement.observations(Dataset(spark, data_dir).table("tweets"))


def latest_date_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each original tweet's latest observation (highest retweet count)."""
    latest = engagement.latest(engagement_observations(spark, data_dir))
    return latest.select("orig_id", "latest_date")


def latest_counts_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retweet and favorite counts from each original tweet's latest observation."""
    latest = engagement.latest(engagement_observations(spark, data_dir))
    return latest.select("orig_id", "latest_ret_count", "latest_fav_count")


def most_retweeted_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation with the highest retweet count."""
    return engagement.get_top_observations(
        engagement_observations(spark, data_dir), "retweets"
    )


def most_favorited_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation with the highest favorite count."""
    return engagement.get_top_observations(
        engagement_observations(spark, data_dir), "favorites"
    )


def build_engagement_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations, the `latest` table and the four query results; return `latest`."""
    data = Dataset(spark, data_dir)
    tables = EngagementTables(spark, data.scratch("engagement"))
    tables.rebuild(data.table("tweets"))
    tables.save_answers()
    return tables.latest.read()


def dump_to_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the dump end to end; return latest counts and mean sentiment per original tweet."""
    data = Dataset(spark, data_dir)
    with data.dump() as dump_dir:
        tables = ingest.run_engagement_pipeline(
            spark, dump_dir, data.scratch("end-to-end"), data.lexicon()
        )
    return tables.latest.read()


def document_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored posts into a document store, and build the engagement tables from it alone."""
    data = Dataset(spark, data_dir)
    store = JsonCollection(spark, data.scratch("documents"))
    job = Enrichment(spark, data.scratch("enrichment"), data.lexicon(), mirror=store)
    job.run(data.record_stream(FILTERED_TOPIC))
    tables = DocumentEngagementTables(spark, data.scratch("engagement"))
    tables.rebuild(store.read())
    tables.save_answers()
    return tables.latest.read()


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's retweeter count, retweet count and PageRank in the retweet graph."""
    lines = Dataset(spark, data_dir).lines().select(col("raw_line").alias("message"))
    valid_messages = messages.classify(lines).filter(messages.is_valid_message())
    return influence.rank_authors(influence.build_retweet_edges(valid_messages))


def merge_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `latest` table without the last arrival date, then upsert that date's tweets."""
    data = Dataset(spark, data_dir)
    tweets = data.table("tweets")
    store = LatestStore(spark, data.scratch("latest"))
    if last_day := tweets.agg(utc_date(F.max("received_at"))).first()[0]:
        is_before_last_day = col("received_at") < lit(f"{last_day}T00:00:00Z").cast(
            "timestamp"
        )
        store.merge(tweets.filter(is_before_last_day))
        store.merge(tweets.filter(~is_before_last_day))
    return store.read()


def engagement_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 original tweets by retweets and by favorites, including their text."""
    return engagement.build_leaderboard(Dataset(spark, data_dir).table("tweets"))


def retweet_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original tweet's retweet count growth between successive posting dates."""
    return engagement.compute_daily_growth(Dataset(spark, data_dir).table("tweets"))


def unseen_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find original tweets that are referenced by retweets but missing from the feed."""
    return engagement.unseen_originals(Dataset(spark, data_dir).table("tweets"))


def latest_versus_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find original tweets whose most recent retweet count is below their maximum."""
    return engagement.find_decreased_counts(Dataset(spark, data_dir).table("tweets"))


def stream_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each original tweet's latest date and counts from the tweet stream."""
    data = Dataset(spark, data_dir)
    job = LatestEngagement(spark, data.scratch("latest"))
    job.run(data.stream("tweets"))
    return job.result()


def stream_engagement_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most retweeted and most favorited tweet as of each arrival date."""
    data = Dataset(spark, data_dir)
    job = EngagementLeaders(spark, data.scratch("leaders"))
    columns = "row_id", "id", "created_at", "favorite_count", "retweeted_status"
    with data.tweet_days(*columns) as daily_batches:
        job.backfill(daily_batches)
    return job.leaders.history().select("batch_day", "metric", "orig_id", "id", "peak")


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct tweets, originals and users from saved sketches."""
    data = Dataset(spark, data_dir)
    sketch_table = OutputTable(
        spark, data.scratch("reach"), sketches.REACH_SKETCH_SCHEMA
    )
    daily_sketches = sketch_table.replace(
        sketches.build_reach_sketches(data.table("tweets"))
    )
    return sketches.estimate_reach(daily_sketches)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of retweets and favorites across original tweets."""
    counts = latest_counts_per_tweet(spark, data_dir).toDF(
        "orig_id", *engagement.METRICS
    )
    values = counts.unpivot([], list(engagement.METRICS), "metric", "value")
    estimates = sketches.approx_quantiles(
        values, "metric", "value", [500, 900, 990, 999]
    )
    return estimates.withColumnRenamed("n_values", "n_originals")


def approx_viral_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter original tweets (at least 0.5% of the stream) using bounded state."""
    data = Dataset(spark, data_dir)
    job = ViralOriginals(spark, data.scratch("viral"))
    job.run(data.stream("tweets"))
    return job.result()
