"""Engagement tables, maintained by full refresh or daily incremental merge."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, lit, when

from feedpulse import schemas
from feedpulse.functions.expressions import first_row
from feedpulse.functions.sentiment import SHARE_COLUMNS, share_means
from feedpulse.operators import engagement
from feedpulse.operators.engagement import LATEST_SCHEMA, OBSERVATION_SCHEMA
from feedpulse.operators.relational import broadcast_if_small
from feedpulse.scratch import stored
from feedpulse.session import run_concurrently
from feedpulse.sources.tables import OutputTable, UpsertTable


class EngagementTables:
    """Builds and queries the `observations` and `latest` tables for stored tweets."""

    observation_layout = f"row_id bigint, {OBSERVATION_SCHEMA}"
    latest_layout = LATEST_SCHEMA
    carried: Sequence[str] = ("row_id",)
    carried_to_latest: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.observations = OutputTable(
            spark, f"{folder}/observations", self.observation_layout
        )
        self.latest = OutputTable(spark, f"{folder}/latest", self.latest_layout)

    def ties(self) -> list[Column]:
        """Return the tie-breaking sort columns for observations with equal counts."""
        return engagement.stored_order()

    def summaries(self) -> list[Column]:
        """Return additional aggregates per original tweet for the `latest` table."""
        return []

    def rebuild(self, tweets: DataFrame) -> None:
        """Rebuild and overwrite both tables from `tweets`."""
        observations_df = self.observations.replace(
            engagement.observations(tweets, self.carried)
        )
        options = {"ties": self.ties(), "carry": self.carried_to_latest}
        self.latest.replace(
            engagement.latest(observations_df, *self.summaries(), **options)
        )

    def answers(self) -> dict[str, DataFrame]:
        """Return the four engagement reports, keyed by name."""
        latest_df = self.latest.read()
        observations_df = self.observations.read()
        return {
            "latest_dates": latest_df.select("orig_id", "latest_date"),
            "latest_counts": latest_df.select(
                "orig_id", "latest_ret_count", "latest_fav_count"
            ),
            "most_retweeted": engagement.get_top_observations(
                observations_df, "retweets", ties=self.ties()
            ),
            "most_favorited": engagement.get_top_observations(
                observations_df, "favorites", ties=self.ties()
            ),
        }

    def save_answers(self) -> str:
        """Write the reports from `answers` and return their output folder."""
        folder = f"{self.folder}/answers"

        def write_report(name: str, report_df: DataFrame) -> None:
            OutputTable(
                self.spark, f"{folder}/{name}", report_df.schema.toDDL()
            ).replace(report_df)

        run_concurrently(
            self.spark,
            *(partial(write_report, *item) for item in self.answers().items()),
        )
        return folder


class ScoredEngagementTables(EngagementTables):
    """Engagement tables for a posts store, which has sentiment scores but no row order."""

    observation_layout = f"{schemas.SENTIMENT_SCORES}, {OBSERVATION_SCHEMA}"
    latest_layout = f"{LATEST_SCHEMA}, n_observations bigint, mean_positive double, mean_negative double"
    carried = SHARE_COLUMNS

    def ties(self) -> list[Column]:
        return engagement.content_order()

    def summaries(self) -> list[Column]:
        means = share_means("positive", "negative", copies="1")
        return [count("*").alias("n_observations"), *means]


class DocumentEngagementTables(EngagementTables):
    """Tables for a document store. `latest` adds the top observation's author and sentiment."""

    _POST = f"screen_name string, {schemas.SENTIMENT_SCORES}"
    observation_layout = (
        f"partition_id bigint, msg_offset bigint, {_POST}, {OBSERVATION_SCHEMA}"
    )
    latest_layout = f"{LATEST_SCHEMA}, {_POST}, n_observations bigint"
    carried = ("partition_id", "msg_offset", "user.screen_name", *SHARE_COLUMNS)
    carried_to_latest = ("screen_name", *SHARE_COLUMNS)

    def ties(self) -> list[Column]:
        return [*engagement.content_order(), col("partition_id"), col("msg_offset")]

    def summaries(self) -> list[Column]:
        return [count("*").alias("n_observations")]


class LatestStore:
    """Maintains the latest table incrementally, without rereading historical tweets.

    Stores the full top-ranked observation per original tweet, so new rows need only be compared
    with that one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"row_id bigint, {OBSERVATION_SCHEMA}, merge_action string"
        self.table = UpsertTable(spark, folder, schema, "orig_id")

    def merge(self, tweets: DataFrame) -> None:
        """Idempotently upsert new or higher-ranked observations from `tweets`."""
        version = self.table.next_version()
        observations_df = engagement.observations(tweets)
        top_row = first_row(
            observations_df.columns, engagement.ranking_order("ret_count")
        ).alias("best")
        incoming_df = observations_df.groupBy("orig_id").agg(top_row).select("best.*")
        if not version:
            self.table.upsert(
                incoming_df.withColumn("merge_action", lit("inserted")), version
            )
            return
        with stored(incoming_df) as incoming_df:
            self.table.upsert(self.changes(incoming_df), version)

    def changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows (one per `orig_id`) that are new or outrank the stored row.

        Only stored rows with a matching `orig_id` are shuffled.
        """
        incoming_keys = broadcast_if_small(incoming_df.select("orig_id"))
        existing_df = (
            self.table.read_copies()
            .select(*incoming_df.columns)
            .join(incoming_keys, "orig_id", "semi")
        )
        candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        top_row = first_row(
            candidates_df.columns, [*engagement.ranking_order("ret_count"), "is_new"]
        )
        action = when(bool_and("is_new"), "inserted").otherwise("updated")
        return (
            candidates_df.groupBy("orig_id")
            .agg(top_row.alias("winner"), action.alias("merge_action"))
            .filter("winner.is_new")
            .select("winner.*", "merge_action")
        )

    def read(self) -> DataFrame:
        """Read the latest table, with each row's `merge_action` from the most recent merge."""
        in_last_merge = col("upserted_in") == self.table.next_version() - 1
        action = when(in_last_merge, col("merge_action")).otherwise("unchanged")
        return self.table.read().select(
            "orig_id", *engagement.latest_value_columns(), action.alias("merge_action")
        )
