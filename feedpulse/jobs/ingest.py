"""Streaming pipelines from a dump to the filtered topic and the engagement tables.

Each stage reads the previous stage's output and keeps its own checkpoint. Rerunning a pipeline
on the same folder resumes interrupted work and ingests new dump files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from feedpulse.jobs.engagement import ScoredEngagementTables
from feedpulse.operators import messages
from feedpulse.operators.relational import create_local_df
from feedpulse.operators.sentiment import Lexicon
from feedpulse.sources.dumps import read_dump, stream_dump
from feedpulse.sources.topics import FILTERED_TOPIC, RAW_TOPIC, FolderTopic, Topic
from feedpulse.streaming.ingest import DumpLoader, Relay
from feedpulse.streaming.posts import Enrichment


class IngestReconciliationError(RuntimeError):
    """Raised when the ingest stages' message or byte counts do not match the source dump."""


class IngestJob:
    """Loads the lines of a dump into the `raw` topic and relays them to the `filtered` topic.

    Both topics default to folder-backed topics under `folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        dump_path: str,
        folder: str,
        raw: Topic | None = None,
        filtered: Topic | None = None,
    ):
        self.spark = spark
        self.dump = dump_path
        self.raw = raw or FolderTopic(spark, f"{folder}/{RAW_TOPIC}", RAW_TOPIC)
        self.filtered = filtered or FolderTopic(
            spark, f"{folder}/{FILTERED_TOPIC}", FILTERED_TOPIC
        )
        self.loader = DumpLoader(spark, f"{folder}/loader", self.raw)
        self.relay = Relay(spark, f"{folder}/relay", self.filtered)

    def run(self) -> None:
        """Run both stages on any unprocessed lines."""
        self.loader.run(stream_dump(self.spark, self.dump))
        self.relay.run(self.raw.stream())

    def account(self) -> DataFrame:
        """Reconcile the written outputs and return `n_messages` and `n_bytes` per `stage`.

        Raises `IngestReconciliationError` unless the raw topic's totals match both the dump and
        the sum of the filtered topic, the notices and the rejects.
        """
        notices_df = self.relay.volumes().filter(col("kind") == messages.NOTICE)
        sum_exprs = [zeroifnull(F.sum(name)) for name in ("n_messages", "n_bytes")]
        stages = {
            RAW_TOPIC: self.raw.read().agg(*messages.volume_aggregates()),
            FILTERED_TOPIC: self.filtered.read().agg(*messages.volume_aggregates()),
            "notices": notices_df.agg(*sum_exprs),
            "rejects": self.relay.rejects.read().agg(*messages.volume_aggregates()),
        }
        counts_df = read_dump(self.spark, self.dump).agg(
            lit("dump"), *messages.volume_aggregates("message")
        )
        for stage, volume_df in stages.items():
            counts_df = counts_df.union(volume_df.select(lit(stage), "*"))
        volumes = {
            stage: (n_messages, n_bytes)
            for stage, n_messages, n_bytes in counts_df.collect()
        }

        raw_volume, *output_volumes = (volumes[stage] for stage in stages)
        if not volumes["dump"] == raw_volume == tuple(map(sum, zip(*output_volumes))):
            raise IngestReconciliationError(f"Messages and bytes per stage: {volumes}")
        rows = [(stage, *volumes[stage]) for stage in stages]
        return create_local_df(
            self.spark, rows, "stage string, n_messages bigint, n_bytes bigint"
        )


def run_engagement_pipeline(
    spark: SparkSession, dump_path: str, folder: str, lexicon: Lexicon
) -> ScoredEngagementTables:
    """Ingest a dump, score and store its posts, and rebuild the engagement tables from them."""
    ingest = IngestJob(spark, dump_path, folder)
    ingest.run()
    enrichment = Enrichment(spark, f"{folder}/enrichment", lexicon)
    enrichment.run(ingest.filtered.stream())
    tables = ScoredEngagementTables(spark, f"{folder}/engagement")
    tables.rebuild(enrichment.posts.read())
    return tables
