"""Streaming jobs that update engagement metrics as tweets arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, inline, lit

from feedpulse.functions.expressions import first_row_where
from feedpulse.operators import engagement, sketches
from feedpulse.operators.engagement import OBSERVATION_SCHEMA
from feedpulse.sources.tables import SnapshotTable
from feedpulse.streaming.job import RunningAggregate, StreamJob, batch_day

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LatestEngagement(RunningAggregate):
    """Tracks the latest date, engagement counts and number of observations per original tweet.

    State is never evicted, so it is stored in RocksDB rather than on the heap.
    """

    key = "orig_id"
    schema = f"{engagement.LATEST_SCHEMA}, n_observations bigint"
    settings = _ROCKSDB_STATE_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        observations = engagement.observations(stream)
        return engagement.latest(observations, count("*").alias("n_observations"))


class EngagementLeaders(StreamJob):
    """Snapshots the all-time top observation by retweets and by favorites after each batch.

    Each batch is ranked together with the previous leaders, so no other state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"batch_day date, metric string, peak bigint, row_id bigint, {OBSERVATION_SCHEMA}"
        self.leaders = SnapshotTable(spark, f"{folder}/leaders", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        observations = engagement.observations(batch)
        candidates_df = observations.unionByName(
            self.leaders.before(batch_id).select(*observations.columns)
        )
        leader_exprs = [
            first_row_where(
                col(count_column).isNotNull(),
                [
                    lit(metric).alias("metric"),
                    col(count_column).alias("peak"),
                    *observations.columns,
                ],
                engagement.ranking_order(count_column),
            )
            for metric, count_column in engagement.METRICS.items()
        ]
        leaders_df = candidates_df.agg(
            array_compact(array(*leader_exprs)).alias("winners")
        )
        day = lit(batch_day(batch, "received_at"))
        self.leaders.replace(
            leaders_df.select(day.alias("batch_day"), inline("winners")), batch_id
        )


class ViralOriginals(StreamJob):
    """Detects heavy hitters among original tweets using a sketch of at most `counters` entries."""

    def __init__(self, spark: SparkSession, folder: str, counters: int = 2000):
        super().__init__(spark, folder)
        self.counters = counters
        self.summary = SnapshotTable(
            spark, f"{folder}/summary", sketches.FREQUENT_ITEMS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return engagement.observations(stream, carry=()).select(
            col("orig_id").alias("key")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        summary = sketches.update_frequent_items(
            self.summary.before(batch_id), batch, self.counters
        )
        self.summary.replace(summary, batch_id)

    def result(self, min_share: float = 0.005) -> DataFrame:
        """Return every original tweet that accounts for at least `min_share` of all observations.

        The result may include false positives just below the threshold. `n_estimated`
        undercounts by at most `n_total / (counters + 1)`.
        """
        error_bound = 1 / (self.counters + 1)
        frequent_df = sketches.get_frequent_keys(
            self.summary.read(), min_share - error_bound
        )
        return frequent_df.toDF("orig_id", "n_estimated", "n_total")
