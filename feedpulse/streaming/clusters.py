"""Online topic clustering using streaming k-means with a configurable decay factor."""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct, when

from feedpulse import schemas
from feedpulse.functions.sentiment import SHARE_COLUMNS
from feedpulse.functions.times import utc_date
from feedpulse.operators import clustering, messages, offsets, topic_reports
from feedpulse.operators.clustering import DEFAULT_DECAY, ClusterModel
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import token_lists, with_tokens
from feedpulse.scratch import cached
from feedpulse.session import overridden, run_concurrently
from feedpulse.sources.replay import StagedReplay
from feedpulse.sources.tables import AppendTable
from feedpulse.sources.topics import ANALYSIS_GROUP
from feedpulse.streaming.job import PREVIEW_ROWS, StreamJob, batch_day

log = logging.getLogger(__name__)

_BATCH_SCHEMA = "batch_id bigint, batch_day date"


@dataclass(frozen=True)
class OnlineKMeans:
    """Streaming k-means configuration.

    `start` is the initial model and `decay` is the fraction of cluster weight retained per batch.
    """

    vectors: WordVectors
    start: ClusterModel
    decay: float = DEFAULT_DECAY

    def __post_init__(self) -> None:
        self.start.check_width(self.vectors.width)


class ModelHistory:
    """Stores the online model after each batch as a version of `table`.

    The model is shared by all rows, so it cannot be kept in Spark's per-key state. Instead, batch N
    derives version N from version N - 1, and a retried batch reuses its existing version.
    """

    def __init__(self, spark: SparkSession, path: str, kmeans: OnlineKMeans):
        schema = (
            f"{_BATCH_SCHEMA}, {schemas.CLUSTER_MODEL}, n_points bigint, moved double"
        )
        self.table = AppendTable(spark, path, schema)
        self.method = kmeans
        self._last_seen: dict[int, ClusterModel] = {}

    def after(self, batch_id: int) -> ClusterModel:
        """Return the model after `batch_id`, or the initial model for -1."""
        if batch_id < 0:
            return self.method.start
        if batch_id not in self._last_seen:
            model_df = self.table.read_versions([batch_id])
            self._last_seen = {batch_id: ClusterModel.from_table(model_df)}
        return self._last_seen[batch_id]

    def train(
        self, tokenized_posts: DataFrame, batch_id: int, day: date | None
    ) -> None:
        """Train on a batch and save the updated model, unless its version already exists."""
        self.table.append(self.step(tokenized_posts, batch_id, day), batch_id)

    def step(
        self, tokenized_posts: DataFrame, batch_id: int, day: date | None
    ) -> DataFrame:
        """Return the updated model rows for a batch, for the caller to append to `table`.

        A batch whose rows have no usable text still decays the weights. An empty batch
        (`day` is None) counts as idle time and leaves them unchanged.
        """
        if self.table.has(batch_id):
            return self.table.read_versions([batch_id])
        old_model = self.after(batch_id - 1)
        (totals,) = clustering.compute_cluster_totals(
            self.method.vectors.points(tokenized_posts), [old_model]
        )
        new_model = old_model.updated(totals, self.method.decay) if day else old_model
        center_shifts = np.linalg.norm(new_model.centers - old_model.centers, axis=1)
        model_df = new_model.to_table(
            self.table.spark, n_points=totals.counts, moved=center_shifts
        )
        self._last_seen = {batch_id: new_model}
        return _with_batch_columns(model_df, batch_id, day)

    def assign(self, tokenized_posts: DataFrame, batch_id: int) -> DataFrame:
        """Assign posts to clusters using the model after `batch_id`."""
        return clustering.assign(
            self.method.vectors.points(tokenized_posts), self.after(batch_id)
        )


class ModelTraining(StreamJob):
    """Applies one k-means step per batch of tweets and stores every model version in `models`."""

    def __init__(self, spark: SparkSession, folder: str, kmeans: OnlineKMeans):
        super().__init__(spark, folder)
        self.models = ModelHistory(spark, f"{folder}/models", kmeans)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.models.train(token_lists(batch), batch_id, batch_day(batch, "received_at"))


class ClusterAssignments(StreamJob):
    """Trains on each batch of tweets, then appends their cluster assignments and token sentiment.

    `assignments` has one row per tweet with tokens. Later batches never reassign a tweet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kmeans: OnlineKMeans, lexicon: Lexicon
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.models = ModelHistory(spark, f"{folder}/models", kmeans)
        schema = f"row_id bigint, {_BATCH_SCHEMA}, cluster_id bigint, token_text string, {schemas.SENTIMENT_SCORES}"
        self.assignments = AppendTable(spark, f"{folder}/assignments", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_tokens(stream, keep_empty=True).select(
            "row_id", "received_at", "tokens"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            day = batch_day(batch, "received_at")
            posts = batch.where("tokens IS NOT NULL")
            self.models.train(posts, batch_id, day)
            scored_df = self.lexicon.score_tokens(self.models.assign(posts, batch_id))
            self.assignments.append(
                _with_batch_columns(scored_df, batch_id, day), batch_id
            )


class TopicSentiment(StreamJob):
    """Trains on each batch of records, then appends per-cluster sentiment to `totals`.

    Records whose payload is not a JSON object go to `rejects`. If `preview` is set, each batch also
    appends its ten largest clusters to `previews`, with their totals and the scores of their most
    frequent post. Those rows are logged at INFO level.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kmeans: OnlineKMeans,
        lexicon: Lexicon,
        preview: bool = True,
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.preview = preview
        self.models = ModelHistory(spark, f"{folder}/models", kmeans)
        schema = f"{_BATCH_SCHEMA}, {topic_reports.SENTIMENT_TOTALS_SCHEMA}"
        self.totals = AppendTable(spark, f"{folder}/totals", schema)
        self.previews = AppendTable(
            spark,
            f"{folder}/previews",
            f"{schema}, token_text string, {schemas.SENTIMENT_SCORES}",
        )
        self.rejects = AppendTable(spark, f"{folder}/rejects", schemas.REJECTS)
        if kmeans.vectors.is_broadcast and lexicon.is_inlined:
            # Without a join, AQE has nothing to optimize and would run each stage as a separate job.
            self.settings = {"spark.sql.adaptive.enabled": "false"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = with_tokens(
            messages.parse_records(stream, "text string"), keep_empty=True
        )
        record = struct(*stream.columns, col("kind").alias("reason"))
        reject_col = when(messages.is_rejected(), record).alias("reject")
        return posts.select(
            *stream.drop("msg_key", "payload").columns, "tokens", reject_col
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped_df = batch.groupBy("tokens", "reject").agg(
            count("*").alias("copies"), F.max("msg_ts").alias("msg_ts")
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(batch.rdd.getNumPartitions() or 1)
        }
        with overridden(batch.sparkSession, shuffle_settings), cached(deduped_df):
            day, n_rejects = deduped_df.agg(
                utc_date(F.max("msg_ts")), count("reject")
            ).collect()[0]
            posts = deduped_df.select("tokens", "copies").dropna()
            actions = [lambda: self._analyze(posts, batch_id, day)]
            if n_rejects:
                explode_expr = "inline(array_repeat(reject, int(copies)))"
                rejects_df = deduped_df.where("reject IS NOT NULL").selectExpr(
                    explode_expr
                )
                actions.append(lambda: self.rejects.append(rejects_df, batch_id))
            run_concurrently(self.spark, *actions)

    def _analyze(self, posts: DataFrame, batch_id: int, day: date | None) -> None:
        model_df = self.models.step(posts, batch_id, day)
        run_concurrently(
            self.spark,
            lambda: self.models.table.append(model_df, batch_id),
            lambda: self._report(posts, batch_id, day),
        )

    def _report(self, posts: DataFrame, batch_id: int, day: date | None) -> None:
        scored_df = self.lexicon.score_tokens(self.models.assign(posts, batch_id))
        example_col = F.max(struct("copies", "token_text", *SHARE_COLUMNS)).alias(
            "example"
        )
        # Collect one row per cluster to the driver and write both tables from that result.
        totals = topic_reports.sentiment_totals(
            scored_df, *[example_col] * self.preview
        ).toArrow()
        totals = totals.sort_by(
            [("n_tweets", "descending"), ("cluster_id", "ascending")]
        )

        def write_totals(table: AppendTable, n_rows: int | None, *columns: str) -> None:
            df = (
                self.spark.createDataFrame(totals[:n_rows])
                .coalesce(1)
                .select("*", *columns)
            )
            table.append(_with_batch_columns(df, batch_id, day), batch_id)

        actions = [lambda: write_totals(self.totals, None)]
        if self.preview:
            actions.append(
                lambda: write_totals(self.previews, PREVIEW_ROWS, "example.*")
            )
        run_concurrently(self.spark, *actions)
        if self.preview and log.isEnabledFor(logging.INFO):
            preview_pdf = totals[:PREVIEW_ROWS].flatten().to_pandas()
            log.info(
                "Batch %d:\n%s",
                batch_id,
                preview_pdf.to_string(index=False, max_colwidth=60),
            )


class BacklogSentiment(TopicSentiment):
    """Computes topic sentiment over a backlog of stored records in bounded batches.

    After each batch, its end offsets are appended to `commits` for the consumer `group`.
    A live job can resume from those offsets and the latest version in `models`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kmeans: OnlineKMeans,
        lexicon: Lexicon,
        group: str = ANALYSIS_GROUP,
    ):
        super().__init__(spark, folder, kmeans, lexicon)
        self.group = group
        schema = f"{schemas.COMMITS}, batch_id bigint, batch_no int, n_records bigint"
        self.commits = AppendTable(spark, f"{folder}/commits", schema)

    def catch_up(
        self, backlog: DataFrame, offsets_per_batch: int | None = None
    ) -> None:
        """Process `backlog` in steps of `offsets_per_batch` per partition, or in ten batches by default.

        The first call fixes the batch boundaries. Later calls process any remaining batches.
        """
        batched_df = offsets.with_batch_numbers(backlog, offsets_per_batch)
        self.backfill(
            StagedReplay(batched_df, col("batch_no"), f"{self.folder}/backlog")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        commits_df = batch.groupBy("batch_no", *offsets.PARTITION_KEYS).agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            count("*").alias("n_records"),
            lit(self.group).alias("group_name"),
            lit(batch_id).alias("batch_id"),
            current_timestamp().alias("committed_at"),
        )
        with cached(batch):
            super().process(batch, batch_id)
            # Tasks emit one row per topic partition, so use a single shuffle partition. Coalescing
            # several instead would make the write task build a hash table for each of them.
            with overridden(batch.sparkSession, {"spark.sql.shuffle.partitions": "1"}):
                self.commits.append(commits_df, batch_id)

    def result(self) -> DataFrame:
        """Return the batch size, updated weight and sentiment totals per `batch_no` and cluster."""
        commits_by_batch = self.commits.read().groupBy("batch_id", "batch_no")
        weights_df = self.models.table.read().select("batch_id", "cluster_id", "weight")
        total_columns = ["n_tweets", "sum_positive", "sum_negative", "sum_neutral"]
        return (
            commits_by_batch.agg(F.sum("n_records").alias("n_records"))
            .join(weights_df, "batch_id")
            .join(self.totals.read(), ["batch_id", "cluster_id"], "left")
            .select("batch_no", "cluster_id", "n_records", "weight", *total_columns)
            .fillna(0, total_columns)
        )


def _with_batch_columns(df: DataFrame, batch_id: int, day: date | None) -> DataFrame:
    return df.withColumns({"batch_id": lit(batch_id), "batch_day": lit(day)})
