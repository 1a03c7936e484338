"""Streaming jobs that parse records and write sentiment-scored posts to tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, when

from feedpulse import schemas
from feedpulse.operators import messages
from feedpulse.operators.documents import scored_documents
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.topic_reports import TopicTagger
from feedpulse.scratch import cached
from feedpulse.sources.documents import DocumentStore
from feedpulse.sources.tables import AppendTable, UpsertTable
from feedpulse.streaming.job import StreamJob

REASON_WITHOUT_ID = "without_id"
REASON_DELETION_WITHOUT_ID = "deletion_without_id"


class _ScoringJob(StreamJob):
    """Base job that parses a record stream and provides a `rejects` table for invalid records."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.rejects = AppendTable(spark, f"{folder}/rejects", schemas.REJECTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.parse_records(stream)

    def _reject(
        self, batch: DataFrame, batch_id: int, is_invalid: Column, reason: str
    ) -> None:
        """Append records that are not JSON objects or that match `is_invalid` to `rejects`."""
        reason_col = when(messages.is_rejected(), col("kind")).otherwise(reason)
        payload = coalesce("payload", col("message").cast("binary"))
        rejected = batch.filter(messages.is_rejected() | is_invalid)
        self.rejects.append(
            rejected.withColumns({"reason": reason_col, "payload": payload}), batch_id
        )


class Enrichment(_ScoringJob):
    """Appends every JSON object to `posts` with the sentiment of its raw text.

    The full message is stored alongside the typed columns, so fields added upstream later are
    preserved. Posts are not deduplicated. If `mirror` is set, they are also written to that
    document store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        mirror: DocumentStore | None = None,
    ):
        super().__init__(spark, folder, lexicon)
        self.mirror = mirror
        self.posts = AppendTable(spark, f"{folder}/posts", schemas.POSTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.rejects.append(messages.rejects(batch), batch_id)
            posts = batch.filter(~messages.is_rejected())
            if posts.isEmpty():
                return
            self.posts.append(self.lexicon.score(posts), batch_id)
        if self.mirror:
            self.mirror.append(
                scored_documents(self.posts.read_versions([batch_id])), batch_id
            )


class DeletionAwareEnrichment(_ScoringJob):
    """Writes `posts` like `Enrichment`, but applies deletion messages instead of storing them.

    A deleted post is removed from the data files, and its id is kept as a tombstone in `deleted`
    so that a later delivery cannot restore it. Its retweets are retained. Deletion messages
    without an id are written to `rejects`.
    """

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder, lexicon)
        self.posts = AppendTable(spark, f"{folder}/posts", schemas.POSTS)
        self.deleted = AppendTable(spark, f"{folder}/deleted", "id bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.mark_deletions(super().prepare(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_deletion_without_id = expr("is_deletion AND deleted_id IS NULL")
            self._reject(
                batch, batch_id, is_deletion_without_id, REASON_DELETION_WITHOUT_ID
            )
            self.deleted.append(
                batch.selectExpr("deleted_id AS id").dropna().distinct(), batch_id
            )
            posts = batch.filter(~messages.is_rejected() & ~col("is_deletion"))
            active_posts = posts.join(self.deleted.read(), "id", "anti")
            self.posts.append(self.lexicon.score(active_posts), batch_id)
        if batch_id:
            self.posts.remove(self.deleted.read_versions([batch_id]), str(batch_id))


class LatestPosts(_ScoringJob):
    """Scores the latest record for each tweet id and upserts it into `posts`.

    Records are ordered by their timestamp, partition and offset, so the result does not depend on
    redeliveries or read order. Objects without an id are written to `rejects`.
    """

    NEWEST_BY = ("msg_ts", "partition_id", "msg_offset")

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder, lexicon)
        self.posts = UpsertTable(
            spark, f"{folder}/posts", schemas.POSTS, "id", self.NEWEST_BY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest_record = max_by(struct(*batch.columns), struct(*self.NEWEST_BY))
        with cached(batch):
            self._reject(batch, batch_id, col("id").isNull(), REASON_WITHOUT_ID)
            deduped = (
                batch.filter("id IS NOT NULL")
                .groupBy("id")
                .agg(latest_record.alias("post"))
            )
            self.posts.upsert(self.lexicon.score(deduped.select("post.*")), batch_id)


class TopicTagging(_ScoringJob):
    """Appends the valid messages of a raw topic to `posts` with their sentiment and cluster id.

    The cluster model is frozen, so each record is tagged independently of the others.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lexicon: Lexicon, tagger: TopicTagger
    ):
        super().__init__(spark, folder, lexicon)
        self.tagger = tagger
        self.posts = AppendTable(
            spark, f"{folder}/posts", f"{schemas.POSTS}, cluster_id bigint"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.rejects.append(messages.rejects(batch), batch_id)
            posts = batch.filter(messages.is_valid_message())
            self.posts.append(self.lexicon.score(self.tagger.tag_all(posts)), batch_id)
