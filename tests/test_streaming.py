"""Tests that streaming jobs produce the same tables regardless of batching or crash point.

All messages, both valid and malformed, are synthetic.
"""

import json
import logging
import os
from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from feedpulse.jobs.engagement import DocumentEngagementTables
from feedpulse.jobs.ingest import (
    IngestJob,
    IngestReconciliationError,
    run_engagement_pipeline,
)
from feedpulse.operators import offsets
from feedpulse.plans import (
    engagement_sql,
    ingest_sql,
    posts_sql,
    sentiment_sql,
    text_sql,
    topics_sql,
)
from feedpulse.plans.dataset import Dataset
from feedpulse.plans.posts import apply_deletions
from feedpulse.plans.shared_sql import POSTED_AT, RECORDS_CTE
from feedpulse.session import overridden
from feedpulse.sources import files
from feedpulse.sources.documents import (
    ExternalCollection,
    JsonCollection,
    read_documents,
)
from feedpulse.sources.dumps import stream_dump
from feedpulse.sources.replay import DailyReplay
from feedpulse.sources.topics import FILTERED_TOPIC, RAW_TOPIC, FolderTopic
from feedpulse.streaming.clusters import (
    BacklogSentiment,
    ClusterAssignments,
    ModelTraining,
    OnlineKMeans,
    TopicSentiment,
)
from feedpulse.streaming.engagement import (
    EngagementLeaders,
    LatestEngagement,
    ViralOriginals,
)
from feedpulse.streaming.ingest import TopicConsumer, DumpLoader, Relay
from feedpulse.streaming.job import StreamJob, print_stream
from feedpulse.streaming.monitoring import FeedHealth, MessageCounts
from feedpulse.streaming.posts import (
    LatestPosts,
    Enrichment,
    TopicTagging,
    DeletionAwareEnrichment,
)
from feedpulse.streaming.trends import SentimentWindows, TrendingWords
from tests import datasets, plain
from tests.support import (
    assert_same_rows,
    frame,
    recorded_stages,
    collect_sorted_rows,
    run_sql,
)

CRASH_MESSAGE = "staged crash"


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"), "posts")


@pytest.fixture
def dump(data):
    with data.dump() as path:
        yield path


def tweet_days(data: Dataset) -> DailyReplay:
    return DailyReplay(data.table("tweets"), "received_at", data.scratch("replay"))


def record_days(data: Dataset, topic: str | None = None) -> DailyReplay:
    return DailyReplay(data.records(topic), "msg_ts", data.scratch("replay"))


@contextmanager
def crashing_after(*path_parts: str):
    """Inject and expect a crash after a write to a matching path, before the batch is committed."""
    original_rename = files.rename

    def rename_and_crash(spark, source, target):
        original_rename(spark, source, target)
        if all(part in target for part in path_parts):
            raise OSError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "rename", rename_and_crash)
        with pytest.raises((StreamingQueryException, OSError), match=CRASH_MESSAGE):
            yield


def backfill_with_a_crash(make_job: Callable[[], StreamJob], replay: DailyReplay):
    """Backfill in daily batches, crash after the second day's first write, and resume as a new job."""
    with crashing_after("version=1"):
        make_job().backfill(replay)
    job = make_job()
    job.backfill(replay)
    return job


def assert_matches_sql(result, statement: str, data: Dataset) -> None:
    expected = run_sql(statement, data.folder)
    assert_same_rows(result.select(*expected.column_names), expected)


def publish(
    topic: FolderTopic, first_offset: int, *payloads: bytes, partition: int = 0
) -> None:
    rows = [
        (topic.name, partition, offset, datasets.START, None, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    topic.publish(frame(topic.spark, "topic_log", rows), f"{partition}-{first_offset}")


def test_relay_recovers_from_crash(spark, data, folder, topic):
    job = backfill_with_a_crash(
        lambda: Relay(spark, folder, topic), record_days(data, RAW_TOPIC)
    )
    assert_matches_sql(
        offsets.decode_records(topic.read()), ingest_sql.RELAY_FILTERED_STREAM, data
    )
    raw_sql = f"WITH {RECORDS_CTE} FROM (FROM records WHERE topic = 'raw_feed')"
    volumes_sql = "SELECT kind, count(*) AS n_messages, sum(octet_length(payload))::BIGINT AS n_bytes"
    assert_matches_sql(job.volumes(), f"{raw_sql} {volumes_sql} GROUP BY kind", data)
    rejects_sql = "SELECT partition_id, msg_offset, payload, kind AS reason"
    reject_filter = "kind NOT IN ('kept', 'notice')"
    assert_matches_sql(
        job.rejects.read(), f"{raw_sql} {rejects_sql} WHERE {reject_filter}", data
    )


def test_message_counts_recover_from_crash(spark, data, folder):
    job = backfill_with_a_crash(lambda: MessageCounts(spark, folder), record_days(data))
    assert_matches_sql(job.result(), topics_sql.TOPIC_MESSAGE_COUNTS, data)


def test_feed_health_recovers_from_crash(spark, data, folder):
    job = backfill_with_a_crash(
        lambda: FeedHealth(spark, folder), record_days(data, RAW_TOPIC)
    )
    assert_matches_sql(job.result(), topics_sql.STREAM_FEED_HEALTH, data)


def test_enrichment_recovers_from_crash(spark, data, folder):
    replay = record_days(data, FILTERED_TOPIC)
    job = backfill_with_a_crash(
        lambda: Enrichment(spark, folder, data.lexicon()), replay
    )
    posts = job.posts.read().select("*", "user.screen_name")
    assert_matches_sql(posts, posts_sql.ENRICH_AND_STORE_STREAM, data)
    assert (
        posts.count() + job.rejects.read().count()
        == data.records(FILTERED_TOPIC).count()
    )
    assert job.posts.versions() == [
        0,
        1,
        3,
    ], "the day with only a reject appends nothing"


def test_latest_posts_handle_crash_and_redelivery(spark, data, folder):
    records = data.records(FILTERED_TOPIC)
    # Records are redelivered on a later day but keep their original timestamps.
    redelivered = records.withColumn("read_at", col("msg_ts")).union(
        records.withColumn("read_at", lit("2024-04-01").cast("timestamp"))
    )
    replay = DailyReplay(redelivered, "read_at", data.scratch("replay"))
    job = backfill_with_a_crash(
        lambda: LatestPosts(spark, folder, data.lexicon()), replay
    )
    assert_matches_sql(job.posts.read(), posts_sql.STREAM_UPSERT_POSTS, data)
    reasons = {(row.payload, row.reason) for row in job.rejects.read().collect()}
    assert reasons > {
        (b" ", "malformed"),
        (b"false", "non_object"),
        (b"{}", "without_id"),
    }


def test_tagging_recovers_from_crash(spark, data, folder):
    job_args = data.lexicon(), data.tagger()
    replay = record_days(data, RAW_TOPIC)
    job = backfill_with_a_crash(lambda: TopicTagging(spark, folder, *job_args), replay)
    assert_matches_sql(job.posts.read(), posts_sql.STREAM_TAG_WITH_SAVED_MODEL, data)


def test_latest_engagement_recovers_from_crash(spark, data, folder):
    job = backfill_with_a_crash(
        lambda: LatestEngagement(spark, folder), tweet_days(data)
    )
    assert_matches_sql(job.result(), engagement_sql.STREAM_LATEST_ENGAGEMENT, data)


def test_leaders_recover_from_crash(spark, data, folder):
    job = backfill_with_a_crash(
        lambda: EngagementLeaders(spark, folder), tweet_days(data)
    )
    assert_matches_sql(
        job.leaders.history(), engagement_sql.STREAM_ENGAGEMENT_LEADERS, data
    )


def test_viral_originals_stay_within_bounds_after_crash(spark, data, folder):
    job = backfill_with_a_crash(
        lambda: ViralOriginals(spark, folder, 59), tweet_days(data)
    )
    orig_ids = [row["orig_id"] for row in plain.observations(data.folder)]
    assert all(len(row.counters) <= 59 for row in job.summary.history().collect())
    estimates = {row.orig_id: row for row in job.result(0.02).collect()}
    frequent_ids = {
        key for key in orig_ids if orig_ids.count(key) >= 0.02 * len(orig_ids)
    }
    assert frequent_ids and frequent_ids <= set(estimates)
    for orig_id, row in estimates.items():
        assert row.n_total == len(orig_ids)
        assert 0 <= orig_ids.count(orig_id) - row.n_estimated <= len(orig_ids) / 60


def test_trending_words_recover_from_crash(spark, data, folder):
    job = backfill_with_a_crash(lambda: TrendingWords(spark, folder), tweet_days(data))
    assert_matches_sql(job.rankings.read(), text_sql.STREAM_TRENDING_WORDS, data)


def test_sentiment_windows_recover_from_crash(spark, data, folder):
    lexicon = data.lexicon()
    job = backfill_with_a_crash(
        lambda: SentimentWindows(spark, folder, lexicon), tweet_days(data)
    )
    assert_matches_sql(job.result(), sentiment_sql.STREAM_SENTIMENT_WINDOWS, data)
    quarantine_sql = f"""SELECT row_id,
            CASE WHEN delay > 0 THEN 'late' WHEN delay < 0 THEN 'early' ELSE 'undated' END AS reason
        FROM (SELECT *, epoch_us(received_at) - epoch_us({POSTED_AT}) AS delay FROM tweets)
        WHERE delay IS NULL OR abs(delay) > 7200e6"""
    assert_matches_sql(job.set_aside.read(), quarantine_sql, data)


def test_replayed_batch_does_not_decay_model_twice(spark, data, folder):
    job_args = (
        OnlineKMeans(data.word_vectors(), data.model("start_model")),
        data.lexicon(),
    )
    replay = tweet_days(data)
    job = backfill_with_a_crash(
        lambda: ClusterAssignments(spark, folder, *job_args), replay
    )
    embedding = plain.Embedding(data.folder)
    _, centers, weights = plain.model(data.folder, "start_model")
    for _, rows in plain.group_by_day(
        datasets.read(data.folder, "tweets"), "received_at"
    ):
        points = embedding.of(row["text"] for row in rows if plain.tokens(row["text"]))
        centers, weights, _ = plain.online_kmeans_step(points, centers, weights)
    model = job.models.after(job.models.table.versions()[-1])
    np.testing.assert_allclose(model.centers, centers, atol=1e-12)
    np.testing.assert_allclose(model.weights, weights)
    stored = job.assignments.read().select("row_id")
    assert_same_rows(stored, [(row["row_id"],) for row in embedding.tweets])


def test_empty_batch_leaves_model_unchanged(spark, data, folder):
    job = ModelTraining(
        spark, folder, OnlineKMeans(data.word_vectors(), data.model("start_model"))
    )
    job.process(frame(spark, "tweets", []), 0)
    assert job.models.after(0).weights.tolist() == [1.0] * 4


def test_topic_sentiment_resumes_quarantines_and_previews(
    spark, data, folder, topic, caplog
):
    job_args = (
        OnlineKMeans(data.word_vectors(), data.model("start_model")),
        data.lexicon(),
    )
    publish(topic, 0, *[b'{"text":"I love Spark"}'] * 12, b"false")
    with crashing_after("models"):
        TopicSentiment(spark, folder, *job_args).run(topic.stream())
    job = TopicSentiment(spark, folder, *job_args)
    with caplog.at_level(logging.INFO, "feedpulse"):
        job.run(topic.stream())
    assert_same_rows(job.totals.read().select("n_tweets", "sum_positive"), [(12, 9.6)])
    assert job.models.after(0).weights.sum() == pytest.approx(4 * 0.6 + 12)
    assert collect_sorted_rows(job.rejects.read().select("msg_offset", "reason")) == [
        (12, "non_object")
    ]
    preview = job.previews.read().select(
        "token_text", "positive_sentiment", "sum_positive"
    )
    assert collect_sorted_rows(preview) == [("love spark", 0.8, 9.6)]
    assert "love spark" in caplog.text and "sum_positive" in caplog.text


def test_backlog_resumes_and_commits_offsets(spark, data, folder, topic):
    job_args = (
        OnlineKMeans(data.word_vectors(), data.model("start_model")),
        data.lexicon(),
    )
    publish(topic, 0, *[b'{"text":"I love Spark"}'] * 5)
    publish(topic, 40, b"false")
    with crashing_after("models/version=1"):
        BacklogSentiment(spark, folder, *job_args).catch_up(topic.read({0: 2}), 2)
    job = BacklogSentiment(spark, folder, *job_args)
    job.catch_up(topic.read({0: 2}), 2)
    batches = job.result().groupBy("batch_no", "n_records").sum("n_tweets", "weight")
    assert_same_rows(batches, [(1, 2, 2, 4.4), (2, 1, 1, 3.64), (20, 1, 0, 2.184)])
    committed_offsets = offsets.committed_positions(job.commits.read())
    assert collect_sorted_rows(committed_offsets) == [("analysis", "posts", 0, 41)]


def test_backlog_task_memory_does_not_scale_with_partition_count(spark, data, folder):
    job_args = (
        OnlineKMeans(data.word_vectors(), data.model("start_model")),
        data.lexicon(),
    )

    def measure_memory_per_task(n_partitions: int) -> float:
        backlog = spark.range(64, numPartitions=1).selectExpr(
            "'posts' AS topic",
            f"id % {n_partitions} AS partition_id",
            f"id DIV {n_partitions} AS msg_offset",
            "timestamp_seconds(id) AS msg_ts",
            "binary(NULL) AS msg_key",
            """binary('{"text":"I love Spark"}') AS payload""",
        )
        job = BacklogSentiment(spark, f"{folder}/{n_partitions}", *job_args)
        shuffle_conf = {"spark.sql.shuffle.partitions": "64"}
        with overridden(spark, shuffle_conf), recorded_stages(spark) as stages:
            job.catch_up(backlog, 64)
        expected_offsets = [
            ("analysis", "posts", n, 64 // n_partitions) for n in range(n_partitions)
        ]
        assert_same_rows(
            offsets.committed_positions(job.commits.read()), expected_offsets
        )
        return max(
            stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
        )

    assert measure_memory_per_task(64) < 2 * measure_memory_per_task(1)


def test_deletions_apply_to_earlier_and_later_batches(spark, data, folder, topic):
    def publish_and_run(first_offset: int, *lines: str) -> DeletionAwareEnrichment:
        publish(topic, first_offset, *(line.encode() for line in lines))
        job = DeletionAwareEnrichment(spark, folder, data.lexicon())
        job.run(topic.stream())
        return job

    def make_deletion(id_json: str, extra_fields: str = "") -> str:
        return '{"delete":{"status":{"id":%s}}%s}' % (id_json, extra_fields)

    retweet = '{"id":5,"retweeted_status":{"id":1}}'
    publish_and_run(
        0,
        '{"id":1}',
        '{"id":2}',
        retweet,
        '{"Delete":2}',
        '{"id":6}',
        make_deletion("3"),
    )
    valid_deletions = [
        make_deletion("1"),
        make_deletion('2,"id":4'),
        make_deletion("6").replace("del", "\\u0064el"),
    ]
    invalid_deletions = [
        make_deletion('"2"'),
        make_deletion("2.0"),
        make_deletion("2", ',"delete":7'),
        '{"delete":null}',
    ]
    with crashing_after(files.SUPERSEDED):
        publish_and_run(
            10, '{"id":3}', '{"id":4}', *valid_deletions, *invalid_deletions
        )
    job = publish_and_run(20, '{"id":1}', '{"id":2}')
    stored = spark.read.parquet(job.posts.path).select("msg_offset", "id")
    assert_same_rows(stored, [(1, 2), (2, 5), (3, None), (21, 2)])
    assert_same_rows(
        job.rejects.read().select("payload"),
        [(line.encode(),) for line in invalid_deletions],
    )


def test_week_of_deletions_matches_brute_force(spark, week):
    records = datasets.read(week, "deletion_log")
    parsed = [(row, plain.parse_json_object(row["payload"])) for row in records]
    deleted_ids = {
        plain.get_integer_at_path(message, "delete.status.id") for _, message in parsed
    } - {None}
    posts = [
        (
            row["partition_id"],
            row["msg_offset"],
            plain.get_integer_at_path(message, "id"),
        )
        for row, message in parsed
        if message is not None and "delete" not in message
    ]
    stored = apply_deletions(spark, week).select("partition_id", "msg_offset", "id")
    assert_same_rows(stored, [post for post in posts if post[2] not in deleted_ids])


def test_consumer_keeps_starting_offsets_and_reads_new_records(spark, folder, topic):
    def consume(next_offset: int) -> list:
        commits = frame(
            spark, "offset_commits", [("g", "posts", 0, next_offset, datasets.START)]
        )
        job = TopicConsumer(spark, folder, commits)
        job.run(job.stream(topic))
        return collect_sorted_rows(
            job.records.read().select("partition_id", "msg_offset")
        )

    publish(topic, 0, b"a", b"b", b"c")
    assert consume(2) == [(0, 2)]
    publish(topic, 3, b"d")
    publish(topic, 0, b"e", partition=1)
    assert consume(99) == [(0, 2), (0, 3), (1, 0)]


def test_topic_streams_from_per_partition_offsets(spark, folder, topic):
    publish(topic, 0, b"a", b"b", b"c")
    publish(topic, 5, b"d", b"e", partition=1)
    job = MessageCounts(spark, folder)
    job.run(topic.stream({0: 2}))
    assert collect_sorted_rows(job.result()) == [("posts", 3, 3)]


def test_mirrored_documents_preserve_all_fields(spark, data, folder, topic, tmp_path):
    mirror = ExternalCollection(spark, "json", {"path": str(tmp_path / "mirror")})
    publish(topic, 0, b'{"id":7,"text":"good",\n"place":{"floor":3}} ', b"{ }")
    Enrichment(spark, folder, data.lexicon(), mirror).run(topic.stream())
    first, second = collect_sorted_rows(
        mirror.read().select("_id", "positive_sentiment", "message")
    )
    assert first[:2] == ("posts:0:0", 1.0) and json.loads(first[2])["place"] == {
        "floor": 3
    }
    assert second == ("posts:0:1", None, "{ }")

    tables = DocumentEngagementTables(spark, str(tmp_path / "engagement"))
    tables.rebuild(mirror.read())
    assert collect_sorted_rows(
        tables.latest.read().select("orig_id", "positive_sentiment")
    ) == [(7, 1.0)]


def test_malformed_messages_do_not_change_schema_or_fail_job(
    spark, data, folder, topic
):
    store = JsonCollection(spark, f"{folder}/documents")
    publish(topic, 0, *(line.encode() for line in datasets.EDGE_CASE_LINES))
    with crashing_after(store.path):
        Enrichment(spark, folder, data.lexicon(), store).run(topic.stream())
    job = Enrichment(spark, folder, data.lexicon(), store)
    job.run(topic.stream())
    assert_same_rows(store.read().drop("_id"), job.posts.read())
    inferred = read_documents(spark, store.path).select(
        "id", "retweeted_status.id", "message"
    )
    assert [dtype for _, dtype in inferred.dtypes] == ["bigint", "bigint", "string"]
    json_objects = [
        (line,)
        for line in datasets.EDGE_CASE_LINES
        if plain.parse_json_object(line.encode()) is not None
    ]
    assert_same_rows(inferred.select("message"), json_objects)


def test_loaders_assign_unique_consecutive_offsets_across_retries(
    spark, topic, tmp_path
):
    def run_loader(loader_name: str) -> None:
        DumpLoader(spark, str(tmp_path / loader_name), topic).run(
            stream_dump(spark, f"{tmp_path}/dump")
        )

    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "monday.txt").write_text("same line\n" * 20)
    run_loader("first")
    (tmp_path / "dump" / "tuesday.txt").write_text("later line\n" * 2)
    with crashing_after(topic.path):
        run_loader("first")
    (tmp_path / "dump" / "wednesday.txt").write_text("last line\n")
    run_loader("first")
    assert collect_sorted_rows(offsets.tail(topic.read()).select("msg_offset")) == [
        (n,) for n in range(13, 23)
    ]
    run_loader("second")
    assert topic.read().select("partition_id", "msg_offset").distinct().count() == 46
    assert collect_sorted_rows(
        offsets.end_offsets(topic.read()).select("n_missing").distinct()
    ) == [(0,)]


def test_loads_dump_file_with_old_modification_time(spark, folder, topic, tmp_path):
    (tmp_path / "dump").mkdir()
    for name, mtime in (("recent.txt", 1_700_000_000), ("restored.txt", 1_000_000_000)):
        (tmp_path / "dump" / name).write_text("a line\n")
        os.utime(tmp_path / "dump" / name, (mtime, mtime))
        DumpLoader(spark, folder, topic).run(stream_dump(spark, f"{tmp_path}/dump"))
    assert topic.read().count() == 2


def test_print_stream_outputs_every_record(folder, topic, capsys):
    publish(topic, 0, *[b"a"] * 250)
    query = print_stream(offsets.decode_records(topic.stream()), folder)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    printed = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted(record["msg_offset"] for record in printed) == list(range(250))


def test_relay_can_start_before_loader(spark, data, dump, folder):
    ingest = IngestJob(spark, dump, folder)
    relay_query = ingest.relay.start(ingest.raw.stream())
    try:
        ingest.loader.run(stream_dump(spark, ingest.dump))
        relay_query.processAllAvailable()
    finally:
        relay_query.stop()
    assert_matches_sql(ingest.account(), ingest_sql.INGEST_DUMP, data)

    publish(ingest.filtered, 0, b"{}")
    with pytest.raises(IngestReconciliationError):
        ingest.account()


def test_pipeline_resumes_after_crash_in_any_stage(spark, data, dump, folder):
    pipeline_args = spark, dump, folder, data.lexicon()
    for stage in (
        RAW_TOPIC,
        FILTERED_TOPIC,
        "enrichment/posts",
        "engagement/observations",
    ):
        with crashing_after(f"{folder}/{stage}"):
            run_engagement_pipeline(*pipeline_args)
    latest = run_engagement_pipeline(*pipeline_args).latest.read()
    assert_matches_sql(latest, engagement_sql.DUMP_TO_ENGAGEMENT, data)
