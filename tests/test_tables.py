"""Tests for output tables, topics, dumps and collections."""

import json
import shutil
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Word2Vec
from pyspark.sql.functions import col, raise_error, when

from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.relational import create_local_df
from feedpulse.session import overridden
from feedpulse.sources import dumps
from feedpulse.sources.documents import Collection
from feedpulse.sources.tables import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    read_current,
)
from feedpulse.sources.topics import FolderTopic, KafkaTopic, open_topic
from feedpulse.sources.word_vectors import read_word_vectors
from tests import datasets
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    collect_sorted_rows,
    texts,
)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().count() == 0
    assert table.append(spark.range(2), 0)
    assert not table.append(spark.range(50), 0)
    assert table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_expr = when(col("id") < 7, col("id")).otherwise(raise_error("disk lost"))
    with pytest.raises(PySparkException, match="disk lost"):
        table.append(
            spark.range(0, 8, numPartitions=8).select(failing_expr.alias("id")), 0
        )
    assert table.versions() == [] and table.read().count() == 0
    assert table.append(spark.range(8), 0) and table.read().count() == 8


def test_snapshot_replaces_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for n in (5, 3, 1):
        table.replace(spark.range(n))
    assert [table.read().count(), table.before(2).count(), table.history().count()] == [
        1,
        3,
        9,
    ]
    assert table.superseded_folders() == [table.folder(0)]
    assert read_current(spark, table.path).count() == 1


def test_upserts_remain_correct_during_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, rank bigint", "key", ["rank"]
    )
    table.FAN_IN = 2
    expected = {}
    for version, rank in enumerate([5, 3, 5, 9, 1, 9, 2]):
        rows = [(0, rank), (1 + version % 3, version)]
        table.upsert(create_local_df(spark, rows, "key bigint, rank bigint"), version)
        for key, value in rows:
            expected[key] = max(expected.get(key, ()), (value, version))
        for folder in table.superseded_folders():
            shutil.rmtree(folder)
        assert_same_rows(table.read(), [(key, *row) for key, row in expected.items()])
    assert table.versions() == [3, 5, 6]


def test_dump_round_trip_preserves_lines(spark, tmp_path):
    lines = [
        "\ufeff{}",
        *datasets.EDGE_CASE_LINES,
        "\ufeffagain",
        "a\u2028b\x00\x85",
        "",
        "",
    ]
    path = str(tmp_path / "dump")
    dumps.write_dump(texts(spark, lines), "text", path)
    assert_same_rows(dumps.read_dump(spark, path), [(line,) for line in lines])


def test_read_dump_handles_subdirectories_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.txt").write_bytes(b"one\r\n\r\ntwo\nthree")
    assert collect_sorted_rows(dumps.read_dump(spark, str(tmp_path))) == [
        ("",),
        ("one",),
        ("three",),
        ("two",),
    ]


def test_publish_is_idempotent_per_delivery_and_drops_keys(spark, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/posts/")
    records = frame(
        spark, "topic_log", [("other", 1, 5, datasets.START, b"key", b"\xff")]
    )
    for delivery_id in ("a", "a", "b"):
        topic.publish(records, delivery_id)
    assert (
        collect_sorted_rows(topic.read().drop("msg_ts"))
        == [("posts", 1, 5, None, b"\xff")] * 2
    )
    assert FolderTopic(spark, topic.path, "other").read().count() == 0


def test_kafka_records_map_to_topic_log_schema(spark, tmp_path):
    assert open_topic(spark, "kafka://a:1,b:2/raw") == KafkaTopic(
        spark, "a:1,b:2", "raw"
    )
    # Simulate a broker with Parquet files that use the Kafka connector's schema.
    kafka_schema = """
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp"""
    source_path = str(tmp_path / "held")
    sink_path = str(tmp_path / "sent")
    create_local_df(
        spark, [(b"k", b"{}", "raw", 2, 7, datasets.START)], kafka_schema
    ).write.parquet(source_path)
    records = KafkaTopic(
        spark, "a:1", "raw", {"path": source_path}, connector="parquet"
    ).read()
    expected = frame(spark, "topic_log", [("raw", 2, 7, datasets.START, b"k", b"{}")])
    assert records.dtypes == expected.dtypes
    assert_same_rows(records, expected)
    KafkaTopic(spark, "a:1", "out", {"path": sink_path}, connector="parquet").publish(
        records, "first"
    )
    assert spark.read.parquet(sink_path).first().asDict() == {"value": b"{}"}


def test_kafka_seek_covers_all_partitions_and_limits_batch_size(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "partitions", lambda _: [0, 1])
    session = MagicMock()
    KafkaTopic(session, "a:1", "raw").stream({0: 2, 9: 5})
    options = session.readStream.load.call_args.kwargs
    assert options["subscribe"] == "raw" and int(options["maxOffsetsPerTrigger"]) > 0
    assert json.loads(options["startingOffsets"]) == {"raw": {"0": 2, "1": -2}}


@pytest.mark.parametrize("n_partitions", [4, 200])
def test_starting_offset_filter_is_pushed_down(spark, tmp_path, n_partitions):
    topic = FolderTopic(spark, str(tmp_path), "posts")
    positions = [
        (partition, offset) for partition in range(n_partitions) for offset in range(5)
    ]
    topic.publish(
        frame(spark, "topic_log", [("posts", *pos) for pos in positions]), "all"
    )
    starting_offsets = {
        partition: 1 + partition % 7 for partition in range(0, n_partitions, 2)
    }
    unread = topic.read(starting_offsets).select("partition_id", "msg_offset")
    assert_same_rows(
        unread, [pos for pos in positions if pos[1] >= starting_offsets.get(pos[0], 0)]
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        assert "GreaterThanOrEqual(msg_offset,1)" in physical_plan(
            topic.read(starting_offsets)
        )


def test_collection_applies_filter_before_projection(spark, tmp_path):
    lines = [
        '{"id":1,"n":7,"tag":"a"}',
        '{"id":1,"n":7.0}',
        '{"id":1,"n":7,"tag":"b","tag":"c"}',
    ]
    collection = Collection(spark, str(tmp_path))
    collection.append(texts(spark, [*lines, '{"id":2,"n":7}'], "message"))
    result = collection.find(
        "id bigint, n bigint, tag string", "id = 1 AND n = 7", ["tag"]
    )
    assert collect_sorted_rows(result) == [("a",), ("c",)]
    plan = physical_plan(result)
    assert "EqualTo(id,1)" in plan and ".tag" not in plan[plan.index("Filter ") :]


def test_fields_added_in_later_batches_are_queryable(spark, tmp_path):
    collection = Collection(spark, str(tmp_path))
    collection.append(texts(spark, ['{"id":1,"place":"home"}'], "message"))
    collection.append(
        texts(spark, ['{"id":2,"place":{"floor":3}}', '{"id":3}'], "message")
    )
    schema = "id bigint, place struct<floor: bigint>"
    assert collect_sorted_rows(
        collection.find(schema, "place.floor > 2", ["id", "place.floor"])
    ) == [(2, 3)]
    assert collect_sorted_rows(collection.find("place string")) == [
        ("home",),
        (None,),
        (None,),
    ]


def test_vectors_saved_by_mllib_can_be_loaded(spark, tmp_path):
    sentences = spark.createDataFrame(
        [(["spark", "stream", "rain"],)] * 5, "words array<string>"
    )
    path = str(tmp_path / "model")
    Word2Vec(vectorSize=4, inputCol="words", seed=1).fit(sentences).save(path)
    vectors = WordVectors(read_word_vectors(spark, path))
    assert (vectors.width, vectors.table.count()) == (4, 3)
