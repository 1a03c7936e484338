"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id

from feedpulse.llm import components
from feedpulse.llm.batches import rebatch_by_group
from feedpulse.llm.documents import document_key, select_documents
from feedpulse.llm.skew import salted_join, with_exclusive_cumsum
from feedpulse.llm.workspace import materialize, workspace
from feedpulse.session import overridden
from feedpulse.sources import files
from tests.llm.corpora import documents, connected_components
from tests.support import physical_plan

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(max_examples=200)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_splits_only_at_group_boundaries(keys, batch_size, min_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], min_rows)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert all(prev[-1] != curr[0] for prev, curr in zip(rebatched, rebatched[1:]))
    assert all(len(batch) >= min_rows for batch in rebatched[:-1])
    assert all(batch.index(batch[-1]) < min_rows for batch in rebatched)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(400).selectExpr("id", "if(id < 300, 0, id) AS key")
    lookup = df.filter("key < 350").groupBy("key").agg(count("*").alias("copies"))
    with overridden(spark, FORCE_SHUFFLE_SETTINGS):
        joined = salted_join(df, lookup, ["key"], "left", rows_per_salt=10)
        result = joined.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.copies for row in result) == {300: 300, 1: 50, None: 50}
    assert max(Counter(row.task for row in result if row.key == 0).values()) < 150


def test_select_documents_shuffles_text_once(spark):
    corpus = materialize(documents(spark, [(1, "a"), (2, "b")]), "documents")
    selected_keys = materialize(corpus.select(document_key().alias("key")), "keys")
    with overridden(spark, FORCE_SHUFFLE_SETTINGS):
        plan = physical_plan(select_documents(corpus, selected_keys, document_key()))
    assert plan.count("Exchange ") == 2


def test_exclusive_cumsum_spans_range_partitions_and_resets_per_group(spark):
    df = spark.range(200).selectExpr("id", "if(id % 10 = 0, 'rare', NULL) AS source")
    with overridden(spark, FORCE_SHUFFLE_SETTINGS), workspace(spark) as ws:
        result = with_exclusive_cumsum(
            df, "total", col("id"), ["id"], ws, ["source"]
        ).collect()
    assert not files.exists(spark, ws.folder)
    assert len(result) == 200
    for row in result:
        assert row.total == sum(
            r.id for r in result if r.source == row.source and r.id < row.id
        )


def test_connected_components_resolves_long_paths_across_partitions(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(90, 130)),
        (200, 201),
    ]
    with overridden(spark, FORCE_SHUFFLE_SETTINGS), workspace(spark) as ws:
        graph = spark.createDataFrame(edges, components.LINKS)
        result = dict(components.connected_components(graph, ws).collect())
    assert result == connected_components(sum(edges, ()), edges)


def test_reduce_to_stars_preserves_connectivity_when_edges_exceed_memory_limit(
    monkeypatch,
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 16)
    edges = np.random.default_rng(0).integers(150, size=(100, 2))
    stars = pa.Table.from_batches(components.reduce_to_stars(np.split(edges, 20)))
    star_edges = zip(*stars.to_pydict().values())
    assert connected_components(range(150), star_edges) == connected_components(
        range(150), edges.tolist()
    )
