"""Scalability checks on physical plans: shuffles, broadcasts, pushdown and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from feedpulse.jobs.engagement import LatestStore
from feedpulse.operators import (
    engagement,
    messages,
    offsets,
    sentiment_reports,
    topic_reports,
)
from feedpulse.operators.relational import (
    broadcast_if_small,
    join_word_lists,
    top_per_group,
)
from feedpulse.operators.tokens import with_tokens
from feedpulse.plans.dataset import Dataset
from feedpulse.session import overridden
from tests.support import physical_plan


@pytest.fixture(scope="module")
def data(spark, week) -> Dataset:
    return Dataset(spark, week)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_latest_engagement_shuffles_once_after_partial_aggregation_and_prunes_text(
    data,
):
    plan = physical_plan(
        engagement.latest(engagement.observations(data.table("tweets")))
    )
    assert (
        count_shuffles(plan) == 1 and "partial_min_by" in plan and "text#" not in plan
    )


def test_top_observation_needs_no_shuffle(data):
    observations = engagement.observations(data.table("tweets"))
    plan = physical_plan(engagement.get_top_observations(observations, "favorites"))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_scoring_is_a_projection_not_reevaluated_by_filters(data):
    scored = data.lexicon().score(with_tokens(data.table("tweets")))
    plan = physical_plan(scored.filter("positive_sentiment > 0 AND size(tokens) > 1"))
    assert count_shuffles(plan) == 0 and "Join" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == plan.count("split(") == 1


def test_messages_are_validated_once_and_parsed_once(data):
    parsed = messages.parse_records(data.table("topic_log"))
    plan = physical_plan(parsed.filter("id > 0 AND text != '' AND topic = 'raw_feed'"))
    assert plan.count("from_json") == 2 and "Python" not in plan
    assert "EqualTo(topic,raw_feed)" in plan


def test_tagging_uses_single_python_udf_without_vector_column(data):
    plan = physical_plan(data.tagger().tag(data.table("tweets")))
    assert (
        plan.count("ArrowEvalPython") == 1
        and count_shuffles(plan) == 0
        and "vector#" not in plan
    )


def test_embedding_looks_up_tokens_once(data):
    plan = physical_plan(data.word_vectors().embed(with_tokens(data.table("tweets"))))
    assert plan.count("ArrowEvalPython") == 1 and count_shuffles(plan) == 0


def test_merge_and_subsequent_read_shuffle_only_affected_keys(spark, data, tmp_path):
    store = LatestStore(spark, str(tmp_path))
    tweets = data.table("tweets")
    store.merge(tweets.filter("row_id % 2 = 0"))
    merge_plan = physical_plan(
        store.changes(engagement.observations(tweets.filter("row_id % 9 = 1")))
    )
    assert re.search(
        r"Exchange hash.*BroadcastHashJoin[^\n]*LeftSemi", merge_plan, re.DOTALL
    )
    store.merge(tweets)
    read_plan = physical_plan(store.read())
    assert count_shuffles(merge_plan) == count_shuffles(read_plan) == 1
    assert (
        read_plan.index("LeftAnti")
        < read_plan.index("Exchange hash")
        < read_plan.index("LeftSemi")
    )


def test_top_per_group_ranks_in_two_stages_for_large_limits(spark):
    df = spark.range(6000).selectExpr("id", "id % 2 AS side")
    top = top_per_group(df, ["side"], ["id"], 1500)
    assert count_shuffles(physical_plan(top)) == 2
    assert sorted(top.collect()) == [(n, n % 2, n // 2 + 1) for n in range(3000)]


def test_rankings_apply_partial_group_limit_before_shuffle(data):
    tweets = data.table("tweets")
    for ranking in (
        topic_reports.top_words(data.tagger().tag(tweets)),
        topic_reports.exemplars(tweets, data.tagger()),
        sentiment_reports.top_sentiment_words_by_day(tweets, data.lexicon()),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", physical_plan(ranking))


def test_tail_pushes_down_offset_filters_and_avoids_shuffle(data):
    plan = physical_plan(offsets.tail(data.table("topic_log")))
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(msg_offset", plan)


def test_broadcast_if_small_respects_row_limit(spark):
    keys = spark.range(100).groupBy((col("id") * 2).alias("id")).count()
    at_limit, over_limit = (
        spark.range(9).join(broadcast_if_small(keys, n), "id") for n in (100, 99)
    )
    assert "Broadcast" in physical_plan(at_limit) and "Broadcast" not in physical_plan(
        over_limit
    )
    assert at_limit.count() == over_limit.count() == 5


AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    keys = spark.range(100).groupBy((col("id") * 2).alias("key")).count()
    skewed = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id))"
    )
    with overridden(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined = skewed.join(broadcast_if_small(keys, 10), "key", "left")
        assert len(joined.collect()) == 30_000
    assert "skew=true" in physical_plan(joined)


def test_join_word_lists_spreads_hot_words_and_duplicate_lists_across_partitions(spark):
    tokens_expr = "if(id % 2 = 0, array('0'), array('0', '0', '0', string(id)))"
    posts = spark.range(0, 20_000, numPartitions=16).selectExpr(
        "id", f"{tokens_expr} AS tokens"
    )
    vocabulary = spark.range(20_000).selectExpr("string(id) AS word")
    with overridden(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined = join_word_lists(
            posts, col("tokens"), vocabulary, count("*").alias("n")
        )
        with_partition_id = joined.select("id", "n", spark_partition_id().alias("task"))
        rows = with_partition_id.collect()
    assert sorted(row[:2] for row in rows) == [
        (i, 4 if i % 2 else 1) for i in range(20_000)
    ]
    assert "skew=true" in physical_plan(with_partition_id)
    assert len({row.task for row in rows if row.n == 1}) > 1
