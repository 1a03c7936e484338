"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from feedpulse import schemas
from feedpulse.operators import sketches
from feedpulse.plans import clusters, engagement
from feedpulse.plans.clusters_sql import ASSIGN_CLUSTERS
from feedpulse.plans.engagement_sql import LATEST_COUNTS_PER_TWEET
from feedpulse.plans.sentiment_sql import TOKEN_SENTIMENT_SCORES
from tests import plain
from tests.support import collect_sorted_rows, run_sql


def assert_quantiles(
    result, groups: dict, permilles: list[int], rank_error: float
) -> None:
    rows = collect_sorted_rows(result)
    assert {row[:2] for row in rows} == {
        (group, p) for group in groups for p in permilles
    }
    for group, permille, n, estimate in rows:
        values = sorted(groups[group])
        assert n == len(values)
        rank_diffs = [
            abs(r - n * permille / 1000)
            for r, v in enumerate(values, 1)
            if v == estimate
        ]
        assert min(rank_diffs) <= rank_error * n + 1


def test_daily_reach(spark, dataset):
    def count_distinct(rows: list[dict], column: str) -> int:
        return len({row[column] for row in rows} - {None})

    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(engagement.approx_daily_reach(spark, dataset))
    }
    days = plain.group_by_day(plain.observations(dataset), "received_at")
    assert len(result) == len(days)
    cumulative_rows = []
    for day, rows in days:
        cumulative_rows += rows
        exact_counts = [
            count_distinct(rows, column) for column in ("id", "orig_id", "user_id")
        ]
        exact_counts += [
            count_distinct(cumulative_rows, column) for column in ("orig_id", "user_id")
        ]
        assert result[day][0] == len(rows)
        assert result[day][1:] == pytest.approx(exact_counts, rel=0.05)


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    tweets = spark.range(200_000).selectExpr(
        "id",
        "timestamp_seconds(id DIV 100000 * 86400) AS received_at",
        "CAST(NULL AS bigint) AS user_id",
        f"CAST(NULL AS {schemas.SNAPSHOT}) AS retweeted_status",
        "0L AS favorite_count",
        "'' AS created_at",
    )
    redelivered = tweets.union(tweets.orderBy(desc("id"))).repartition(3)
    baseline_reach, redelivered_reach = (
        collect_sorted_rows(
            sketches.estimate_reach(sketches.build_reach_sketches(df)).drop(
                "n_observations"
            )
        )
        for df in (tweets, redelivered)
    )
    assert baseline_reach == redelivered_reach
    assert baseline_reach[1][1:] == pytest.approx(
        (100_000, 100_000, 0, 200_000, 0), rel=0.03
    )


def test_engagement_quantiles(spark, dataset):
    _, *columns = run_sql(LATEST_COUNTS_PER_TWEET, dataset).columns
    groups = dict(
        zip(("retweets", "favorites"), (c.drop_null().to_pylist() for c in columns))
    )
    result = engagement.approx_engagement_quantiles(spark, dataset)
    assert_quantiles(result, groups, [500, 900, 990, 999], 0.0005)


def test_cluster_sentiment_spread(spark, dataset):
    cluster_by_row_id = {
        row[0]: row[1] for row in collect_sorted_rows(run_sql(ASSIGN_CLUSTERS, dataset))
    }
    groups = defaultdict(list)
    for row_id, _, positive, negative, _ in collect_sorted_rows(
        run_sql(TOKEN_SENTIMENT_SCORES, dataset)
    ):
        groups[cluster_by_row_id[row_id]].append(round(1000 * (positive - negative)))
    result = clusters.approx_cluster_sentiment_spread(spark, dataset)
    assert_quantiles(result, groups, [100, 250, 500, 750, 900], 0.005)


def test_viral_originals(spark, week):
    counts = Counter(row["orig_id"] for row in plain.observations(week))
    total = counts.total()
    result = collect_sorted_rows(engagement.approx_viral_originals(spark, week))
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in result
    }
    for orig_id, n_estimated, n_total in result:
        assert n_total == total and counts[orig_id] >= 0.003 * total
        assert abs(n_estimated - counts[orig_id]) <= 0.001 * total


def test_frequent_item_counters_are_bounded_per_task(spark):
    keys = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    counters = sketches.summarize_frequent_items_per_task(keys, 20).collect()
    assert len(counters) <= 2 * 21
    assert sum(count for count, key in counters if key is None) == 60_000
    assert (
        20_000 - 60_000 / 21
        <= sum(count for count, key in counters if key == -1)
        <= 20_000
    )
