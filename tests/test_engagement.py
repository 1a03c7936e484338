"""Tests for engagement metrics on a known feed and the batch jobs that persist them."""

import pytest

from feedpulse.jobs import archive
from feedpulse.jobs.engagement import EngagementTables, LatestStore
from feedpulse.operators import engagement
from tests.support import assert_same_rows, frame, collect_sorted_rows, small_lexicon

LARGE_ID = 848837000000000001


def make_tweet(
    row_id: int, tweet_id: int | None, favorites: int = 0, of: tuple | None = None
) -> dict:
    fields = {
        "id": tweet_id,
        "created_at": f"day {row_id}",
        "text": "good",
        "retweet_count": 7,
    }
    return fields | {
        "row_id": row_id,
        "favorite_count": favorites,
        "retweeted_status": of,
    }


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        make_tweet(0, 100, favorites=1),
        make_tweet(1, 101, of=(100, 5, 9)),
        make_tweet(2, 102, of=(100, 5, 11)),
        make_tweet(3, 103, of=(100, 4, 90)),
        make_tweet(4, 201, of=(200, 0, 3)),
        make_tweet(5, 200, favorites=2),
        make_tweet(6, LARGE_ID + 1, of=(LARGE_ID, 40, 6)),
        make_tweet(7, 301, of=(300, None, None)),
        make_tweet(8, 400, of=(None, 99, 99)),
        make_tweet(9, None, of=(100, 99, 99)),
    ]
    return frame(spark, "tweets", rows)


EXPECTED_LATEST = [
    (100, 101, 5, 9, "day 1"),
    (200, 200, 0, 2, "day 5"),
    (300, 301, None, None, "day 7"),
    (LARGE_ID, LARGE_ID + 1, 40, 6, "day 6"),
]


def test_latest_picks_highest_retweet_count_and_prefers_originals_on_ties(feed):
    assert_same_rows(engagement.latest(engagement.observations(feed)), EXPECTED_LATEST)


def test_extreme_counts_rank_without_overflow(spark):
    counts = [None, -(2**63), 2**63 - 1]
    rows = [
        make_tweet(row_id, row_id, of=(1, count, 0))
        for row_id, count in enumerate(counts)
    ]
    observations = engagement.observations(frame(spark, "tweets", rows))
    ranked = engagement.get_top_observations(observations, "retweets", 3)
    assert [row.ret_count for row in ranked.collect()] == counts[::-1]


def test_rebuild_is_idempotent_and_yields_expected_reports(spark, feed, tmp_path):
    tables = EngagementTables(spark, str(tmp_path))
    for _ in range(2):
        tables.rebuild(feed)
    assert spark.read.parquet(f"{tmp_path}/observations").count() == 8
    assert_same_rows(spark.read.parquet(f"{tmp_path}/latest"), EXPECTED_LATEST)
    report_dir = tables.save_answers()
    reports = {
        name: spark.read.parquet(f"{report_dir}/{name}") for name in tables.answers()
    }
    assert_same_rows(
        reports["latest_dates"], [(row[0], row[4]) for row in EXPECTED_LATEST]
    )
    assert_same_rows(
        reports["latest_counts"], [(row[0], *row[2:4]) for row in EXPECTED_LATEST]
    )
    assert collect_sorted_rows(reports["most_retweeted"]) == [
        (6, LARGE_ID + 1, LARGE_ID, 40, 6, "day 6", True)
    ]
    assert collect_sorted_rows(reports["most_favorited"]) == [
        (3, 103, 100, 4, 90, "day 3", True)
    ]


def test_merge_upserts_and_is_idempotent(spark, feed, tmp_path):
    store = LatestStore(spark, str(tmp_path))
    store.merge(feed.filter("row_id IN (0, 4, 6)"))
    store.merge(feed.filter("row_id NOT IN (0, 4, 6)"))
    actions = ["updated", "updated", "inserted", "unchanged"]
    assert_same_rows(
        store.read(), [(*row, action) for row, action in zip(EXPECTED_LATEST, actions)]
    )
    store.merge(feed)
    assert_same_rows(store.read(), [(*row, "unchanged") for row in EXPECTED_LATEST])


def test_compaction_preserves_columns_and_is_idempotent(spark, feed, tmp_path):
    redelivered = feed.union(
        frame(spark, "tweets", [make_tweet(10, 100, favorites=None)])
    )
    for _ in range(2):
        compacted = archive.compact(redelivered, str(tmp_path)).read()
    assert_same_rows(
        compacted.drop("n_copies"), redelivered.filter("row_id NOT IN (0, 9)")
    )
    assert spark.read.parquet(f"{tmp_path}/without_id").first().row_id == 9


def test_export_overwrites_previous_export(spark, feed, tmp_path):
    lexicon = small_lexicon(spark)
    archive.export_json(feed, lexicon, str(tmp_path))
    export = archive.export_json(
        feed.filter("row_id = 6"), lexicon, str(tmp_path)
    ).read()
    assert collect_sorted_rows(
        export.select("retweeted_status.id", "positive_sentiment")
    ) == [(LARGE_ID, 1.0)]
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == 1


def test_export_rejects_directory_with_unrelated_files(spark, feed, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        archive.export_json(feed, small_lexicon(spark), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
