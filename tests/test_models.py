"""Tests for cluster training and evaluation queries against brute-force NumPy references."""

import json
import math
import shutil
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedpulse.plans import clusters, models
from feedpulse.plans.sentiment_sql import TOKEN_SENTIMENT_SCORES
from tests import datasets, plain
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

cached_embedding = cache(plain.Embedding)


@pytest.fixture(scope="module")
def in_day_folders(awkward, tmp_path_factory) -> str:
    """Return the path to a copy of the edge-case dataset with topic_log partitioned by day."""
    data_dir = tmp_path_factory.mktemp("days") / "dataset"
    shutil.copytree(awkward, data_dir, ignore=shutil.ignore_patterns("topic_log*"))
    records = pq.read_table(f"{awkward}/topic_log.parquet")
    records_with_day = records.append_column("day", records["msg_ts"].cast("date32"))
    pq.write_to_dataset(records_with_day, data_dir / "topic_log.parquet", ["day"])
    return str(data_dir)


def run_online_kmeans_by_day(
    data_dir: str, rows: list[dict], time_column: str, decay: float = 0.6
):
    """Yield each day's date, rows with tokens, their points, previous centers and update result."""
    _, centers, weights = plain.model(data_dir, "start_model")
    for day, batch in plain.group_by_day(rows, time_column):
        valid_rows = [row for row in batch if plain.tokens(row["text"])]
        points = cached_embedding(data_dir).of(row["text"] for row in valid_rows)
        prev_centers = centers
        centers, weights, counts = plain.online_kmeans_step(
            points, centers, weights, decay
        )
        yield day, valid_rows, points, prev_centers, (centers, weights, counts)


def tweet_days(data_dir: str, decay: float = 0.6):
    return run_online_kmeans_by_day(
        data_dir, datasets.read(data_dir, "tweets"), "received_at", decay
    )


def input_records(data_dir: str) -> list[dict]:
    def extract_text(payload: bytes | None) -> str | None:
        try:
            text = json.loads(payload.decode()).get("text")
        except (AttributeError, ValueError):
            return None
        return text if isinstance(text, str) else None

    records = [
        row
        for row in datasets.read(data_dir, "topic_log")
        if row["topic"] == "tweet_input"
    ]
    return [row | {"text": extract_text(row["payload"])} for row in records]


def validate_and_get_cost(points: np.ndarray, model_rows: list) -> float:
    """Check a fitted model's cluster statistics and convergence, then return its total cost."""
    model_rows = sorted(model_rows, key=lambda row: row.cluster_id)
    assert [row.cluster_id for row in model_rows] == list(range(len(model_rows)))
    labels, distances = plain.find_nearest_centers(
        points, [row.center for row in model_rows]
    )
    assert [row.n_points for row in model_rows] == np.bincount(labels).tolist()
    assert min(row.n_points for row in model_rows) > 0
    costs = [row.sum_sq_distance for row in model_rows]
    np.testing.assert_allclose(costs, np.bincount(labels, distances), atol=1e-8)
    groups = [points[labels == index] for index in range(len(model_rows))]
    assert sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups
    ) >= 0.99 * sum(costs)
    return sum(costs)


def test_update_cluster_model(spark, dataset):
    cluster_ids, centers, weights = plain.model(dataset, "saved_model")
    step = plain.online_kmeans_step(cached_embedding(dataset).points, centers, weights)
    expected = list(zip(cluster_ids, *(column.tolist() for column in step)))
    assert_same_rows(models.update_cluster_model(spark, dataset), expected)
    assert step[1][cluster_ids.index(11)] > 1, "the dying cluster is revived"


def test_stream_cluster_model(spark, dataset):
    cluster_ids, *_ = plain.model(dataset, "start_model")
    expected = []
    for day, _, _, prev_centers, step in tweet_days(dataset):
        columns = [*step, np.linalg.norm(step[0] - prev_centers, axis=1)]
        expected += [
            (day, *row) for row in zip(cluster_ids, *(col.tolist() for col in columns))
        ]
    assert_same_rows(models.stream_cluster_model(spark, dataset), expected)


def test_stream_cluster_assignments(spark, dataset):
    cluster_ids, *_ = plain.model(dataset, "start_model")
    scores = {
        row[0]: row[1:]
        for row in collect_sorted_rows(run_sql(TOKEN_SENTIMENT_SCORES, dataset))
    }
    expected = [
        (row["row_id"], day, cluster_ids[label], *scores[row["row_id"]])
        for day, rows, points, _, (centers, *_) in tweet_days(dataset)
        for row, label in zip(rows, plain.find_nearest_centers(points, centers)[0])
    ]
    assert_same_rows(models.stream_cluster_assignments(spark, dataset), expected)


def test_cluster_sentiment_stream(spark, awkward, in_day_folders, monkeypatch):
    cluster_ids, *_ = plain.model(awkward, "start_model")
    expected = []
    for day, rows, points, _, step in run_online_kmeans_by_day(
        awkward, input_records(awkward), "msg_ts"
    ):
        labels, _ = plain.find_nearest_centers(points, step[0])
        scores = np.array(
            [
                plain.sentiment_scores(" ".join(plain.tokens(row["text"])))
                for row in rows
            ]
        )
        for label in set(labels):
            cluster_scores = scores[labels == label]
            expected.append(
                (
                    day,
                    cluster_ids[label],
                    len(cluster_scores),
                    *cluster_scores.sum(0),
                    *cluster_scores.mean(0),
                )
            )
    assert_same_rows(models.cluster_sentiment_stream(spark, awkward), expected)
    # Input already partitioned by day is read in place, without DailyReplay.
    monkeypatch.delattr("feedpulse.plans.dataset.DailyReplay")
    assert_same_rows(models.cluster_sentiment_stream(spark, in_day_folders), expected)


def test_backlog_is_processed_in_offset_range_batches(spark, awkward):
    # The consumer group's offset is 25 in partition 0, past the end in partition 1, and unset elsewhere.
    start_offsets = {0: 25, 1: 4_000_000_000}
    records = input_records(awkward)
    backlog = [
        row
        for row in records
        if row["msg_offset"] >= start_offsets.get(row["partition_id"], 0)
    ]

    def get_relative_offset(row: dict) -> int:
        partition_records = (
            record
            for record in backlog
            if record["partition_id"] == row["partition_id"]
        )
        return row["msg_offset"] - min(
            record["msg_offset"] for record in partition_records
        )

    range_size = math.ceil((max(map(get_relative_offset, backlog)) + 1) / 10)
    cluster_ids, centers, weights = plain.model(awkward, "start_model")
    expected = []
    for batch_index in sorted(
        {get_relative_offset(row) // range_size for row in backlog}
    ):
        batch = [
            row["text"]
            for row in backlog
            if get_relative_offset(row) // range_size == batch_index
        ]
        valid_texts = list(filter(plain.tokens, batch))
        points = cached_embedding(awkward).of(valid_texts)
        centers, weights, _ = plain.online_kmeans_step(points, centers, weights)
        labels, _ = plain.find_nearest_centers(points, centers)
        scores = np.reshape(
            [plain.sentiment_scores(" ".join(plain.tokens(t))) for t in valid_texts],
            (-1, 3),
        )
        for label, (cluster_id, weight) in enumerate(zip(cluster_ids, weights)):
            cluster_scores = scores[labels == label]
            expected.append(
                (
                    batch_index + 1,
                    cluster_id,
                    len(batch),
                    weight,
                    len(cluster_scores),
                    *cluster_scores.sum(0),
                )
            )
    assert_same_rows(models.catch_up_topic_backlog(spark, awkward), expected)


def test_live_topic_sentiment_counts_every_post_once(spark, awkward, in_day_folders):
    token_lists = [plain.tokens(row["text"]) for row in input_records(awkward)]
    positive_scores = [
        plain.sentiment_scores(" ".join(tokens))[0] for tokens in token_lists if tokens
    ]
    totals = models.cluster_sentiment_by_clock(
        spark, in_day_folders, batch_bytes=1
    ).collect()
    assert len({row.batch_id for row in totals}) == 3
    assert sum(row.n_tweets for row in totals) == len(positive_scores)
    assert sum(row.sum_positive for row in totals) == pytest.approx(
        sum(positive_scores)
    )


def test_compare_decay_factors(spark, dataset):
    def compute_mean_cost(points, centers):
        return (
            plain.find_nearest_centers(points, centers)[1].mean()
            if len(points)
            else None
        )

    result = models.compare_decay_factors(spark, dataset).collect()
    for decay in (0.3, 0.6, 0.9):
        expected = [
            (
                decay,
                day,
                len(points),
                compute_mean_cost(points, prev_centers),
                compute_mean_cost(points, step[0]),
            )
            for day, _, points, prev_centers, step in tweet_days(dataset, decay)
        ]
        assert_same_rows([row for row in result if row.decay == decay], expected)


def test_refit_clusters(spark, dataset):
    points = cached_embedding(dataset).points
    cluster_ids, centers, _ = plain.model(dataset, "start_model")
    for _ in range(20):
        labels, _ = plain.find_nearest_centers(points, centers)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    labels, distances = plain.find_nearest_centers(points, centers)
    counts, costs = (
        np.bincount(labels, weights, len(centers)).tolist()
        for weights in (None, distances)
    )
    expected = list(zip(cluster_ids, centers.tolist(), counts, costs))
    assert_same_rows(models.refit_clusters(spark, dataset), expected)

    trained = models.train_topic_clusters(spark, dataset).collect()
    assert len(trained) == 15
    assert validate_and_get_cost(points, trained) <= 1.5 * sum(costs)


def test_cost_decreases_as_cluster_count_increases(spark, dataset):
    result = models.compare_cluster_counts(spark, dataset).collect()
    fits = {k: [row for row in result if row.k == k] for k in (5, 15, 30)}
    assert [len(fit) for fit in fits.values()] == list(fits)
    cost_k5, cost_k15, cost_k30 = (
        validate_and_get_cost(cached_embedding(dataset).points, fit)
        for fit in fits.values()
    )
    assert cost_k5 > cost_k15 > cost_k30


def test_seed_model_from_tweets(spark, dataset):
    embedding = cached_embedding(dataset)
    vectors_by_id = {
        row["row_id"]: point for row, point in zip(embedding.tweets, embedding.points)
    }
    seeds = sorted(models.seed_model_from_tweets(spark, dataset).collect())
    assert [(row.cluster_id, row.weight) for row in seeds] == [
        (i, 1.0) for i in range(15)
    ]
    centers = np.array([row.center for row in seeds])
    np.testing.assert_allclose(
        centers, [vectors_by_id[row.row_id] for row in seeds], atol=1e-12
    )
    assert centers.any(axis=1).all()
    assert len(set(plain.find_nearest_centers(embedding.points, centers)[0])) == 15


def test_init_random_model(spark, week):
    model = sorted(models.init_random_model(spark, week).collect())
    assert [(row.cluster_id, row.weight) for row in model] == [
        (i, 1.0) for i in range(15)
    ]
    centers = np.array([row.center for row in model])
    assert centers.shape == (15, 100)
    assert abs(centers.mean()) < 0.12 and abs(centers.std() - 1) < 0.1
    assert 0.62 < (abs(centers) < 1).mean() < 0.74


def test_silhouette_matches_pairwise_reference(spark, awkward):
    points = cached_embedding(awkward).points
    cluster_ids, centers, _ = plain.model(awkward, "saved_model")
    labels, distances = plain.find_nearest_centers(points, centers)

    def compute_silhouette(point: np.ndarray, label: int) -> float:
        sq_distances = ((points - point) ** 2).sum(axis=1)
        within = sq_distances[labels == label].sum() / ((labels == label).sum() - 1)
        between = min(
            sq_distances[labels == other].mean() for other in set(labels) - {label}
        )
        return (between - within) / max(within, between)

    scores = np.array(
        [compute_silhouette(point, label) for point, label in zip(points, labels)]
    )
    masks = {cluster_ids[label]: labels == label for label in set(labels)}
    expected = [
        (i, int(m.sum()), distances[m].sum(), scores[m].mean())
        for i, m in masks.items()
    ]
    assert_same_rows(clusters.cluster_silhouette(spark, awkward), expected)
