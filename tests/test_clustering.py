"""Tests for embedding, cluster assignment and online k-means updates on small, known inputs."""

import numpy as np
import pytest
from pyspark.mllib.clustering import StreamingKMeans, StreamingKMeansModel

from feedpulse.functions import matrices
from feedpulse.operators import cluster_fitting, cluster_quality, clustering
from feedpulse.operators.clustering import ClusterModel
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.points import Points
from feedpulse.operators.tokens import token_lists, with_tokens
from feedpulse.operators.topic_reports import TopicTagger
from feedpulse.plans.dataset import Dataset
from tests.support import assert_same_rows, frame, collect_sorted_rows, texts

TWO_WORD_VECTORS = [("spark", [1, 0]), ("love", [0, 1])]


def points(spark, vectors) -> Points:
    rows = [
        (row_id, [float(x) for x in vector]) for row_id, vector in enumerate(vectors)
    ]
    return Points.from_vectors(
        spark.createDataFrame(rows, "row_id long, vector array<double>"), 2
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10_000, 0])
def test_embedding_is_mean_of_in_vocabulary_word_vectors(spark, max_broadcast_bytes):
    vectors = WordVectors(
        frame(spark, "word_vectors", TWO_WORD_VECTORS), max_broadcast_bytes
    )
    assert vectors.is_broadcast == bool(max_broadcast_bytes)
    posts = [
        "spark love",
        "spark spark spark love",
        "spark zzz",
        "zzz",
        "love spark " * 5000,
    ]
    embedded = vectors.embed(with_tokens(texts(spark, posts)))
    assert collect_sorted_rows(embedded.select("row_id", "n_matched", "vector")) == [
        (0, 2, [0.5, 0.5]),
        (1, 4, [0.75, 0.25]),
        (2, 1, [1.0, 0.0]),
        (3, 0, [0.0, 0.0]),
        (4, 10_000, [0.5, 0.5]),
    ]


def test_joined_and_broadcast_vectors_give_same_topics(spark, awkward):
    data = Dataset(spark, awkward)
    broadcast = data.tagger()
    joined = TopicTagger(WordVectors(data.table("word_vectors"), 0), broadcast.model)
    tweets = data.table("tweets")
    columns = ["row_id", "cluster_id", "sq_distance"]
    assert_same_rows(
        joined.tag_all(tweets)[columns], broadcast.tag_all(tweets)[columns]
    )

    _, expected = clustering.update(
        broadcast.vectors.points(with_tokens(tweets)), broadcast.model
    )
    for tagger in (broadcast, joined):
        with tagger.vectors.stored_points(token_lists(tweets)) as stored:
            _, totals = clustering.update(stored, tagger.model)
        np.testing.assert_array_equal(totals.counts, expected.counts)
        np.testing.assert_allclose(totals.sums, expected.sums, atol=1e-9)


def test_rejects_mismatched_dimensions_and_empty_vocabulary(spark):
    with pytest.raises(ValueError, match="one width"):
        WordVectors(
            frame(spark, "word_vectors", [*TWO_WORD_VECTORS, ("wide", [1, 2, 3])])
        )
    with pytest.raises(ValueError, match="no word vectors"):
        WordVectors(frame(spark, "word_vectors", []))
    with pytest.raises(ValueError, match="one width"):
        ClusterModel.from_table(
            frame(spark, "saved_model", [(0, [1], 1), (1, [1, 2], 1)])
        )
    with pytest.raises(ValueError, match="model is 3 wide"):
        TopicTagger(
            WordVectors(frame(spark, "word_vectors", TWO_WORD_VECTORS)),
            ClusterModel.random(3),
        )


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    table = frame(
        spark, "saved_model", [(9, [0, 0], 1), (4, [10, 10], 1), (6, [0, 0], 1)]
    )
    assigned = clustering.assign(
        points(spark, [[5, 5], [1, 0]]), ClusterModel.from_table(table)
    )
    assert collect_sorted_rows(assigned.drop("vector")) == [(0, 4, 50.0), (1, 6, 1.0)]


def test_nearest_centers_is_numerically_stable_far_from_origin():
    centers = np.array([[1e8, 0.0], [1e8, 1e-3]])
    nearest, _ = matrices.nearest_centers(np.array([[1e8, 4e-4], [1e8, 6e-4]]), centers)
    assert nearest.tolist() == [0, 1]


def test_online_update_matches_known_values_over_three_batches(spark):
    model = ClusterModel.from_centers([[0, 0], [10, 10]])
    steps = [
        ([[1, 0], [3, 0], [9, 9]], [[1.538462, 0], [9.375, 9.375]], [2.6, 1.6]),
        ([[0, 2]], [[0.9375, 0.78125], [9.375, 9.375]], [2.56, 0.96]),
        ([], [[0.9375, 0.78125], [9.375, 9.375]], [1.536, 0.576]),
    ]
    for batch, centers, weights in steps:
        model, _ = clustering.update(points(spark, batch), model)
        np.testing.assert_allclose(model.centers, centers, atol=1e-6)
        np.testing.assert_allclose(model.weights, weights)


@pytest.mark.parametrize(
    "weights", [[1.0, 4.0, 2.0], [1.0, 4.0, 1e-9]], ids=["plain", "split"]
)
def test_online_update_matches_mllib(spark, weights):
    batch = np.random.RandomState(0).standard_normal((50, 2))
    centers = [[-1.0, 0.0], [1.0, 0.5], [40.0, 40.0]]
    mllib_model = StreamingKMeansModel(centers, weights)
    mllib_model.update(spark.sparkContext.parallelize(batch.tolist()), 0.6, "batches")
    initial_model = ClusterModel(np.arange(3), np.array(centers), np.array(weights))
    updated_model, _ = clustering.update(points(spark, batch), initial_model)
    np.testing.assert_allclose(
        updated_model.centers, mllib_model.centers, rtol=0, atol=2e-15
    )
    np.testing.assert_allclose(updated_model.weights, mllib_model.clusterWeights)


def test_random_centers_match_mllib():
    mllib_model = StreamingKMeans(k=15).setRandomCenters(100, 1.0, 3).latestModel()
    np.testing.assert_array_equal(ClusterModel.random(100).centers, mllib_model.centers)


def test_training_caps_cluster_count_at_distinct_vector_count(spark):
    input_points = points(spark, [[0, 0]] * 50 + [[1, 1]] * 3 + [[5, 0]])
    fit_k2, fit_k5 = cluster_fitting.train(input_points, [2, 5])
    assert len(fit_k2.model.centers) == 2 and fit_k2.totals.counts.sum() == 54
    assert sorted(fit_k5.totals.counts) == [1, 3, 50] and fit_k5.totals.costs.sum() == 0


def test_training_finds_clusters_missed_by_initialization(spark):
    rows = [([0.0, 0.0], 10**12), ([3.0, 0.0], 1), ([0.0, 4.0], 1)]
    skewed = Points.from_vectors(
        spark.createDataFrame(rows, "vector array<double>, copies long"), 2
    )
    (fit,) = cluster_fitting.train(skewed, [3])
    assert sorted(fit.totals.counts) == [1, 1, 10**12]


def test_training_and_sampling_are_independent_of_partitioning(spark, awkward):
    data = Dataset(spark, awkward)
    vectors = data.word_vectors()
    posts = with_tokens(data.table("tweets"))
    fits, samples = [], []
    for n in (1, 5):
        fits += cluster_fitting.train(vectors.points(posts.repartition(n)), [6])
        sampled = cluster_fitting.sample_distinct_vectors(
            vectors.points(posts.repartition(n)), "row_id", 6
        )
        samples.append(sampled.collect())
    np.testing.assert_allclose(fits[0].model.centers, fits[1].model.centers, atol=1e-12)
    assert samples[0] == samples[1]


def test_joined_and_broadcast_vectors_train_same_model(spark, awkward):
    data, fits = Dataset(spark, awkward), []
    for vectors in (data.word_vectors(), WordVectors(data.table("word_vectors"), 0)):
        with vectors.stored_points(token_lists(data.table("tweets"))) as stored:
            fits += cluster_fitting.train(stored, [6])
    np.testing.assert_allclose(fits[0].model.centers, fits[1].model.centers, atol=1e-12)


def test_training_raises_when_not_converged(spark):
    collinear_points = points(spark, [[n * n, 0] for n in range(200)])
    with pytest.raises(cluster_fitting.ConvergenceError):
        cluster_fitting.train(collinear_points, [4], tolerance=0, max_iterations=1)


def test_rejects_oversized_models_and_duplicate_cluster_ids(spark):
    with pytest.raises(ValueError, match="1 to 2000 clusters"):
        ClusterModel.random(2, k=3000)
    table = ClusterModel.random(2).to_table(spark)
    with pytest.raises(ValueError, match="each cluster_id once"):
        ClusterModel.from_table(table.union(table))


def test_sampling_skips_zero_and_duplicate_vectors(spark):
    input_points = points(spark, [[0, 0]] * 20 + [[1, 1]] * 20 + [[2, 0]])
    sampled = cluster_fitting.sample_distinct_vectors(
        input_points, "row_id", 15
    ).collect()
    assert sorted(row.vector for row in sampled) == [[1, 1], [2, 0]]


def test_silhouette_is_zero_for_singleton_or_only_nonempty_cluster(spark):
    model = ClusterModel.from_centers([[0, 0], [10, 10]])
    with_singleton = cluster_quality.compute_silhouettes(
        points(spark, [[0, 0], [0, 0], [9, 9]]), model
    )
    assert_same_rows(with_singleton, [(0, 2, 0.0, 1.0), (1, 1, 2.0, 0.0)])
    single_cluster = cluster_quality.compute_silhouettes(
        points(spark, [[0, 0], [1, 0]]), model
    )
    assert_same_rows(single_cluster, [(0, 2, 1.0, 0.0)])
