"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm import embedding_dedup
from feedpulse.llm.embedding_dedup import embedding_components
from feedpulse.llm.sign_sketches import (
    compute_sign_sketches,
    sketch_distances,
    max_sketch_distance,
)
from feedpulse.llm.stable_hashing import StableHashes
from tests.llm.corpora import count_rows_by, connected_components, table

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_triplets() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchors, positives at a cosine similarity of exactly 0.93, and random negatives."""
    rng = np.random.default_rng(0)
    anchors, negatives = (
        l2_normalize(rng.standard_normal((3000, 64))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        negatives - anchors * (negatives * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, 0.93 * anchors + math.sqrt(1 - 0.93**2) * orthogonal, negatives


def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_unrelated_pairs():
    anchors, *candidates = (
        compute_sign_sketches(vectors, seed=42) for vectors in make_vector_triplets()
    )
    positive_dist, negative_dist = (
        sketch_distances(anchors, sketches) for sketches in candidates
    )
    assert positive_dist.max() <= max_sketch_distance(0.93)
    assert (negative_dist <= max_sketch_distance(0.93)).mean() < 0.01


def test_lsh_meets_target_recall_for_pairs_at_threshold():
    anchors, positives, negatives = make_vector_triplets()
    for n_vectors in (1000, 10**7):
        buckets = StableHashes.for_cosine(0.93, 0.999, n_vectors, seed=42).buckets
        assert (buckets(anchors) == buckets(positives)).any(axis=1).mean() > 0.995
        assert (buckets(anchors) == buckets(negatives)).any(axis=1).mean() < 0.02


@pytest.mark.parametrize("tile_size", [12, 48])
def test_link_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)

    def make_cluster(size: int, std: float) -> np.ndarray:
        return rng.standard_normal(16) + std * rng.standard_normal((size, 16))

    clusters = [
        make_cluster(90, 0.05),
        make_cluster(80, 0.17),
        make_cluster(60, 0.35),
        make_cluster(100, 9),
        make_cluster(20, 0),
    ]
    vectors = np.float32(np.vstack([*clusters, clusters[1][:9], 7 * clusters[2][:5]]))
    labels = (rng.random(len(vectors)) < 0.2) * 1
    ids = rng.permutation(len(vectors))
    unit_vectors = l2_normalize(np.float64(vectors))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    roots = connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = [
        (i, n, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1) - 1)
    ]

    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    isolated = [
        *((vector, 0) for vector in invalid),
        ([1, 2], None),
        ([1, 2], None),
        ([1, 2, 0], 0),
    ]
    rows = [
        *zip(ids, vectors, labels),
        *((1000 + n, *row) for n, row in enumerate(isolated)),
    ]
    expected += [(1000 + n, 0, 1000 + n, True) for n in range(len(isolated))]
    rows += [
        (None, [1, 2], 0),
        (2000, [1, 2], 0),
        (2000, [1, 2], 0),
        (2001, [1e30, 2e30], 0),
    ]
    expected += [
        (None, 0, None, True),
        *[(2000, 2, 2000, True)] * 2,
        (2001, 2, 2000, False),
    ]

    result = embedding_components(
        table(spark, rows, SCHEMA), recall=1 - 1e-6, tile_size=tile_size
    )
    assert count_rows_by(result, "*") == Counter(expected)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_filter = embedding_dedup._promising
    tile_row_counts = []

    def filter_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_filter(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_promising", filter_spy)
    dense_cluster = np.float32(
        1 + 0.08 * np.random.default_rng(2).standard_normal((1500, 64))
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(dense_cluster)]
    result = embedding_components(table(spark, rows, SCHEMA))
    assert count_rows_by(result, "n_links", "component_id") == {(1499, 0): 1500}
    assert tile_row_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], SCHEMA)).isEmpty()
