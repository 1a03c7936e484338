"""Tests for SimHash fingerprinting and near-duplicate search against brute-force references."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedpulse.llm import simhash
from feedpulse.llm.vantage_trees import VantageTree, find_close_pairs, forest_metrics
from tests.llm.corpora import (
    count_rows_by,
    documents,
    generate_text,
    connected_components,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints with singletons, small clusters and one dense cluster."""
    rng = np.random.default_rng(1)
    centers = rng.integers(2**64, size=1200, dtype=np.uint64)

    def flip_bits(points: np.ndarray, bit_width: int) -> np.ndarray:
        bits = np.uint64(1) << rng.integers(
            bit_width, size=(len(points), 6), dtype=np.uint64
        )
        return points ^ np.bitwise_xor.reduce(
            bits * (rng.random(bits.shape) < 0.7), axis=1
        )

    neighbors = flip_bits(centers[:400].repeat(3), 64)
    dense_cluster = flip_bits(centers[:1].repeat(1500), 16)
    return np.unique(np.concatenate([centers, neighbors, dense_cluster]))


def all_close_pairs(points: np.ndarray, max_distance: int) -> set:
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_overlapping_shards_cover_all_close_pairs(max_distance):
    points = make_clustered_fingerprints()
    actual = set()
    for metrics in forest_metrics(max_distance):
        shards = [
            members
            for _, members in VantageTree.fit(points[::9], metrics, 64).route(points)
        ]
        assert max(map(len, shards)) < len(points) / 2
        for members in shards:
            for pairs in find_close_pairs(points[members], metrics, max_distance):
                actual.update(map(tuple, members[pairs].tolist()))
    assert actual == all_close_pairs(points, max_distance)


def test_sharded_edges_preserve_connected_components(spark):
    points = make_clustered_fingerprints()
    nodes = range(len(points))
    df = spark.createDataFrame(
        pa.table({"node": nodes, "fingerprint": points.view(np.int64)})
    )
    edges = simhash.find_hamming_edges(df, 4, 300).collect()
    pairs = all_close_pairs(points, 4)
    assert connected_components(nodes, edges) == connected_components(nodes, pairs)
    assert len(edges) < len(pairs) / 2


def test_components_match_brute_force(spark):
    base_words = generate_text(1, 400).split()
    long_text = (generate_text(2, 50) + "\n") * 2000
    variants = [
        " ".join([*base_words[:i], "other", *base_words[i + 1 :]])
        for i in range(0, 400, 25)
    ]
    edge_cases = [None, "", " \t\n", "one", "ONE", "É É", "é é"]
    edge_cases += ["a b c", "a\vb\fc", "a\xa0b c", "a b c d e"]
    texts = dict(
        enumerate(
            [
                *variants,
                *edge_cases,
                long_text,
                long_text + "end",
                generate_text(3, 30_000),
            ],
            -5,
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = connected_components(texts, edges)

    rows = [*texts.items(), (0, texts[0]), (None, texts[0])]
    actual = simhash.simhash_components(documents(spark, rows)).collect()
    expected_with_ids = [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in [*texts, 0]
    ]
    actual_unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert Counter(actual_unsigned) == Counter(
        [*expected_with_ids, (None, fingerprints[0], None)]
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (5, generate_text(2, 50)),
        (None, text),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert count_rows_by(deduped_df, "doc_id", "key") == {
        (3, "extra"): 1,
        (5, "extra"): 1,
        (None, "extra"): 1,
    }
