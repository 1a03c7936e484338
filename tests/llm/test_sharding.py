"""Tests for the external shuffle that writes rows to shards."""

import os
from collections import Counter

import numpy as np
import pytest

from feedpulse.llm.sharding import fisher_yates, write_shards
from tests.llm.corpora import count_rows_by, documents, generate_text


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert list(permutation_counts.values()) == pytest.approx([2000] * 6, rel=0.07)


def test_writes_all_rows_to_balanced_shards_in_deterministic_order(spark, tmp_path):
    rows = [(n, "copy" if n % 3 else generate_text(n, 20)) for n in range(500)]
    rows += [
        (500, None),
        (501, ""),
        (None, "no id"),
        (502, "long " * 20_000),
        *[(7, "again")] * 9,
    ]
    corpus = documents(spark, rows)
    options = {"shards": 8, "bucket_bytes": 5000}
    sharded_df = write_shards(
        corpus.selectExpr("*", "'old' AS shard"), f"{tmp_path}/one", **options
    )
    assert count_rows_by(sharded_df.drop("shard", "slot"), "*") == count_rows_by(
        corpus, "*"
    )
    assert sum(name.startswith("shard=") for name in os.listdir(tmp_path / "one")) == 8

    assignments = sorted(
        count_rows_by(sharded_df, "shard", "slot", "doc_id").elements()
    )
    sizes = Counter(shard for shard, _, _ in assignments)
    assert sorted(sizes.values()) == [64] * 7 + [65]
    assert [row[:2] for row in assignments] == [
        (s, n) for s in range(8) for n in range(sizes[s])
    ]
    assert (
        abs(
            np.corrcoef(range(513), [doc_id or 0 for _, _, doc_id in assignments])[0, 1]
        )
        < 0.15
    )

    repartitioned_df = write_shards(corpus.repartition(5), f"{tmp_path}/two", **options)
    assert (
        sorted(count_rows_by(repartitioned_df, "shard", "slot", "doc_id"))
        == assignments
    )
    reseeded_df = write_shards(corpus, f"{tmp_path}/three", seed=1, **options)
    assert (
        len(count_rows_by(reseeded_df, "shard", "slot", "doc_id").keys() & assignments)
        < 20
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = write_shards(
        documents(spark, [(n, "a") for n in range(n_rows)]), f"{tmp_path}/few"
    )
    assert [slot for _, slot in count_rows_by(sharded_df, "shard", "slot")] == [
        0
    ] * n_rows
