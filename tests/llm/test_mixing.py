"""Tests for data mixing: per-source targets, apportionment and sampled word counts."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm.mixing import (
    apply_mix,
    allocate_capped_targets,
    plan_mix,
    sainte_lague,
)
from feedpulse.llm.queries import source_weights
from tests.llm.corpora import count_rows_by, documents, generate_text


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        candidates = [
            (-Fraction(votes, 2 * expected[party] + 1), party)
            for party, (votes, limit) in enumerate(parties)
            if votes and expected[party] < limit
        ]
        if candidates:
            expected[min(candidates)[1]] += 1
    votes, limits = np.array(parties, np.int64).reshape(-1, 2).T
    assert sainte_lague(votes * 1.0, limits, 0 * limits, seats).tolist() == expected


def test_sainte_lague_scales_to_trillions_of_seats():
    actual = sainte_lague(
        np.array([5.0, 2, 1]), np.full(3, 10**13), np.zeros(3, int), 8 * 10**12
    )
    assert actual.tolist() == [5 * 10**12, 2 * 10**12, 10**12]


def test_redistributes_excess_until_targets_are_within_caps():
    targets = allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 900, 900]), 100
    )
    assert targets.tolist() == [10, 50, 40, 0]


def test_source_and_shard_word_counts_approximate_targets(spark):
    sources = {"B": 2, "a": 300, "é": 100, None: 98}
    rows = [
        (generate_text(n, 40), None, source)
        for source, count in sources.items()
        for n in range(count)
    ]
    rows += [
        (generate_text(1, 20_000), None, "a"),
        (None, None, "a"),
        (" \n", None, "é"),
    ]
    corpus = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    mix_plan = plan_mix(corpus, source_weights).collect()
    assert len(mix_plan) == len(rows)
    assert sorted(mix_plan) == sorted(
        plan_mix(corpus.repartition(5), source_weights).collect()
    )

    # "B" and null are capped at 3x their size. The rest of the 40,000-word budget is split 2:1.
    for source, target in {
        "B": 240,
        "a": 56_000 / 3,
        "é": 28_000 / 3,
        None: 11_760,
    }.items():
        source_rows = [row for row in mix_plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=1)
        epochs = target // source_rows[0].source_size
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )
        for shard in range(8):
            n_words = sum(
                span.length
                for row in source_rows
                for span in row.spans
                if span.shard == shard
            )
            assert n_words == pytest.approx(target / 8, abs=2)
    assert all(
        span.start + span.length <= row.size for row in mix_plan for span in row.spans
    )


def test_apply_mix_upsamples_or_drops_documents(spark):
    rows = [
        (1, "a b", None, "rare"),
        (1, "a b", None, "rare"),
        (None, "c d", None, "rare"),
    ]
    rows += [
        (2, None, None, "rare"),
        *((n, "a b", None, "unwanted") for n in range(1, 30)),
    ]
    corpus = documents(spark, rows)
    mixed_df = apply_mix(corpus, plan_mix(corpus, {"rare": 1}))
    assert mixed_df.columns == corpus.columns
    counts = count_rows_by(mixed_df, "doc_id", "text", "source")
    assert counts == {(1, "a b", "rare"): 6, (None, "c d", "rare"): 3}
