"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from feedpulse.llm import prefix_doubling, substring_dedup
from feedpulse.llm.substring_dedup import remove_repeated_strings
from feedpulse.llm.suffix_sampling import find_anchors
from tests.llm.corpora import documents, generate_text
from tests.support import recorded_stages


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + window] for _, text in texts for i in range(len(text) - window + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        is_removed = [False] * (len(text) + 1)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                is_removed[i : i + window] = [True] * window
        bounds = [i for i in range(len(text) + 1) if is_removed[i] != is_removed[i - 1]]
        kept_bytes = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        results[
            doc_id, len(text), tuple(zip(bounds[::2], bounds[1::2])), kept_bytes
        ] += 1
    return results


def run_substring_dedup(spark, rows: list[tuple], window: int, **options) -> Counter:
    results = remove_repeated_strings(
        documents(spark, rows), window, **options
    ).collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


@pytest.mark.parametrize("window", [16, 21, 200])
def test_window_anchor_and_core_seed_are_context_independent(window):
    text = "".join(
        random.Random(1).choices(["a", "b", "ab" * 9], [9, 9, 1], k=40_000)
    ).encode()
    anchors = find_anchors(text, window)
    for start in [*range(300), *range(32_500, 33_000), len(text) - window]:
        window_anchors = find_anchors(text[start : start + window], window)
        index = anchors.first_windows.searchsorted(start, "right") - 1
        assert anchors.positions[index] == start + window_anchors.positions[0]
        assert anchors.core_seeds[index] == window_anchors.core_seeds[0]


def test_matches_brute_force_with_200_byte_window(spark):
    shared = generate_text(1, 300, "fr")
    frequent = generate_text(2, 45)
    long_text = generate_text(3, 15_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 200,
        "y" * 201,
        "abc" * 90,
        shared,
        shared + shared,
    ]
    texts += [
        long_text,
        long_text[:70_000] + "!" + long_text[70_001:],
        frequent[:150],
        frequent[150:],
    ]
    for length in (199, 200, 201, 260):
        passage = generate_text(length, 60)[:length]
        texts += [
            f"{generate_text(length + 1000, 20)}<{passage}>",
            f"{passage}]{generate_text(length + 2000, 20)}",
        ]
    texts += [
        f"{generate_text(n + 10, 9)} {frequent} {generate_text(n + 70, 9)}"
        for n in range(50)
    ]
    duplicate = generate_text(4, 50)
    rows = [
        *enumerate(texts),
        (-1, duplicate),
        (-1, duplicate),
        (-1, generate_text(5, 50)),
    ]
    rows += [(None, shared[100:700])]
    assert run_substring_dedup(
        spark, rows, 200, suffixes_per_group=8
    ) == brute_force_dedup(rows, 200)


def test_matches_brute_force_on_random_text_with_small_alphabet(spark):
    choose = random.Random(2).choices
    rows = [(n, "".join(choose("ab", [4, 1], k=n * 3))) for n in range(120)]
    assert run_substring_dedup(
        spark, rows, 32, suffixes_per_group=16
    ) == brute_force_dedup(rows, 32)


def test_shuffles_far_fewer_records_than_suffixes(spark):
    texts = [generate_text(n, 2000) for n in range(10)]
    rows = list(
        enumerate([*texts, *(text[:5000] + "!" + text[5000:] for text in texts)])
    )
    n_suffixes = sum(
        len(find_anchors(text.encode(), 200).positions) for _, text in rows
    )
    with recorded_stages(spark) as stages:
        assert run_substring_dedup(spark, rows, 200) == brute_force_dedup(rows, 200)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < n_suffixes / 10


@pytest.mark.parametrize("window", [16, 50])
def test_matches_brute_force_with_many_buckets(spark, monkeypatch, window):
    monkeypatch.setattr(prefix_doubling, "_BUCKET_SUFFIXES", 64)
    monkeypatch.setattr(substring_dedup, "count_suffixes", lambda _: 5_000_000)
    # Synthetic input: NUL bytes in the text must not be treated as padding.
    choose = random.Random(3).choices
    rows = [
        (n or None, "".join(choose("\0b", [window // 8, 1], k=n * 5)))
        for n in range(80)
    ]
    rows += [(0, rows[70][1]), (None, rows[70][1])]
    assert run_substring_dedup(
        spark, rows, window, suffixes_per_group=40
    ) == brute_force_dedup(rows, window)


@pytest.mark.parametrize("window", [16, 21, 200])
def test_concatenation_preserves_per_text_anchors(window):
    choose = random.Random(4).choices
    texts = ["".join(choose("ab", k=window + n % 7 * n)).encode() for n in range(200)]
    bounds = np.cumsum([0, *map(len, texts)])
    combined = find_anchors(b"".join(texts), window, bounds)
    for text, start, end in zip(texts, bounds, bounds[1:]):
        expected = find_anchors(text, window)
        anchor_slice = slice(*combined.positions.searchsorted([start, end]))
        assert np.array_equal(
            combined.positions[anchor_slice] - start, expected.positions
        )
        assert np.array_equal(
            combined.first_windows[anchor_slice] - start, expected.first_windows[:-1]
        )
        assert np.array_equal(combined.core_seeds[anchor_slice], expected.core_seeds)


def test_empty_input_returns_no_rows(spark):
    assert not run_substring_dedup(spark, [], 200)
