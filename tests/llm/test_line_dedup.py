"""Tests for the line-level suffix array and the removal of duplicate line runs."""

import os
import random
from collections import Counter, defaultdict

import pytest

from feedpulse.llm import earlier_copies
from feedpulse.llm.line_dedup import remove_repeated_lines
from feedpulse.llm.suffix_array import build_suffix_array
from feedpulse.llm.workspace import workspace
from tests.llm.corpora import documents


def find_duplicate_runs(
    rows: list[tuple], min_lines: int, min_chars: int, min_occurrences: int
) -> dict:
    """Find each row's duplicate runs by brute force, as (line numbers, source doc ID) pairs."""
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    counts = Counter(
        line.strip() for _, text in distinct_rows for line in (text or "").split("\n")
    )

    def meets_threshold(run: list) -> bool:
        is_frequent = any(counts[line] >= min_occurrences for line in run)
        return len(run) >= min_lines or sum(map(len, run)) >= min_chars or is_frequent

    occurrences = defaultdict(list)
    runs = {row: [] for row in distinct_rows}
    for row in distinct_rows:
        lines = [line.strip() for line in (row[1] or "").split("\n")]
        line_numbers, lines = [n for n, line in enumerate(lines) if line], list(
            filter(None, lines)
        )
        end = 0
        for pos, line in enumerate(lines):
            run, source_doc_id = [], None
            for doc_id, prev_lines, prev_pos in occurrences[line]:
                if len(
                    prefix := os.path.commonprefix([lines[pos:], prev_lines[prev_pos:]])
                ) > len(run):
                    run, source_doc_id = prefix, doc_id
            occurrences[line].append((row[0], lines, pos))
            if meets_threshold(run) and pos + len(run) > end:
                end = pos + len(run)
                runs[row].append((line_numbers[pos:end], source_doc_id))
    return runs


def brute_force_dedup(
    rows: list[tuple], min_lines: int, min_chars: int, min_occurrences: int = 5
) -> Counter:
    runs = find_duplicate_runs(rows, min_lines, min_chars, min_occurrences)
    deleted = {
        (row, n) for row in runs for line_numbers, _ in runs[row] for n in line_numbers
    }

    def deduplicate_row(row: tuple) -> tuple:
        lines = [] if row[1] is None else row[1].split("\n")
        kept_lines = [line for n, line in enumerate(lines) if (row, n) not in deleted]
        return (
            row[0],
            row[1] and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )

    return Counter(map(deduplicate_row, rows))


LONG_WORD = "".join(random.Random(1).choices("abn", k=130))
WORDS = {
    "long matches": [
        "banana",
        "ananas",
        "bandana",
        "banana",
        LONG_WORD,
        LONG_WORD[:110] + "aaa",
        LONG_WORD[-64:],
    ],
    "nothing to split": ["ab", "ab", "a"],
}


@pytest.mark.parametrize("words", WORDS.values(), ids=WORDS)
def test_suffix_array_is_sorted_with_correct_lcp_values(spark, words):
    rows = [
        (n, pos, letter)
        for n, word in enumerate(words)
        for pos, letter in enumerate(word)
    ]
    symbols = spark.createDataFrame(rows, "sequence int, position int, symbol string")
    with workspace(spark) as ws:
        entries = (
            build_suffix_array(ws.store(symbols), ws).entries.orderBy("index").collect()
        )

    segments = " ".join(words).replace("s", " ").replace("d", " ").split()
    suffixes = [
        words[e.first.sequence][e.first.position :][: e.length] for e in entries
    ]
    expanded = [
        suffix for suffix, entry in zip(suffixes, entries) for _ in range(entry.copies)
    ]
    assert expanded == sorted(
        word[pos:] for word in segments for pos in range(len(word))
    )
    adjacent_pairs = zip(["", *suffixes], suffixes)
    assert [e.lcp for e in entries] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_removes_duplicate_runs_after_first_occurrence(spark):
    footer = "All rights reserved by the test"
    rows = [
        (1, f"one\ntwo\nthree\nfour\nfirst\n}}\n{footer}"),
        (2, f"second\n  one\r\n\ntwo\nthree\nfour\n{footer}\n}}"),
        *[(3, None), (4, ""), (5, "\n \n"), (6, "one\ntwo"), (None, f"{footer}\nlast")],
        *[(7, "a line that is long but in one document only")] * 2,
        (8, "\n".join([*map(str, range(20_000)), footer])),
        (9, "echo\n" * 6),
    ]
    choose = random.Random(1).choices
    rows += [(n, "\n".join(choose([*"abcd", "", footer], k=9))) for n in range(10, 60)]
    actual = remove_repeated_lines(documents(spark, rows)).collect()
    assert Counter(row[:4] for row in actual) == brute_force_dedup(rows, 3, 20)

    (second_doc,) = (row for row in actual if row.doc_id == 2)
    assert second_doc.text == "second\n\n}"
    assert list(map(tuple, second_doc.runs)) == [(1, 4, 1), (6, 1, 1)]

    deduped_by_size = remove_repeated_lines(
        documents(spark, rows), many_copies=1000
    ).collect()
    assert Counter(row[:4] for row in deduped_by_size) == brute_force_dedup(
        rows, 3, 20, 1000
    )


def test_keeps_duplicates_only_when_short_and_infrequent(spark):
    removable = {
        "Hi\nA line of twenty letters": 2,
        "Ten signs.\nAnd 10 too": 2,
        "Share": 5,
        "A\nB": 5,
    }
    retained = {"Nine here\nTen there.": 2, "Thanks!": 4}
    texts = list(Counter(removable | retained).elements())
    expected = [
        "" if text in removable and text in texts[:n] else text
        for n, text in enumerate(texts)
    ]
    texts += ["Rare\nShare"] * 2
    actual = remove_repeated_lines(documents(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in sorted(actual)] == [*expected, "Rare", ""]


def test_partial_match_does_not_truncate_longer_duplicate_run(spark):
    first_line = "A line of more than twenty characters"
    rows = [
        (1, f"{first_line}\nother"),
        *((n, f"{first_line}\nThanks!\nBye") for n in (2, 3)),
    ]
    actual = sorted(remove_repeated_lines(documents(spark, rows)).collect())
    assert [row.text for row in actual] == [rows[0][1], "Thanks!\nBye", ""]
    assert [row.runs for row in actual] == [[], [(0, 1, 1)], [(0, 3, 2)]]


@pytest.mark.parametrize("many_copies, block", [(5, 4), (10_000, 32)])
def test_each_run_is_longest_previous_match(spark, monkeypatch, many_copies, block):
    monkeypatch.setattr(earlier_copies, "_BLOCK", block)
    choose = random.Random(2).choices
    lines = ["a", "b", "", "half of twenty", "a line of more than twenty characters"]
    texts = ["\n".join(choose(lines, k=n % 17)) for n in range(150)]
    texts += ["\n".join(LONG_WORD[:n]) for n in choose(range(40), k=25)] + [
        "a\n" * 70 + "b"
    ]
    rows = list(enumerate(texts))
    actual = remove_repeated_lines(
        documents(spark, rows), many_copies=many_copies
    ).collect()
    assert Counter(row[:4] for row in actual) == brute_force_dedup(
        rows, 3, 20, many_copies
    )
    assert {row.doc_id: row.runs for row in actual} == {
        row[0]: [
            (line_numbers[0], len(line_numbers), source_doc_id)
            for line_numbers, source_doc_id in runs
        ]
        for row, runs in find_duplicate_runs(rows, 3, 20, many_copies).items()
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
