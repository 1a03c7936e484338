"""Tests for exact deduplication and for merging digest runs."""

import hashlib
import re
from collections import Counter

import pytest

from feedpulse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_digests,
)
from feedpulse.llm.queries import exact_duplicate_groups
from feedpulse.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from feedpulse.session import overridden
from tests.llm.corpora import count_rows_by, documents, generate_text
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("fan_in", [2, 16])
def test_duplicate_groups_match_brute_force(spark, fan_in):
    whitespace_cases = [
        "a b",
        "a  b",
        "a\t\r\n b",
        "a\vb",
        " a b",
        "\fa b",
        "a b ",
        "A b",
    ]
    whitespace_cases += ["a\xa0b", " ", "\n"]
    long_text = generate_text(1, 100) * 3000
    texts = [
        *whitespace_cases,
        None,
        "",
        long_text,
        long_text,
        long_text + "x",
        *["hot"] * 100,
        *map(str, range(80)),
    ] * 2
    rows = [((-1) ** i * i * 2**50, text) for i, text in enumerate(texts)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)

    with overridden(spark, {"spark.sql.shuffle.partitions": "7"}):
        result = find_exact_duplicates(documents(spark, rows), fan_in)
    assert count_rows_by(result, "*") == Counter(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_keeps_one_row_per_duplicate_group_and_prefers_non_null_ids(spark):
    rows = [
        (None, "a"),
        (9, "a"),
        (4, "b", "fr"),
        (4, "b", "en"),
        (4, "c"),
        *[(None, "d")] * 2,
    ]
    deduped = drop_exact_duplicates(documents(spark, rows))
    assert deduped.columns == documents(spark, rows).columns
    assert count_rows_by(deduped, "doc_id", "text", "lang") == Counter(
        [(9, "a", None), (4, "b", "en"), (4, "c", None), (None, "d", None)]
    )


def test_digest_collision_is_not_treated_as_a_duplicate(spark):
    length_checksum_pairs = [(5, -1), (5, -1), (5, 2), (6, -1), (5, 2), (5, 2)]
    rows = [
        (bytes(32), *pair, 10 - i, i) for i, pair in enumerate(length_checksum_pairs)
    ]
    schema = "digest binary, length long, checksum long, doc_id long, row long"
    groups = merge_digests(spark.createDataFrame(rows, schema), 2)
    result = count_rows_by(groups, "length", "checksum", "keep_id", "copies")
    assert result == {(5, -1, 9, 2): 1, (5, 2, 5, 3): 1}


def test_query_matches_reference_sql(spark, week):
    documents_cte = f"WITH documents AS (FROM '{week}/documents.parquet')"
    expected = run_sql(documents_cte + EXACT_DUPLICATE_GROUPS, week)
    assert_same_rows(exact_duplicate_groups(spark, week), expected)
