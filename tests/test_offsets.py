"""Tests for end offsets and tail reads of topic partitions."""

import pytest

from feedpulse.operators import offsets
from tests import datasets
from tests.support import frame, collect_sorted_rows


def make_topic_log(spark, partitions: dict[int, list[int]]):
    rows = [
        ("t", p, offset, datasets.START)
        for p, msg_offsets in partitions.items()
        for offset in msg_offsets
    ]
    return frame(spark, "topic_log", rows)


@pytest.fixture(scope="module")
def gappy(spark):
    return make_topic_log(spark, {0: [0, 1, 2, 3, 4], 1: [0], 2: [1, 2, 7, 9]})


def test_end_offsets_counts_missing_offsets(gappy):
    assert collect_sorted_rows(offsets.end_offsets(gappy, rewind=3)) == [
        ("t", 0, 0, 5, 2, 5, 0),
        ("t", 1, 0, 1, 0, 1, 0),
        ("t", 2, 1, 10, 7, 4, 5),
    ]


def test_tail_rewinds_by_offset_not_record_count(gappy):
    tail = offsets.tail(gappy, rewind=3).select("partition_id", "msg_offset")
    assert collect_sorted_rows(tail) == [(0, 2), (0, 3), (0, 4), (1, 0), (2, 7), (2, 9)]
    assert offsets.tail(gappy, rewind=0).count() == 0


def test_tail_is_complete_when_partitions_exceed_pushdown_range_limit(spark):
    partitions = {p: [p**3, p**3 + 5, p**3 + 6] for p in range(80)}
    tail = offsets.tail(make_topic_log(spark, partitions), rewind=2).select(
        "partition_id", "msg_offset"
    )
    assert collect_sorted_rows(tail) == collect_sorted_rows(
        [(p, offset) for p in partitions for offset in partitions[p][1:]]
    )
