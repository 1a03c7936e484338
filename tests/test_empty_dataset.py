"""Tests that every query runs on an empty feed."""

import pytest

from feedpulse.plans.catalog import named_queries
from tests import datasets

EMPTY_FEED_ROW_COUNTS = {
    "ingest_dump": 4,
    "init_random_model": 15,
    "extend_lexicon": len(datasets.make_static_tables()["word_vectors"]),
    "refit_clusters": len(datasets.make_static_tables()["start_model"]),
    "update_cluster_model": len(datasets.make_static_tables()["saved_model"]),
}


@pytest.mark.parametrize("name", named_queries())
def test_query_runs_on_empty_feed(spark, empty, name):
    assert len(
        named_queries()[name](spark, empty).collect()
    ) == EMPTY_FEED_ROW_COUNTS.get(name, 0)
