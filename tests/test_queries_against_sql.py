"""Tests that each query with a SQL equivalent returns the same rows and schema as DuckDB."""

import pyarrow as pa
import pytest

from feedpulse.plans import (
    clusters_sql,
    engagement_sql,
    ingest_sql,
    posts_sql,
    sentiment_sql,
    text_sql,
    topics_sql,
)
from feedpulse.plans.catalog import named_queries
from tests.support import assert_same_rows, run_sql

MODULES = (
    ingest_sql,
    topics_sql,
    posts_sql,
    engagement_sql,
    text_sql,
    sentiment_sql,
    clusters_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in named_queries()
    for module in MODULES
    if hasattr(module, name.upper())
}


def get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, dataset, name):
    actual = named_queries()[name](spark, dataset).toArrow()
    expected = run_sql(STATEMENTS[name], dataset)
    assert expected.num_rows > 0
    assert get_normalized_schema(actual) == get_normalized_schema(expected)
    assert_same_rows(actual, expected)
