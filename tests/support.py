"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.sentiment import Lexicon
from tests import datasets


def frame(spark: SparkSession, table: str, rows: list) -> DataFrame:
    """Create a DataFrame with `table`'s schema from tuples or dicts. Dicts may omit columns."""
    return spark.createDataFrame(datasets.to_arrow(table, rows))


def texts(spark: SparkSession, values: list, column: str = "text") -> DataFrame:
    """Create a DataFrame of strings, using each list index as `row_id`."""
    columns = {
        "row_id": pa.array(range(len(values))),
        column: pa.array(values, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def small_lexicon(spark: SparkSession, **options) -> Lexicon:
    return Lexicon(
        frame(spark, "sentiment_lexicon", list(datasets.VALENCES.items())),
        frame(spark, "sentiment_modifiers", list(datasets.MODIFIERS.items())),
        **options,
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in datasets.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    normalized_rows = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]
    return sorted(normalized_rows, key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} is not {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return sc.statusStore().stageList(None, False, False, no_quantiles, None)

    spark.range(1).count()
    baseline_stage_id = list_stages().head().stageId()
    yield stages
    stage_iter = list_stages().iterator()
    while (
        stage_iter.hasNext()
        and (stage := stage_iter.next()).stageId() > baseline_stage_id
    ):
        stages.append(stage)


def _sort_key(row: tuple) -> list[str]:
    def contains_float(value) -> bool:
        return any(
            isinstance(x, float)
            for x in (value if isinstance(value, list) else [value])
        )

    return [repr(value) for value in row if not contains_float(value)]


def _is_close(got, expected) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(got) == len(expected) and all(map(_is_close, got, expected))
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected
