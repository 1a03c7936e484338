"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key row copies rank size score kept bucket draw place sequence _salt a.b".split()
)

SYLLABLES = {
    "en": "th he ing er and wh ly sh".split(),
    "de": "sch ung ä ein keit ü pf ch".split(),
    "fr": "eau é ou que è oi ç aux".split(),
    "ru": "ст но ени ов я щ пр ый".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` words from random syllables of `lang`."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame of up to three partitions with `CONFLICTING_COLUMN_NAMES` appended.

    Rows may omit trailing columns, which are filled with nulls.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, SCHEMA)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}
