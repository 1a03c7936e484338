"""Schema inference and schema drift detection for JSON messages."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    inline_outer,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
)

from feedpulse.scratch import materialize

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)
_NEXT_DIGITS_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d]++)*+)\d++'

_FIELD_LIST_TYPE = pa.list_(
    pa.struct([("path", pa.string()), ("json_type", pa.string())])
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
    type(None): "null",
}


def count_fields(messages: DataFrame, column: str = "message") -> DataFrame:
    """Count the JSON objects that contain each combination of `path` and `json_type`.

    A path joins keys with "." and marks array elements with "[]". Spark's schema inference merges
    conflicting types and provides no counts. Instead, values are normalized and identical shapes
    grouped, so that Python traverses each distinct shape once rather than every message.
    """
    return _count_fields_by_group(messages, column).filter(col("path").isNotNull())


def detect_schema_drift(
    messages: DataFrame, batch_col: str, column: str = "message"
) -> DataFrame:
    """Return the fields and types 'added' or 'removed' in each batch since the previous one.

    A field with only null values has no type and is treated as absent.
    """
    fields = materialize(_count_fields_by_group(messages, column, batch_col), "fields")
    typed_fields = fields.filter(col("json_type") != "null").select(
        batch_col, "path", "json_type"
    )
    # There is only one row per batch, so an unpartitioned window is safe.
    batches = fields.select(batch_col).distinct()
    batches = batches.withColumn(
        "next_batch", lead(batch_col).over(Window.orderBy(batch_col))
    )
    # Each field adds +1 to its own batch and -1 to the next, so unchanged fields cancel out.
    deltas = array(
        struct(col(batch_col), lit(1).alias("vote")),
        struct(col("next_batch").alias(batch_col), lit(-1).alias("vote")),
    )
    net_deltas = (
        typed_fields.join(batches, batch_col)
        .select("path", "json_type", inline(deltas))
        .filter(col(batch_col).isNotNull())
        .groupBy(batch_col, "path", "json_type")
        .agg(F.sum("vote").alias("balance"))
    )
    change_type = when(col("balance") > 0, "added").otherwise("removed")
    return (
        net_deltas.filter(col("balance") != 0)
        .withColumn("drift", change_type)
        .drop("balance")
    )


def _count_fields_by_group(
    messages: DataFrame, column: str, *group_cols: str
) -> DataFrame:
    """Compute `count_fields` per group. Empty objects are counted under a null path."""
    shapes = messages.groupBy(
        *group_cols, _normalize_json_values(col(column)).alias("shape")
    ).count()
    fields_udf = arrow_udf(
        _extract_fields_batch, "array<struct<path: string, json_type: string>>"
    )
    fields = shapes.select(*group_cols, "count", inline_outer(fields_udf("shape")))
    return fields.groupBy(*group_cols, "path", "json_type").agg(
        F.sum("count").alias("n_messages")
    )


def _normalize_json_values(json_text: Column) -> Column:
    """Replace each JSON string value with an empty string and each digit run in a number with 0."""
    without_strings = regexp_replace(json_text, _NEXT_STRING_VALUE_PATTERN, '$1""')
    return regexp_replace(without_strings, _NEXT_DIGITS_PATTERN, r"$1\0")


def _extract_fields_batch(shapes: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_fields(json.loads(shape)) for shape in shapes.to_pylist()],
        _FIELD_LIST_TYPE,
    )


def _extract_fields(message: dict) -> list[tuple[bytes, str]]:
    fields = set()
    stack = list(message.items())
    while stack:
        path, value = stack.pop()
        # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
        fields.add((path.encode(errors="replace"), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return sorted(fields)
