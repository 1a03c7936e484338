"""Classify raw messages and parse the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from feedpulse import schemas
from feedpulse.functions.expressions import bind_expressions, quoted, expand_struct
from feedpulse.functions.strict_json import (
    has_key,
    is_json,
    is_object,
    extract_integer,
    read_fields,
)

KEPT = "kept"
NOTICE = "notice"
MALFORMED = "malformed"
NON_OBJECT = "non_object"
REJECT_KINDS = (MALFORMED, NON_OBJECT)

# Top-level key of a rate-limit notice, which the feed sends when it has withheld posts.
NOTICE_KEY = "limit"

# Top-level key of a deletion request. Its `status.id` identifies the post to delete.
DELETION_KEY = "delete"


def classify(df: DataFrame, column: str = "message", strict: bool = False) -> DataFrame:
    """Add the `kind` of the message in `column`: `MALFORMED`, `NON_OBJECT`, `NOTICE` or `KEPT`.

    If `strict`, malformed text fails the job.
    """
    return _with_kind(df, quoted(column), strict)


def classify_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add the `kind` of each record's payload. Null or invalid UTF-8 payloads are malformed."""
    return _with_kind(records, "try_validate_utf8(payload)", strict)


def is_valid_message() -> Column:
    """Check whether a classified row is a JSON object other than a rate-limit notice."""
    return col("kind") == KEPT


def is_rejected() -> Column:
    """Check whether a classified row is malformed or not a JSON object."""
    return col("kind").isin(*REJECT_KINDS)


def rejects(classified_df: DataFrame) -> DataFrame:
    """Return the rows that are not JSON objects, with `kind` renamed to `reason`."""
    return classified_df.filter(is_rejected()).withColumnRenamed("kind", "reason")


def parse_json_fields(
    df: DataFrame, column: str = "message", fields: str = schemas.MESSAGE_FIELDS
) -> DataFrame:
    """Parse the JSON objects in `column` and add a typed column for each of `fields`."""
    return expand_struct(df, read_fields(column, fields))


def parse_records(
    records: DataFrame, fields: str = schemas.MESSAGE_FIELDS
) -> DataFrame:
    """Classify records, and add `message` and typed `fields` to those containing a JSON object.

    Only rejected rows keep their `payload`, to avoid storing the same content twice.
    """
    payload = col("payload")
    content_columns = {
        "message": when(~is_rejected(), payload.cast("string")),
        "payload": when(is_rejected(), payload),
    }
    return parse_json_fields(
        classify_records(records).withColumns(content_columns), fields=fields
    )


def mark_deletions(parsed_df: DataFrame) -> DataFrame:
    """Add an `is_deletion` flag and, if the `message` specifies one, the `deleted_id`."""
    is_deletion_sql = f"{has_key('message', DELETION_KEY)} <=> true"
    deleted_id_sql = extract_integer("message", DELETION_KEY, "status", "id")
    fields = f"named_struct('is_deletion', asks, 'deleted_id', if(asks, {deleted_id_sql}, NULL))"
    return expand_struct(
        parsed_df, expr(bind_expressions({"asks": is_deletion_sql}, fields))
    )


def volume_aggregates(payload_col: str = "payload") -> list[Column]:
    """Return the `n_messages` and `n_bytes` aggregates. Null payloads count as 0 bytes."""
    n_bytes = coalesce(F.sum(octet_length(payload_col)), lit(0))
    return [count("*").alias("n_messages"), n_bytes.alias("n_bytes")]


def outcome_aggregates() -> list[Column]:
    """Return the `n_kept`, `n_notices` and `n_rejects` aggregates, which sum to the row count."""
    return [
        count_if(is_valid_message()).alias("n_kept"),
        count_if(col("kind") == NOTICE).alias("n_notices"),
        count_if(is_rejected()).alias("n_rejects"),
    ]


def _with_kind(df: DataFrame, text_sql: str, strict: bool) -> DataFrame:
    error_sql = "raise_error(concat_ws(' ', 'Malformed message:', candidate))"
    kind_sql = f"""CASE WHEN NOT {is_json("candidate")} THEN {error_sql if strict else repr(MALFORMED)}
        WHEN NOT {is_object("candidate")} THEN '{NON_OBJECT}'
        WHEN {has_key("candidate", NOTICE_KEY)} THEN '{NOTICE}' ELSE '{KEPT}' END"""
    return expand_struct(
        df,
        struct(expr(bind_expressions({"candidate": text_sql}, kind_sql)).alias("kind")),
    )
