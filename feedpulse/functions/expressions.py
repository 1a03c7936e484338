"""General expression helpers: let bindings, constant lookups and argmin aggregates."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bitwise_not, col, inline, isnull, min_by, when

# Takes a SQL expression for a string key and returns SQL for its value (null if the key is missing).
Lookup = Callable[[str], str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_expressions(bindings: Mapping[str, str], body: str) -> str:
    """Return SQL that evaluates `body` with the named expressions in `bindings` in scope.

    Each binding is evaluated once and may reference earlier ones. Spark does not eliminate common
    subexpressions inside lambdas or conditionals. Aggregating an empty array passes the initial
    value straight to the finish function, which is the cheapest way to bind it to a name.
    """
    for name, expr in reversed(bindings.items()):
        body = f"aggregate(array(), {expr}, (start, _) -> start, {name} -> {body})"
    return body


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, evaluating it once per row.

    With a plain projection, predicate pushdown would duplicate the expression in every downstream
    filter on one of the fields.
    """
    return df.select("*", inline(array(struct)))


def build_constant_lookup(entries: Mapping[str, object], value_type: str) -> Lookup:
    """Build a `Lookup` that embeds `entries` as a constant in the query plan.

    Spark map lookups are linear scans, so the constant is a hash table: an array of small maps,
    bucketed by the CRC32 of the key.
    """
    mask = (1 << len(entries).bit_length()) - 1
    buckets: list[dict] = [{} for _ in range(mask + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) & mask][key] = value
    # Escape "$" so Spark does not apply variable substitution to "${...}".
    buckets_json = json.dumps(buckets, separators=(",", ":")).replace("$", "\\u0024")
    hash_table = (
        f"from_json({sql_string(buckets_json)}, 'array<map<string, {value_type}>>')"
    )
    return lambda key: f"{hash_table}[int(crc32(binary({key})) & {mask})][{key}]"


def asc_sort_keys(name: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for `first_row`."""
    return [isnull(name), col(name)]


def desc_sort_keys(name: str) -> list[Column]:
    """Return descending, nulls-last sort keys for `first_row`. Requires an integer column."""
    return [isnull(name), bitwise_not(name)]


def first_row(
    columns: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Aggregate to a struct of `columns` from the row that sorts first by `order_by`.

    Partial aggregation reduces each group to one row per task before the shuffle, regardless of
    group size.
    """
    return min_by(F.struct(*columns), F.struct(*order_by))


def first_row_where(
    condition: Column, columns: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Return `first_row` over the rows matching `condition`, or null if none match."""
    return min_by(F.struct(*columns), when(condition, F.struct(*order_by)))
