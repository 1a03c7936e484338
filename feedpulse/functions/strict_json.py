"""Strict JSON validation and typed field extraction.

By default, Spark's JSON functions accept single quotes, ignore content after the first value and
coerce numbers to strings. Feeds need strict parsing so malformed messages can be quarantined.

The validators take and return SQL expressions. Spark's parser also rejects valid JSON with 1,000
nesting levels, a 1,000-digit number or a 50,000-character key. Only such inputs use a slower
fallback.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_validate_utf8
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from feedpulse.functions.expressions import bind_expressions, quoted, sql_string

# Takes a DDL schema and returns SQL that parses one value of a JSON document with that schema.
_Parse = Callable[[str], str]

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Sizes safely below the parser's limits on number length and nesting depth, and on key length.
_SAFE_SIZE = 400
_SAFE_KEY_LENGTH = 10_000

# RFC 8259 grammar. Flat containers are matched after strings are replaced by "" and other values by 0.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_VALUE = rf'{_WHITESPACE}(?:0|""){_WHITESPACE}'
_MEMBER = rf'{_WHITESPACE}""{_WHITESPACE}:{_VALUE}'
_FLAT_CONTAINER = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_WHITESPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}"


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(payload)


def is_json(text: str) -> str:
    """Return SQL that checks whether `text` is exactly one RFC 8259 JSON value; false for null.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel is
    parsed as the second element only if the text contains one value and nothing else.
    """
    sentinel = f"string(xxhash64({text}))"
    elements = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_OPTIONS})"
    fallback_check = f"if(octet_length({text}) > {2 * _SAFE_SIZE}, {_is_valid_by_reduction(text)}, false)"
    return f"(get({elements}, 1) <=> {sentinel} OR {fallback_check})"


def is_object(json_text: str) -> str:
    """Return SQL that checks whether valid JSON text is an object."""
    return rf"(startswith({json_text}, '{{') OR {json_text} RLIKE r'\A\s+\{{')"


def has_key(object_text: str, key: str) -> str:
    """Return SQL that checks whether a valid JSON object has the top-level `key`, with any value.

    `key` is not escaped, so it must be a plain word.
    """
    # Only parse the keys if the text contains the key literally or could encode it with Unicode escapes.
    may_contain_key = (
        rf"""contains({object_text}, '"{key}"') OR contains({object_text}, r'\u')"""
    )
    keys = f"json_object_keys({_truncate_to_parser_limits(object_text)})"
    return f"(({may_contain_key}) AND array_contains({keys}, '{key}'))"


def extract_integer(object_text: str, *path: str) -> str:
    """Return SQL for the 64-bit integer at `path`, using the last duplicate key at each level."""
    # Both parses must agree: a typed parse keeps an earlier object if the last value is not an
    # object, and a raw parse strips the quotes from strings.
    ddl, raw = "bigint", "document"
    for outer, inner in zip(path, reversed(path)):
        ddl = f"struct<{quoted(inner)}: {ddl}>"
        raw = f"from_json({raw}, '{quoted(outer)} string').{quoted(outer)}"
    typed = ".".join([_read("document", DataType.fromDDL(ddl)), *map(quoted, path)])
    bindings = {"document": _truncate_to_parser_limits(object_text), "number": typed}
    return bind_expressions(
        bindings, f"if(try_cast({raw} AS bigint) = number, number, NULL)"
    )


def read_fields(column: str, ddl: str, variant: str | None = None) -> Column:
    """Parse the fields declared in `ddl` from the valid JSON objects in `column`.

    Missing, null or type-mismatched values become null without affecting other fields. There is no
    type coercion: `"7"` and `7.0` are not bigints, and `7` is not a string. Supported types are
    bigint, double, boolean, string, variant, and structs and arrays of those. The text is not
    required for rows where the `variant` column already holds the parsed object.
    """
    text = _truncate_to_parser_limits(quoted(column))
    schema = StructType.fromDDL(ddl)
    return expr(_read(text, schema, variant and quoted(variant)))


def _is_valid_by_reduction(text: str) -> str:
    """Return SQL that repeatedly replaces flat containers with 0 and checks that one value remains."""
    container_regex = sql_string(_FLAT_CONTAINER)
    value_regex = sql_string(rf"\A{_VALUE}\z")
    masked_text = f"""regexp_replace({text}, {sql_string(_STRING)}, '""')"""
    reduce_step = f"""CASE WHEN rest RLIKE {container_regex} THEN regexp_replace(rest, {container_regex}, '0')
        WHEN rest RLIKE {value_regex} THEN '0' END"""
    reduced = f"aggregate(sequence(0, length(outline) DIV 2), outline, (rest, turn) -> {reduce_step})"
    normalized = f"regexp_replace({masked_text}, {sql_string(_SCALAR)}, '0')"
    return bind_expressions({"outline": normalized}, f"{reduced} <=> '0'")


def _truncate_to_parser_limits(object_text: str) -> str:
    """Return SQL that truncates a valid JSON object if it exceeds the parser's limits.

    String values and 64-bit integers are not altered.
    """
    token_regex = sql_string(rf'{_STRING}(?:{_WHITESPACE}:)?|[\[\]{{}}]|[^"\[\]{{}}]++')
    truncated_token = rf"""CASE WHEN NOT startswith(token, '"')
            THEN regexp_replace(token, r'(\d{{{_SAFE_SIZE // 2}}})\d+', '$1')
        WHEN endswith(token, ':') AND length(token) > {_SAFE_KEY_LENGTH} THEN '"":'
        ELSE token END"""
    outer_depth = "seen.depth - int(token IN (']', '}'))"
    next_output = f"if({outer_depth} > {_SAFE_SIZE}, seen.kept, concat(seen.kept, {truncated_token}))"
    truncated_json = f"""aggregate(
        regexp_extract_all({object_text}, {token_regex}, 0), named_struct('depth', 0, 'kept', ''),
        (seen, token) -> named_struct(
            'depth', {outer_depth} + int(token IN ('[', '{{')), 'kept', {next_output})).kept"""
    is_long = f"octet_length({object_text}) > {2 * _SAFE_SIZE}"
    return f"if({is_long} AND json_object_keys({object_text}) IS NULL, {truncated_json}, {object_text})"


def _read(text: str, schema: StructType, variant: str | None = None) -> str:
    def parse_as(ddl: str) -> str:
        return f"from_json({text}, {sql_string(ddl)})"

    untyped = parse_as(_to_variant_schema(schema))
    if variant:
        untyped = f"if({variant} IS NULL, {untyped}, try_cast({variant} AS {_to_variant_schema(schema)}))"
    return bind_expressions(
        {"untyped": untyped}, _cast_variant("untyped", schema, parse_as)
    )


def _to_variant_schema(data_type: DataType) -> str:
    """Return DDL with the same struct nesting and variant leaves, which preserve JSON types."""
    if not isinstance(data_type, StructType):
        return "variant"
    return f"struct<{', '.join(f'{quoted(f.name)}: {_to_variant_schema(f.dataType)}' for f in data_type)}>"


def _cast_variant(
    value: str, data_type: DataType, parse_as: _Parse | None = None
) -> str:
    """Return SQL that strictly casts `value` to `data_type`.

    `parse_as` reparses the same value from the JSON text with a different schema.
    """
    type_name = data_type.simpleString()
    match data_type:
        case StructType():
            fields = []
            for field in data_type:
                key = quoted(field.name)
                field_value = _cast_variant(
                    f"{value}.{key}",
                    field.dataType,
                    parse_as and _nested_parser(parse_as, key),
                )
                fields.append(f"{sql_string(field.name)}, {field_value}")
            return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
        case ArrayType(elementType=element_type):
            element = _cast_variant(
                f"try_cast(element AS {_to_variant_schema(element_type)})", element_type
            )
            from_variant = (
                f"transform(try_cast({value} AS array<variant>), element -> {element})"
            )
            if not (parse_as and isinstance(element_type, StructType)):
                return from_variant
            # Variants reject duplicate keys at any depth, so fall back to parsing each element from text.
            element = (
                f"if(startswith(element, '{{'), {_read('element', element_type)}, NULL)"
            )
            from_text = f"transform({parse_as('array<string>')}, element -> {element})"
            return f"coalesce({from_variant}, {from_text})"
        case LongType() | StringType() | BooleanType():
            return f"if(schema_of_variant({value}) = '{type_name.upper()}', {value}::{type_name}, NULL)"
        case DoubleType():
            is_number = f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
            return f"if({is_number}, {value}::double, NULL)"
        case VariantType():
            return value
    raise ValueError(f"JSON has no values of type {type_name}")


def _nested_parser(parse_as: _Parse, key: str) -> _Parse:
    return lambda ddl: f"{parse_as(f'struct<{key}: {ddl}>')}.{key}"
