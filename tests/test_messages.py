"""Tests for strict JSON classification, typed parsing and schema inference. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from feedpulse.operators import messages, schema_inference
from tests import datasets, plain
from tests.support import assert_same_rows, frame, collect_sorted_rows, texts

KEYS = st.sampled_from(["limit", "id", "a1", 'q":', "é", "\\"])
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a1":\\,{ é', max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(KEYS, inner, max_size=3),
    max_leaves=5,
)
OBJECTS = st.dictionaries(KEYS, VALUES, max_size=3)


@st.composite
def damaged_lines(draw) -> str:
    line = json.dumps(draw(OBJECTS | VALUES))
    start = draw(st.integers(0, len(line)))
    patch = draw(
        st.sampled_from(["", "", " ", ",", "]", "}", '"', "'", "0", "\t", ",1]", "\\"])
    )
    return line[:start] + patch + line[start + draw(st.integers(0, 1)) :]


def extract_fields(value, path: str) -> set[tuple[str, str]]:
    json_types = {"dict": "object", "list": "array", "str": "string", "bool": "boolean"}
    json_types |= {"int": "integer", "float": "float", "NoneType": "null"}
    fields = {(path[1:], json_types[type(value).__name__])} if path else set()
    if isinstance(value, dict):
        fields = fields.union(
            *(extract_fields(member, f"{path}.{key}") for key, member in value.items())
        )
    if isinstance(value, list):
        fields = fields.union(
            *(extract_fields(element, f"{path}[]") for element in value)
        )
    return fields


def assert_kinds(spark, lines: list[str]) -> None:
    result = messages.classify(texts(spark, lines, "message")).select("message", "kind")
    assert_same_rows(result, [(line, plain.classify_line(line)) for line in lines])


def test_classify_accepts_only_strict_json(spark):
    lenient_forms = [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":+1}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ]
    extra_data = [
        "1 2",
        "1,2",
        "1],[2",
        '1,"x":2',
        "{}\x0c",
        "{}\x00",
        "{} //c",
        "\ufeff{}",
        "{},",
    ]
    valid = [
        '{"a":1,"a":2}',
        '{"limit":{"a":1,"a":2}}',
        '{"a":1e999}',
        '{"a":"\\ud83d"}',
        "\r\n{}",
    ]
    assert_kinds(spark, datasets.EDGE_CASE_LINES + lenient_forms + extra_data + valid)


@given(st.lists(damaged_lines(), min_size=50, max_size=50))
def test_classify_matches_strict_parser_on_fuzzed_lines(spark, lines):
    assert_kinds(spark, lines)


def test_valid_json_exceeding_parser_limits_is_accepted_and_parsed(spark):
    nested = '[{"a":' * 600 + "null" + "}]" * 600
    number = "1" * 1001
    members = [f'"n":{number}', f'"n": {nested}', f'"{"k" * 50_001}" :-0.5e+3']
    valid = [f'{{{member},"id":7,"text":"limit: {number}]"}}' for member in members]
    notices = [f'{{{member},"limit":1}}' for member in members]
    malformed = ["01", "1 2", '"\t"', '"\\x"', "[}", "", "tru", "{1:2}", "0]", "\f0"]
    assert_kinds(
        spark,
        [
            *valid,
            *notices,
            nested,
            number,
            *(f"[{number},{value}]" for value in malformed),
        ],
    )
    objects = texts(spark, valid, "message")
    assert (
        collect_sorted_rows(messages.parse_json_fields(objects).select("id", "text"))
        == [(7, f"limit: {number}]")] * 3
    )
    assert schema_inference.count_fields(objects).count() == 1205


def test_parses_array_with_duplicate_key_in_one_element(spark):
    line = '{"e":{"tags":[{"text":"A","i":1,"i":2},7,{"text":"B"},{"text":7}]}}'
    schema = "e struct<tags: array<struct<text: string>>>"
    parsed = messages.parse_json_fields(
        texts(spark, [line, '{"e":{"tags":{}}}'], "message"), fields=schema
    )
    tags = parsed.select("row_id", "e.tags.text")
    assert collect_sorted_rows(tags) == [(0, ["A", None, "B", None]), (1, None)]


def test_payloads_must_be_valid_utf8(spark):
    # A truncated sequence, an overlong encoding, a lone surrogate and a code point above U+10FFFF.
    invalid_utf8 = [b"\xc3", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    payloads = [
        b'{"a":"%s"}' % value for value in [*invalid_utf8, "\ufffd😀".encode()]
    ] + [None]
    rows = [
        {"msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    classified = messages.classify_records(frame(spark, "topic_log", rows))
    kinds = [
        kind for _, kind in collect_sorted_rows(classified.select("msg_offset", "kind"))
    ]
    assert kinds == ["malformed"] * 4 + ["kept", "malformed"]


def test_strict_mode_fails_on_malformed_input_only(spark):
    assert (
        len(
            messages.classify(
                texts(spark, ["{}", "false"]), "text", strict=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(SparkRuntimeException, match="Malformed message: {bad"):
        messages.classify(texts(spark, ["{}", "{bad"]), "text", strict=True).collect()


def test_values_are_never_coerced(spark):
    lines = [
        '{"n":-9223372036854775808,"x":2,"b":true,"s":"\\u00e9","l":[[1,"2"],3],"a b":{"n":1}}',
        '{"n":"7","x":"2.5","b":1,"s":7,"l":{},"a b":[{"n":1}]}',
        '{"n":7.0,"x":2.5e0,"B":true,"s":"first","s":"last","l":null,"a b":{"n":true}}',
    ]
    schema = "n long, x double, b boolean, s string, l array<array<long>>, `a b` struct<n: long>"
    parsed = messages.parse_json_fields(
        texts(spark, lines, "message"), fields=schema
    ).drop("message")
    assert collect_sorted_rows(parsed) == [
        (0, -(2**63), 2.0, True, "é", [[1, None], None], {"n": 1}),
        (1, None, None, None, None, None, None),
        (2, None, 2.5, None, "last", None, {"n": None}),
    ]


def test_rejects_types_unsupported_by_json(spark):
    with pytest.raises(ValueError, match="no values of type date"):
        messages.parse_json_fields(texts(spark, ["{}"], "message"), fields="day date")


@given(st.lists(OBJECTS, min_size=30, max_size=30))
def test_counts_every_field_of_arbitrary_objects(spark, objects):
    lines = [
        json.dumps(obj, indent=index % 2 or None) for index, obj in enumerate(objects)
    ]
    fields = [field for obj in objects for field in extract_fields(obj, "")]
    counts = schema_inference.count_fields(texts(spark, lines, "message"))
    assert_same_rows(counts, [(*field, fields.count(field)) for field in set(fields)])


def test_schema_drift_reports_all_fields_removed_for_batch_of_empty_objects(spark):
    batches = texts(
        spark, ['{"a":1}', "{}", '{"a":1.5,"b":null}', '{"a":2.5}'], "message"
    )
    assert collect_sorted_rows(
        schema_inference.detect_schema_drift(batches, "row_id")
    ) == [
        (0, "a", "integer", "added"),
        (1, "a", "integer", "removed"),
        (2, "a", "float", "added"),
    ]


def test_large_deeply_nested_messages_are_not_truncated(spark):
    text = '日"本 1' * 25_000
    nested = json.loads("[" * 200 + "]" * 200)
    line = json.dumps({"numbers": list(range(20_000)), "deep": nested, "text": text})
    classified = messages.classify(texts(spark, [line], "message"))
    assert collect_sorted_rows(
        messages.parse_json_fields(classified).select("kind", "text")
    ) == [("kept", text)]
    expected = [(*field, 1) for field in extract_fields(json.loads(line), "")]
    assert_same_rows(schema_inference.count_fields(classified), expected)
