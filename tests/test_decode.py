"""The decoder against the same rules in plain Python. All payloads are made up for the tests."""

import decimal
import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantVal

from millrace.operators import plain_json
from millrace.operators.decode import decode, may_contain_any, select_valid_records
from millrace.operators.shapes import profile_field_types
from millrace.plans.session import create_job_session
from millrace.schema import TYPE_TOKENS, parse_schema
from tests.compare import assert_rows, get_physical_plan
from tests.odd_payloads import JSON_VALUES, wrap_record, generate_mutations
from tests.plain_decoder import decode_payload, get_json_type, parse_record

SCORE_SCHEMA = {"name": "string", "age": "int", "score": "array<int>"}
SCORE_RECORD = '{"name":"ann","age":12,"score":[1,20]}'
MIXED_SCHEMA = {
    "name": "string",
    "paid": "decimal(6,2)",
    "tags": "map<string, string>",
    "any": "object",
}
MIXED_RECORD = (
    r'{"name":"b\"o","paid":10.25,"tags":{"a":1.50,"b":["x"]},"any":[2,{"k":null}]}'
)
SCALARS_SCHEMA = dict(
    l="long", f="float", d="double", b="boolean", n="null", y="date", t="timestamp"
)
SCALARS_RECORD = '{"l": "-10", "f":1.5,"d":"0.1","b":"true","n":[0],"y":"2020-02-29","t":"2001-10-30 21:00:10"}'
NESTED_SCHEMA = dict(
    a="array<string>",
    i="map<string, int>",
    o="map<string, object>",
    m="array<map<string, string>>",
)
NESTED_RECORD = (
    '{"a":["e",10,null],"i":{"e":1,"e0":null},"o":{"1":[1]},"m":[{"e":"0"}, null]}'
)


def _unwrap_number(members):
    return json.loads(members["$number"]) if list(members) == ["$number"] else members


def _normalize_value(value):
    if isinstance(value, VariantVal):
        # PySpark renders variant numbers in the current decimal context, which has only 28 digits.
        with decimal.localcontext(prec=38):
            return json.loads(value.toJson(), object_hook=_unwrap_number)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    return value


def _create_payload_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


def _assert_matches_reference_decoder(spark, payloads, schema):
    mismatches = []
    for row in decode(
        _create_payload_df(spark, payloads), parse_schema(schema)
    ).collect():
        actual = (
            _normalize_value(dict(zip(schema, row.record))),
            row.reason,
            row.field,
        )
        if actual != (expected := decode_payload(row.payload, schema)):
            mismatches.append((row.payload, actual, expected))
    assert mismatches == []


@pytest.mark.parametrize(
    "token", [*TYPE_TOKENS, "decimal(10,2)", "decimal(2,2)", "decimal(30,0)"]
)
def test_coercion_matches_reference_for_all_types(spark, token):
    payloads = ['{"w":1}', *(f'{{"v":{value}}}' for value in JSON_VALUES)]
    for session in (spark, create_job_session(spark)):
        _assert_matches_reference_decoder(session, payloads, {"v": token})


@pytest.mark.parametrize(
    "schema, record",
    [
        (SCORE_SCHEMA, SCORE_RECORD),
        (MIXED_SCHEMA, MIXED_RECORD),
        (SCALARS_SCHEMA, SCALARS_RECORD),
        (NESTED_SCHEMA, NESTED_RECORD),
    ],
)
def test_payload_must_be_single_json_object(spark, schema, record):
    _assert_matches_reference_decoder(
        spark, wrap_record(record) + generate_mutations(record, 4000), schema
    )


def test_duplicate_keys_use_last_value(spark):
    values = ["1", "null", '"x"', "[2]", '["x"]', "2.5"]
    payloads = [
        f'{{"name":"a","age":1,"score":[],"{field}":{first},"{field}":{last}}}'
        for field in SCORE_SCHEMA
        for first in values
        for last in values
    ]
    _assert_matches_reference_decoder(spark, payloads, SCORE_SCHEMA)


def test_field_names_are_case_sensitive_and_allow_special_characters(spark):
    names = [
        "name",
        "Name",
        "a.b",
        "a`b",
        "it's",
        'q"',
        "${x}",
        "back\\",
        "名",
        "~",
        "end",
        "",
    ]
    schema = dict.fromkeys(names, "int")
    int_record = dict(zip(names, range(len(names))))
    float_record = {name: number + 0.5 for name, number in int_record.items()}
    payloads = [json.dumps(int_record), json.dumps(float_record), '{"NAME":1}']
    _assert_matches_reference_decoder(spark, payloads, schema)


def test_large_values_are_not_truncated(spark):
    record = {"name": 'x"\\' * 100_000, "age": 1.5, "score": list(range(50_000))}
    _assert_matches_reference_decoder(spark, [json.dumps(record)], SCORE_SCHEMA)


def test_unselected_fields_are_still_validated(spark):
    messages_df = _create_payload_df(
        spark, [SCORE_RECORD, '{"name":"bob","age":"old","score":[]}']
    )
    names_df = select_valid_records(messages_df, parse_schema(SCORE_SCHEMA)).select(
        "name"
    )
    assert [row.name for row in names_df.collect()] == ["ann"]


def test_nullable_fields_distinguish_missing_from_empty(spark):
    schema = StructType.fromDDL("name STRING, day DATE, score ARRAY<INT>")
    payloads = [
        "{}",
        '{"name":"","score":[]}',
        '{"name":"null","day":"2024-02-29","score":[1]}',
        '{"name":"ann","name":null,"day":null,"score":null}',
    ]
    expected = [
        (None,) * 3,
        ("", None, []),
        ("null", date(2024, 2, 29), [1]),
        (None,) * 3,
    ]
    assert_rows(
        select_valid_records(_create_payload_df(spark, payloads), schema), expected
    )


def test_standard_encoder_output_uses_fast_path(spark):
    record = {"score": [1, None], "extra": {"name": [1.5]}, "age": -3, "name": 'é "q"'}
    payloads = [
        SCORE_RECORD,
        json.dumps(record),
        json.dumps(record, separators=(",", ":")),
    ]
    is_plain = plain_json.is_plain(
        plain_json.extract_fields("payload", parse_schema(SCORE_SCHEMA))
    )
    assert _create_payload_df(spark, payloads).filter(is_plain).count() == len(payloads)
    _assert_matches_reference_decoder(spark, payloads, SCORE_SCHEMA)


def test_plan_parses_payload_once_and_prunes_unused_conversions(spark):
    records_df = select_valid_records(
        _create_payload_df(spark, [MIXED_RECORD]), parse_schema(MIXED_SCHEMA)
    )
    plan = get_physical_plan(
        records_df.filter("paid > 1 AND name <> ''").select("name", "paid")
    )
    assert plan.count("split(regexp_replace(payload") == 1
    assert "_value_1" in plan and "_value_2" not in plan and "Python" not in plan


def test_prefilter_keeps_unicode_escaped_matches(spark):
    payloads = ['{"action":"pay"}', '{"action":"p\\u0061y"}', '{"action":"open"}']
    filtered_df = _create_payload_df(spark, payloads).filter(may_contain_any(["pay"]))
    assert [row.payload for row in filtered_df.collect()] == payloads[:2]


def test_field_type_profile_matches_reference(spark):
    payloads = [f'{{"v":{value},"\\u0077":0}}' for value in JSON_VALUES]
    payloads += [
        *wrap_record(MIXED_RECORD),
        *generate_mutations(MIXED_RECORD, 2000),
        '{"v":1,"v":"again"}',
    ]
    expected = Counter(
        (field, get_json_type(value))
        for payload in payloads
        for field, value in (parse_record(payload) or {}).items()
    )
    messages_df = spark.createDataFrame(
        enumerate(payloads), "message_id long, payload string"
    )
    duplicated_df = messages_df.union(messages_df).withColumn(
        "arrived_at", F.col("message_id")
    )
    actual = {
        (row.field, row.kind): row.messages
        for row in profile_field_types(duplicated_df, []).collect()
    }
    assert actual == expected


def test_undeclared_fields_allow_any_size_and_depth(spark):
    def nest_deeply(inner):
        return '[{"k]":' * 550 + inner + "}]" * 550

    expected_reasons = {"1" * 1200: None, nest_deeply('1.5, "x" : [true, "\\""]'): None}
    expected_reasons |= {
        nest_deeply(invalid): "malformed" for invalid in ("1,", "[1}", "01", "{[]:1}")
    }
    for colon in (":", " :"):
        payloads = [
            f'{{"extra"{colon}{extra},{SCORE_RECORD[1:]}' for extra in expected_reasons
        ]
        decoded = decode(
            _create_payload_df(spark, payloads), parse_schema(SCORE_SCHEMA)
        ).collect()
        assert [row.reason for row in decoded] == list(expected_reasons.values())
        assert decoded[0].record == decoded[1].record == ("ann", 12, [1, 20])


def test_integer_coercion_truncates_without_rounding(spark):
    numbers = [
        "0.99999999999999999999e0",
        "-19.99999999999999999999999e-1",
        "0.0012e3",
        "1e19",
    ]
    _assert_matches_reference_decoder(
        spark, [f'{{"v":{number}}}' for number in numbers], {"v": "long"}
    )
