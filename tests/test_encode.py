"""Tests for conforming results to a sink schema and encoding them as JSON."""

import json

import pytest

from millrace.operators.decode import select_valid_records
from millrace.operators.encode import conform_to_schema, encode, parse_encoded
from millrace.schema import TYPE_TOKENS, parse_schema

SAMPLE_VALUES = {
    "string": 'a "b" \\ \n 练 😀',
    "int": -7,
    "long": 9007199254740993,
    "float": 1.5,
    "double": 0.1,
    "boolean": True,
    "object": {"x": [1, None, {"y": "z"}]},
    "date": "2020-01-02",
    "timestamp": "2025-03-30 02:30:00",
    "array<int>": [1, None],
    "array<string>": ["a", "", None],
    "map<string, string>": {"k": "v", "none": None},
    "map<string, int>": {"k": 1},
    "map<string, object>": {"k": {"y": 1}, "z": 2},
    "array<map<string, string>>": [{"k": "v"}, {}],
}


def _encode_record(
    spark, select_list: str, schema: dict, nulls_as_zero: bool = False
) -> str:
    df = conform_to_schema(
        spark.sql(f"SELECT {select_list}"), parse_schema(schema), nulls_as_zero
    )
    return encode(df).first().value


def test_all_types_round_trip(spark):
    schema = parse_schema({token: token for token in TYPE_TOKENS})
    messages_df = spark.createDataFrame(
        [(json.dumps({**SAMPLE_VALUES, "null": 1}),)], "payload string"
    )
    [row] = encode(
        conform_to_schema(select_valid_records(messages_df, schema), schema)
    ).collect()
    assert json.loads(row.value) == SAMPLE_VALUES


def test_output_matches_sink_schema_fields_order_and_types(spark):
    select_list = (
        "1 AS a, '2' AS b, 3 AS unwanted, array(4) AS c, 5000000000 AS d, 6 AS A"
    )
    schema = {"c": "string", "b": "long", "A": "int", "a": "string", "d": "int"}
    assert (
        _encode_record(spark, select_list, schema) == '{"c":"[4]","b":2,"A":6,"a":"1"}'
    )


def test_nulls_are_omitted_or_zero_filled(spark):
    schema = {
        token: token for token in ("int", "long", "double", "boolean", "string", "date")
    }
    select_list = ", ".join(f"NULL AS {name}" for name in schema)
    assert _encode_record(spark, select_list, schema) == "{}"
    assert (
        _encode_record(spark, select_list, schema, True)
        == '{"int":0,"long":0,"double":0.0,"boolean":false}'
    )


@pytest.mark.parametrize("nulls_as_zero", [False, True])
def test_non_finite_numbers_are_omitted(spark, nulls_as_zero):
    select_list = "double('NaN') AS a, float('-Infinity') AS b, 1e300 AS c"
    assert (
        _encode_record(
            spark, select_list, dict(a="double", b="float", c="float"), nulls_as_zero
        )
        == "{}"
    )


def test_sink_field_names_are_case_sensitive(spark):
    with pytest.raises(ValueError, match="Name"):
        _encode_record(spark, "1 AS name", {"Name": "int"})


@pytest.mark.parametrize("colon", [":", " : "])
def test_object_fields_preserve_numeric_precision(spark, colon):
    numbers = f'[{"1234567" * 6}1,9007199254740993e0,1e400,-1e-400,"1e400",2.5]'
    record = (
        f'{{"a":{numbers},"m":{{"k":{numbers}}},"b":1E+999,"d":1.2345678901234567E300}}'
    )
    schema = parse_schema(
        dict(a="object", m="map<string, object>", b="object", d="double")
    )
    messages_df = spark.createDataFrame(
        [(record.replace(":", colon),)], "payload string"
    )
    encoded_df = encode(
        conform_to_schema(select_valid_records(messages_df, schema), schema)
    )
    assert (
        encoded_df.first().value
        == encode(parse_encoded(encoded_df, schema)).first().value
        == record
    )
