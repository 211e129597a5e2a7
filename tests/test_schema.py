"""Test parsing of schema definitions and their type tokens."""

import pytest

from millrace.schema import SchemaError, parse_schema


def test_preserves_field_order_and_ignores_type_token_case():
    schema = parse_schema(
        '{"z": "LONG", "a": "Array<Int>", "m": "Decimal(10,2)", "o": "object"}'
    )
    assert (
        schema.simpleString()
        == "struct<z:bigint,a:array<int>,m:decimal(10,2),o:variant>"
    )


def test_only_null_and_string_map_types_are_nullable():
    tokens = ["null", "map<string, string>", "map<string, int>", "string", "object"]
    schema = parse_schema({token: token for token in tokens})
    assert [field.name for field in schema if field.nullable] == tokens[:2]


@pytest.mark.parametrize(
    "token",
    [
        "integer",
        " int",
        "map<string,string>",
        "decimal(10, 2)",
        "decimal(39,0)",
        "decimal(2,3)",
        1,
    ],
)
def test_rejects_unknown_type_tokens(token):
    with pytest.raises(SchemaError):
        parse_schema({"field": token})


@pytest.mark.parametrize(
    "text", [None, "", "{}", "[]", '["int"]', '"int"', '{"a": "int"']
)
def test_schema_must_be_non_empty_json_object(text):
    with pytest.raises(SchemaError):
        parse_schema(text)
