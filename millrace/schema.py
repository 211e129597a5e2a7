"""Record schemas: JSON objects that map field names to type tokens.

A job declares one schema for its source and one for its sink, for example
``{"name": "string", "age": "int", "score": "array<int>"}``. Tokens are case-insensitive,
but whitespace is significant.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

# Maps each fixed type token to its Spark type.
TYPE_TOKENS: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "null": NullType(),
    "object": VariantType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "array<int>": ArrayType(IntegerType()),
    "array<string>": ArrayType(StringType()),
    "map<string, string>": MapType(StringType(), StringType()),
    "map<string, int>": MapType(StringType(), IntegerType()),
    "map<string, object>": MapType(StringType(), VariantType()),
    "array<map<string, string>>": ArrayType(MapType(StringType(), StringType())),
}

# Fields of these types may be missing or null in a valid record; all others are required.
OPTIONAL_TOKENS = frozenset({"null", "map<string, string>"})

_DECIMAL_TOKEN = re.compile(r"decimal\(([0-9]{1,2}),([0-9]{1,2})\)")
_MAX_PRECISION = 38


class SchemaError(ValueError):
    """Raised when a schema is not a non-empty JSON object of known type tokens."""


def parse_type_token(token: str) -> DataType:
    """Parse a type token into its Spark type."""
    normalized = token.lower()
    if normalized in TYPE_TOKENS:
        return TYPE_TOKENS[normalized]
    if decimal_match := _DECIMAL_TOKEN.fullmatch(normalized):
        precision, scale = map(int, decimal_match.groups())
        if 1 <= precision <= _MAX_PRECISION and scale <= precision:
            return DecimalType(precision, scale)
    raise SchemaError(f"unknown type token {token!r}")


def parse_schema(schema: str | Mapping[str, str] | None) -> StructType:
    """Parse a schema into a StructType, keeping field order. Required fields are non-nullable."""
    if isinstance(schema, str):
        try:
            schema = json.loads(schema)
        except json.JSONDecodeError as error:
            raise SchemaError(f"schema is not JSON: {error}") from error
    if not isinstance(schema, Mapping) or not schema:
        raise SchemaError("schema must be a non-empty JSON object")
    fields = []
    for name, token in schema.items():
        if not isinstance(token, str):
            raise SchemaError(f"the type of field {name!r} must be a text")
        fields.append(
            StructField(name, parse_type_token(token), token.lower() in OPTIONAL_TOKENS)
        )
    return StructType(fields)
