"""Fast path for parsing records formatted like typical JSON encoder output.

A record is *plain* if it is valid, every value can be cast losslessly, and its only whitespace
is a space after a colon or comma. Field order and undeclared fields don't matter. A single regex
derived from the schema both validates this and extracts the text of each field. ``from_json``
alone can't do that: it ignores trailing text and loses a value's original representation. Since
the extracted text is already validated, fields that a query doesn't use are never cast.

Functions take and return SQL expression strings.
"""

import json
import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from millrace.operators import exact_numbers
from millrace.operators.marked_json import INTEGER, NUMBER
from millrace.sqltext import let, sql_literal

_UNESCAPED = r'[^"\\\x00-\x1f]*'
STRING_CONTENT = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED})*+'
_STRING = f'"{STRING_CONTENT}"'
_DATE = (
    r"(?:(?!0000)\d{4}-(?!02-29|02-30|0[2469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    r"|\d\d(?:0[48]|[2468][048]|[13579][26])-02-29)"
)
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Maximum nesting depth in a plain record for values with no declared schema.
_MAX_DEPTH = 2
# Control characters must be escaped in JSON, so this never occurs within a field.
_SEPARATOR = "\x1f"
# Opening and closing delimiter patterns for types whose delimiters are stripped before casting.
_DELIMITERS_BY_TYPE = {
    StringType(): ('"', '"'),
    DateType(): ('"', '"'),
    TimestampNTZType(): ('"', '"'),
    ArrayType(IntegerType()): (r"\[", r"\]"),
}


def extract_fields(text: str, schema: StructType) -> str:
    """Extract a string array: a marker for :func:`is_plain`, then the text of each field."""
    groups = [2 * len(schema) + 1, *range(1, 2 * len(schema), 2)]
    replacement = _SEPARATOR.join(f"${group}" for group in groups)
    delimited = f"regexp_replace({text}, {sql_literal(_record_pattern(schema))}, {sql_literal(replacement)})"
    return f"split({delimited}, {sql_literal(_SEPARATOR)})"


def is_plain(extracted: str) -> str:
    """Check whether :func:`extract_fields` matched a plain record; if not, its output is invalid."""
    return f"{extracted}[0] <=> '}}'"


def field_value(extracted: str, index: int, field: StructField) -> str:
    """Return the typed value of a field in a plain record."""
    text = content = f"{extracted}[{index + 1}]"
    if not field.nullable:
        return _cast_text(content, field.dataType)
    if field.dataType in _DELIMITERS_BY_TYPE:
        content = f"substr({text}, 2, length({text}) - 2)"
    return f"IF({text} IN ('', 'null'), NULL, {_cast_text(content, field.dataType)})"


def _cast_text(text: str, data_type: DataType) -> str:
    sql_type = data_type.simpleString()
    parsed = f"from_json({text}, '{sql_type}')"
    match data_type:
        case NullType():
            return "NULL"
        case StringType():
            unescaped = f"""string(try_parse_json(concat('"', {text}, '"')))"""
            return rf"IF(contains({text}, '\\'), {unescaped}, {text})"
        case VariantType():
            return f"try_parse_json({exact_numbers.wrap_numbers(text)})"
        case MapType(valueType=VariantType()):
            lossless_map = (
                f"from_json({exact_numbers.wrap_numbers(text)}, '{sql_type}')"
            )
            return let("sent", lossless_map, _deduplicate_map_keys("sent"))
        case ArrayType(elementType=IntegerType()):
            return (
                f"IF({text} = '', array(), try_cast(split({text}, ',') AS {sql_type}))"
            )
        case ArrayType(elementType=MapType()):
            return f"transform({parsed}, sent -> {_deduplicate_map_keys('sent')})"
        case ArrayType():
            return parsed
        case MapType():
            return let("sent", parsed, _deduplicate_map_keys("sent"))
    return f"try_cast({text} AS {sql_type})"


def _record_pattern(schema: StructType) -> str:
    """Build a regex that fully matches any text but captures its last group only if it is plain.

    Each field has two capture groups. The first keeps its last match, so the last occurrence of a
    duplicate field wins. The second is empty; a backreference to it fails if the field is missing.
    """
    keys = [re.escape(json.dumps(name, ensure_ascii=False)) for name in schema.names]
    members = [
        f"{key}: ?+{_capture_pattern(field)}()" for key, field in zip(keys, schema)
    ]
    members.append(
        f'(?!{"|".join(keys)})"{_UNESCAPED}": ?+{_any_value_pattern(_MAX_DEPTH)}'
    )
    required = "".join(
        rf"\{2 * n}" for n, field in enumerate(schema, 1) if not field.nullable
    )
    return rf"(?s)\A(?:\{{{_items('|'.join(members))}{required}(\}})\z|.*+)"


def _capture_pattern(field: StructField) -> str:
    """Build a regex for a field's value, capturing the part that :func:`field_value` casts."""
    pattern = _value_pattern(field.dataType)
    if field.nullable:
        return f"({pattern}|null)"
    if isinstance(field.dataType, NumericType | BooleanType):
        fraction = r"(?:\.\d++)?+" if isinstance(field.dataType, IntegralType) else ""
        # Accept the value unquoted or as the entire content of a string.
        return rf'(?:(?![-.\w]*")|"(?=[-.\w]*"))({pattern}){fraction}"?+'
    opening, closing = _DELIMITERS_BY_TYPE.get(field.dataType, ("", ""))
    return f"{opening}({pattern.removeprefix(opening).removesuffix(closing)}){closing}"


def _value_pattern(data_type: DataType) -> str:
    """Build a regex for JSON values that can be cast losslessly to ``data_type``."""
    match data_type:
        case StringType():
            return _STRING
        case IntegerType():
            return _integer_pattern(9)
        case LongType():
            return rf"(?:{_integer_pattern(18)}|-?+[1-8]\d{{18}})"
        case FloatType() | DoubleType():
            return _integer_pattern(38) + r"(?:\.\d++)?+"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.\d{{1,{scale}}}+)?+" if scale else ""
            return _integer_pattern(precision - scale) + fraction
        case BooleanType():
            return "(?:true|false)"
        case DateType():
            return f'"{_DATE}"'
        case TimestampNTZType():
            return f'"{_DATE} {_TIME}"'
        case NullType() | VariantType():
            return f"(?!null){_any_value_pattern(_MAX_DEPTH)}"
        case ArrayType(elementType=element_type):
            return _array_pattern(_item_pattern(element_type))
        case MapType(valueType=value_type):
            return _object_pattern(_item_pattern(value_type))
    raise TypeError(f"records can't hold {data_type.simpleString()}")


def _item_pattern(data_type: DataType) -> str:
    """Like :func:`_value_pattern`, but for array elements and map values, which may be null."""
    match data_type:
        case VariantType():
            return _value_pattern(data_type)
        case StringType():
            return f"(?:{_STRING}|(?!-0){INTEGER}|true|false|null)"
    return f"(?:{_value_pattern(data_type)}|null)"


def _integer_pattern(max_digits: int) -> str:
    return rf"-?+(?:[1-9]\d{{0,{max_digits - 1}}}+|0)" if max_digits else "-?+0"


def _any_value_pattern(depth: int) -> str:
    alternatives = [_STRING, NUMBER, "true", "false", "null"]
    if depth:
        alternatives += [
            _array_pattern(_any_value_pattern(depth - 1)),
            _object_pattern(_any_value_pattern(depth - 1)),
        ]
    return f"(?:{'|'.join(alternatives)})"


def _array_pattern(element_pattern: str) -> str:
    return rf"\[{_items(element_pattern)}\]"


def _object_pattern(value_pattern: str) -> str:
    return rf"\{{{_items(f'{_STRING}: ?+{value_pattern}')}\}}"


def _items(item_pattern: str) -> str:
    """Build a regex for comma-separated items. Possessive quantifiers keep matching linear."""
    return rf"(?:(?:{item_pattern})(?:, ?+|(?=[\]}}])))*+(?<![, ])"


def _deduplicate_map_keys(map_expr: str) -> str:
    """Keep the last entry for each map key, since ``from_json`` preserves duplicate keys."""
    keys = f"array_distinct(map_keys({map_expr}))"
    index_from_end = f"int(array_position(reverse(map_keys({map_expr})), key))"
    values = f"transform({keys}, key -> element_at(map_values({map_expr}), -{index_from_end}))"
    return f"IF(size({keys}) < size({map_expr}), map_from_arrays({keys}, {values}), {map_expr})"
