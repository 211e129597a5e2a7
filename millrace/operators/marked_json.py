"""SQL expressions that parse JSON while preserving each value's original type and precision.

``from_json`` coerces any value to text for a string field, which makes ``"[1]"`` look like ``[1]``
and converts decimals through a double. It also ignores content after the first value. To avoid
this, documents are *marked* before parsing: every string, including keys, gets a leading ``~``,
and every number that a parser would reformat becomes a string with a trailing ``~``. The text of
a marked value then identifies its JSON type and keeps all its digits:

    "12" -> ~12      1.50 -> 1.50~      12 -> 12      ["a",2.5] -> ["~a","2.5~"]

All functions take and return SQL text. Arguments called ``value`` are marked values; they are
referenced several times, so they should be columns or bound names.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.sqltext import let, sql_literal

MARK = "~"
INTEGER = r"-?+(?:0|[1-9]\d*+)"
NUMBER = INTEGER + r"(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Matches the start of numbers that a parser would reformat or reject as too long.
_LOSSY_NUMBER_PREFIX = rf"-0|{INTEGER}[.eE]|-?\d{{100}}"
# An unterminated string matches to the end of the input, and a number in key position stays
# unquoted, so marking takes linear time and never makes a malformed document valid.
_TO_MARK = rf'(?s)"({_STRING_CONTENT})"?|(?<![\d-])(?={_LOSSY_NUMBER_PREFIX})({NUMBER})(?!\s*:)'
_MARKED = rf'("){MARK}({_STRING_CONTENT}")|"({NUMBER}){MARK}"'
_BRACED = r"(?s)\A\s*+\{.*\}\s*+\z"
_SURROGATE_PAIR = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
# Spark's parser has a nesting limit of 1000, so anything deeper than this is validated separately.
_MAX_PARSE_DEPTH = 990
_TOO_DEEP_PLACEHOLDER = '"too deep"'
_SEGMENT = rf'(?s)(?:"{_STRING_CONTENT}"?|[^"\[\]{{}}]++)++|.'
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_ITEM = f"{_WHITESPACE}(?:{_STRING}|{INTEGER}|true|false|null){_WHITESPACE}"
_MEMBER = f"{_WHITESPACE}(?!{_TOO_DEEP_PLACEHOLDER}){_STRING}{_WHITESPACE}:{_ITEM}"
_FLAT_CONTAINER = (
    rf"\A(?:\[(?:{_ITEM}(?:,{_ITEM})*+|{_WHITESPACE})\]"
    rf"|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}})\z"
)
# Disable Spark's non-standard JSON extensions and report corrupt records in the "error" field.
_STRICT_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""


def parse_members(text: str, field_names: Sequence[str]) -> str:
    """Parse the named top-level fields into a struct of marked values ``m0``, ``m1``, ...

    The result is null unless ``text`` is exactly one JSON object. Missing and null fields are
    null, and duplicate keys keep their last value. The named fields may be nested up to Spark's
    parser limit of almost 1000 levels; other fields may be nested to any depth.
    """
    schema = _member_struct(field_names).add("end", StringType())
    parsed = _rename_fields_by_position(_parse_single_object(text, schema), len(schema))
    values = ", ".join(f"found.m{index}" for index in range(len(field_names)))
    is_truncated = f"NOT startswith(member, '{MARK}') AND contains(member, '{_TOO_DEEP_PLACEHOLDER}')"
    return let(
        "found",
        parsed,
        f"IF(exists(array({values}), member -> {is_truncated}), NULL, found)",
    )


def parse_all_members(text: str) -> str:
    """Parse ``text`` into (key, marked value) entries; null unless it is exactly one JSON object."""
    return _deduplicate_entries(
        _parse_single_object(text, MapType(StringType(), StringType()))
    )


def parse_entries(value: str) -> str:
    """Parse a marked object into (key, marked value) entries; return null for other types."""
    parsed = f"from_json({value}, 'map<string,string>')"
    return _deduplicate_entries(f"IF(startswith({value}, '{{'), {parsed}, NULL)")


def parse_elements(value: str) -> str:
    """Parse a marked array into its marked elements; return null for other types."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def kind(value: str) -> str:
    """Return the JSON type: 'null', 'string', 'array', 'object', 'boolean' or 'number'."""
    return f"""CASE WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '{MARK}') THEN 'string'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END"""


def to_text(value: str) -> str:
    """Unmark a value, returning the content of a string or compact JSON for any other type."""
    unmarked = f"regexp_replace({value}, {sql_literal(_MARKED)}, '$1$2$3')"
    # Spark escapes non-BMP characters as surrogate pairs when it copies nested JSON; decode them.
    unescaped = f"""aggregate(
        array_distinct(regexp_extract_all({value}, {sql_literal(_SURROGATE_PAIR)}, 0)), {unmarked},
        (json, pair) -> replace(json, pair, decode(unhex(replace(pair, r'\\u')), 'UTF-16BE')))"""
    return f"""CASE WHEN startswith({value}, '{MARK}') THEN substr({value}, 2)
        WHEN endswith({value}, '{MARK}') THEN replace({value}, '{MARK}')
        ELSE {unescaped} END"""


def scalar_matching(value: str, pattern: str) -> str:
    """Return the text of a quoted or unquoted scalar if it fully matches ``pattern``, else null."""
    anchored_pattern = sql_literal(rf"\A(?:{MARK}(?:{pattern})|(?:{pattern}){MARK}?)\z")
    return f"IF({value} RLIKE {anchored_pattern}, replace({value}, '{MARK}'), NULL)"


def _member_struct(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(MARK + name, StringType()) for name in field_names])


def _rename_fields_by_position(struct: str, field_count: int) -> str:
    """Rename a struct's fields by position, because Spark resolves names case-insensitively."""
    return f"CAST({struct} AS STRUCT<{', '.join(f'm{i}: STRING' for i in range(field_count))}>)"


def _parse_single_object(text: str, object_type: DataType) -> str:
    """Mark ``text`` and parse it in an array, followed by a sentinel to detect trailing content.

    Only the sentinel can have the unmarked key ``end``.
    """
    marked = f"regexp_replace({text}, {sql_literal(_TO_MARK)}, '\"$2{MARK}$1\"')"
    wrapped = f"""concat('{{"items":[', {_limit_depth(marked)}, ',{{"end":0}}]}}')"""
    schema = (
        StructType().add("items", ArrayType(object_type)).add("error", StringType())
    )
    parsed = f"from_json({wrapped}, {sql_literal(schema.json())}, {_STRICT_OPTIONS})"
    is_valid = "doc.error IS NULL AND get(doc.items, 1).end IS NOT NULL"
    first_item = let("doc", parsed, f"IF({is_valid}, doc.items[0], NULL)")
    # Checking for enclosing braces avoids a costly parser exception for most malformed input.
    return f"IF({text} RLIKE {sql_literal(_BRACED)}, {first_item}, NULL)"


def _limit_depth(marked: str) -> str:
    """Replace containers nested too deeply to parse in a marked document with a placeholder.

    These containers are validated innermost first, and a malformed one invalidates the document.
    Only documents with enough brackets to reach the depth limit are scanned.
    """
    closed_container = f"""CASE WHEN size(open) <= {_MAX_PARSE_DEPTH} THEN concat(open[0], piece)
        WHEN concat(open[0], piece) RLIKE {sql_literal(_FLAT_CONTAINER)} THEN '{_TOO_DEEP_PLACEHOLDER}' ELSE '!' END"""
    next_stack = f"""CASE WHEN piece IN ('[', '{{') THEN array(piece) || open
        WHEN piece IN (']', '}}') AND size(open) > 1
        THEN array(concat(open[1], {closed_container})) || slice(open, 3, size(open))
        ELSE array(concat(open[0], piece)) || slice(open, 2, size(open)) END"""
    truncated = f"""aggregate(regexp_extract_all(marked, {sql_literal(_SEGMENT)}, 0), array(''),
        (open, piece) -> {next_stack}, open -> IF(size(open) = 1, open[0], '!'))"""
    may_exceed_depth = f"""octet_length(marked) > {2 * _MAX_PARSE_DEPTH}
        AND length(marked) - length(translate(marked, '[{{', '')) >= {_MAX_PARSE_DEPTH}"""
    return let("marked", marked, f"IF({may_exceed_depth}, {truncated}, marked)")


def _deduplicate_entries(parsed_map: str) -> str:
    """Return a parsed object's entries with unmarked keys, keeping the last value for each key."""
    last_value = "reverse(map_values(parsed))[int(array_position(reverse(map_keys(parsed)), key)) - 1]"
    return let(
        "parsed",
        parsed_map,
        f"""IF(size(array_distinct(map_keys(parsed))) = size(parsed),
            zip_with(map_keys(parsed), map_values(parsed),
                     (key, value) -> named_struct('key', substr(key, 2), 'value', value)),
            transform(array_distinct(map_keys(parsed)),
                      key -> named_struct('key', substr(key, 2), 'value', {last_value})))""",
    )
