"""Decode raw message payloads into typed records and report validation errors.

A payload is a *record* if it is exactly one JSON object. A record is *valid* if every required
field is present and not null, and every field is compatible with its declared type. Undeclared
fields are ignored. Decoding uses only built-in expressions, so it needs no shuffle or Python UDF
and works on both batch and streaming DataFrames.

Most payloads take a single-pass fast path (:mod:`millrace.operators.plain_json`). The rest fall
back to the exact parser, which applies every rule (:mod:`millrace.operators.conversions`).
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators import conversions, marked_json, plain_json
from millrace.sqltext import evaluate_once, identifier, let, sql_literal

EMPTY = "empty"
MALFORMED = "malformed"
MISSING = "missing"
WRONG_TYPE = "wrong_type"


def decode(
    messages: DataFrame, schema: StructType, selected_fields: Collection[str] = ()
) -> DataFrame:
    """Parse the string column ``payload``, adding ``record``, ``reason`` and ``field`` columns.

    ``record`` is a struct of the schema's fields, with null for missing, null or invalid values.
    If ``selected_fields`` is given, it holds only those fields; the others are still validated.
    ``reason`` is null for a valid record, otherwise :data:`EMPTY`, :data:`MALFORMED`,
    :data:`MISSING` or :data:`WRONG_TYPE`. For the last two, ``field`` names the first
    invalid field in schema order.

    If the schema has ``object`` fields, this configures the session to keep the last value of
    duplicate keys within them. Spark only exposes that as a session setting, and would otherwise
    discard the whole value.
    """
    if any("variant" in field.dataType.simpleString() for field in schema):
        messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fallback_expr = f"IF({plain_json.is_plain('_cut')}, NULL, {_decode_exact(schema)})"
    value_exprs = (
        f"IF(_exact IS NULL, {plain_json.field_value('_cut', index, field)},"
        f" _exact.typed.v{index}) AS _value_{index}"
        for index, field in enumerate(schema)
    )
    record_fields = ", ".join(
        f"{sql_literal(name)}, _value_{index}"
        for index, name in enumerate(schema.names)
        if name in selected_fields or not selected_fields
    )
    input_cols = map(identifier, messages.columns)
    return (
        messages.selectExpr(
            "*", f"{plain_json.extract_fields('payload', schema)} AS _cut"
        )
        .selectExpr("*", f"{fallback_expr} AS _reading")
        .selectExpr("*", f"{evaluate_once('_reading')} AS _exact")
        .selectExpr("*", *value_exprs)
        # This generator separates the values from their struct, so unused ones can be pruned.
        .selectExpr("*", "inline_outer(array(_exact.fault))")
        .selectExpr(
            *input_cols, f"named_struct({record_fields}) AS record", "reason", "field"
        )
    )


def is_decoded(messages: DataFrame) -> bool:
    """Return whether :func:`decode` has already been applied to ``messages``."""
    return "record" in messages.columns


def select_valid_records(
    messages: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and the typed fields of each valid record."""
    return (
        decode(messages, schema)
        .filter("reason IS NULL")
        .select(*passthrough_cols, "record.*")
    )


def may_contain_any(terms: Sequence[str]) -> Column:
    """Build a prefilter that is false only if no JSON string in the payload can be in ``terms``.

    A substring search is much cheaper than parsing, so selective jobs run it first. An
    alphanumeric term appears verbatim in the payload unless it is written with ``\\u`` escapes.
    """
    if not all(term.isalnum() for term in terms):
        return F.lit(True)
    return F.expr(
        " OR ".join(
            f"contains(payload, {sql_literal(text)})" for text in [*terms, "\\u"]
        )
    )


def _decode_exact(schema: StructType) -> str:
    """Build SQL that fully parses the payload into struct(typed(v0, v1, ...), fault(reason, field))."""

    def build_error(reason: str, field: str) -> str:
        return f"named_struct('reason', {reason}, 'field', string({field}))"

    parse_error_reason = rf"IF(payload RLIKE '[^ \t\n\r]', '{MALFORMED}', '{EMPTY}')"
    checks = [f"WHEN sent IS NULL THEN {build_error(parse_error_reason, 'NULL')}"]
    value_exprs = []
    for index, field in enumerate(schema):
        raw_value = f"sent.m{index}"
        name = sql_literal(field.name)
        value_exprs.append(
            f"'v{index}', {conversions.cast_exact(raw_value, field.dataType)}"
        )
        if not field.nullable:
            checks.append(
                f"WHEN {raw_value} IS NULL THEN {build_error(sql_literal(MISSING), name)}"
            )
        if not conversions.accepts_anything(field.dataType):
            cast_failed = f"{raw_value} IS NOT NULL AND fields.v{index} IS NULL"
            checks.append(
                f"WHEN {cast_failed} THEN {build_error(sql_literal(WRONG_TYPE), name)}"
            )
    result_struct = (
        f"named_struct('typed', fields, 'fault', CASE {' '.join(checks)} END)"
    )
    result_expr = let(
        "fields", f"named_struct({', '.join(value_exprs)})", result_struct
    )
    return let("sent", marked_json.parse_members("payload", schema.names), result_expr)
