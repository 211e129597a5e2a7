"""Python reference implementation of record parsing and type coercion, used to test the decoder."""

import datetime
import json
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_BITS = {"int": 31, "long": 63}


class JsonNumber(str):
    """A JSON number that preserves its original text."""


class JsonObject(dict):
    """A JSON object. Duplicate keys take the last value; ``pairs`` preserves all input pairs."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self.pairs = pairs


def parse_record(payload: str | None) -> dict | None:
    """Return the payload's fields if it is exactly one JSON object, otherwise None."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    number_hooks = {
        "parse_int": JsonNumber,
        "parse_float": JsonNumber,
        "parse_constant": reject_constant,
    }
    try:
        parsed = json.loads(payload, object_pairs_hook=JsonObject, **number_hooks)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_payload(
    payload: str | None, schema: dict[str, str]
) -> tuple[dict, str, str]:
    """Return the typed fields, plus the error reason and first invalid field, if any."""
    typed_fields = dict.fromkeys(schema)
    record = parse_record(payload)
    if record is None:
        return (
            typed_fields,
            "malformed" if (payload or "").strip(" \t\r\n") else "empty",
            None,
        )
    errors = []
    for name, token in schema.items():
        if record.get(name) is None and token not in ("null", "map<string, string>"):
            errors.append(("missing", name))
        try:
            typed_fields[name] = _coerce_value(record.get(name), token)
        except (ValueError, ArithmeticError):
            errors.append(("wrong_type", name))
    return typed_fields, *(errors[0] if errors else (None, None))


def get_json_type(value: object) -> str:
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        JsonObject: "object",
    }
    return type_names.get(type(value), "null")


def json_text(value: object) -> str:
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.pairs)
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def _coerce_value(value: object, token: str) -> object:
    if value is None or token == "null":
        return None
    if token == "string":
        return value if type(value) is str else json_text(value)
    if token == "object":
        return json.loads(json_text(value))
    if token.startswith("array<"):
        _require(isinstance(value, list))
        return [
            _coerce_value(item, token.removeprefix("array<")[:-1]) for item in value
        ]
    if token.startswith("map<"):
        _require(isinstance(value, dict))
        return {
            k: _coerce_value(v, token.removeprefix("map<string, ")[:-1])
            for k, v in value.items()
        }
    if token == "boolean":
        _require(value in (True, False, "true", "false"))
        return value in (True, "true")
    _require(isinstance(value, str))
    if token == "date":
        _require(re.fullmatch(_DATE_PATTERN, value))
        return datetime.date.fromisoformat(value)
    if token == "timestamp":
        _require(re.fullmatch(_DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", value))
        return datetime.datetime.fromisoformat(value)
    _require(_NUMBER_PATTERN.fullmatch(value))
    return _coerce_number(Decimal(value), token)


def _coerce_number(number: Decimal, token: str) -> object:
    if token in _INTEGER_BITS:
        _require(-(2 ** _INTEGER_BITS[token]) - 1 < number < 2 ** _INTEGER_BITS[token])
        return int(number)
    if token in ("float", "double"):
        with np.errstate(over="ignore"):
            float_value = float(np.float32(number) if token == "float" else number)
        _require(math.isfinite(float_value))
        return float_value
    precision, scale = map(int, re.findall("[0-9]+", token))
    return number.quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=precision)
    )


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("the value doesn't fit")
