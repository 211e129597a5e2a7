"""Parse and validate the function entries in a job configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DataType

from millrace.schema import TYPE_TOKENS

KINDS = ("scalar", "vectorized", "aggregate", "table")

# Supported return type tokens. Any other return type falls back to string.
RETURN_TOKENS = ("string", "int", "long", "float", "double", "boolean", "null", "date")

_REQUIRED_KEYS = ("funcName", "mainClass", "inParams", "returnType")


class FunctionError(ValueError):
    """Raised when a function list is malformed or a function can't be called as declared."""


@dataclass(frozen=True)
class FunctionEntry:
    """Configuration for a single function.

    ``kind`` determines how it is called:

    * scalar: once per row, with every argument cast to string;
    * vectorized: with one Arrow array per argument, returning an array of the same length;
    * aggregate: with one Arrow array per argument for each group, returning one value. A single
      task processes the whole group, so use pre-aggregated input such as a histogram;
    * table: once per row, yielding rows with the DDL schema given in ``return_type``.

    ``options`` are keyword arguments for the constructor of ``main_class``.
    """

    name: str
    main_class: str
    argument_count: int
    return_type: str
    kind: str = "scalar"
    options: Mapping[str, object] = field(default_factory=dict)

    @property
    def data_type(self) -> DataType:
        token = self.return_type.lower()
        return TYPE_TOKENS[token if token in RETURN_TOKENS else "string"]


def parse_entries(function_info: str | Sequence[Mapping] | None) -> list[FunctionEntry]:
    """Parse a JSON array of objects with funcName, mainClass, inParams and returnType.

    inParams has one comma-separated item per argument. The kind and options keys are optional.
    Returns an empty list for None or an empty string.
    """
    if function_info is None or function_info == "":
        return []
    if isinstance(function_info, str):
        try:
            function_info = json.loads(function_info)
        except json.JSONDecodeError as error:
            raise FunctionError(f"the function list is not JSON: {error}") from error
    if not isinstance(function_info, list | tuple):
        raise FunctionError("the function list must be a JSON array")
    return [_parse_entry(entry) for entry in function_info]


def _parse_entry(entry: object) -> FunctionEntry:
    if not isinstance(entry, Mapping):
        raise FunctionError(f"{entry!r} is not a JSON object")
    name, main_class, parameters, return_type = values = [
        entry.get(k) for k in _REQUIRED_KEYS
    ]
    if not name or not all(isinstance(value, str) for value in values):
        raise FunctionError(f"{entry!r} needs the texts {', '.join(_REQUIRED_KEYS)}")
    kind = entry.get("kind", "scalar")
    if kind not in KINDS:
        raise FunctionError(f"the kind of {name} must be one of {', '.join(KINDS)}")
    arg_count = len(parameters.split(","))
    return FunctionEntry(
        name, main_class, arg_count, return_type, kind, entry.get("options", {})
    )
