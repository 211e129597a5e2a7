"""Load configured functions and register them for use in Spark SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NullType
from pyspark.sql.pandas.types import to_arrow_type

from millrace.functions import builtin
from millrace.functions.base import SqlFunction, SqlTableFunction
from millrace.functions.calls import expand_calls
from millrace.functions.entries import FunctionEntry, FunctionError, parse_entries
from millrace.sqltext import identifier, let


@dataclass(frozen=True)
class Function:
    """A function entry and its implementation, which is None for a class on the JVM classpath."""

    entry: FunctionEntry
    implementation: object | None

    def register(self, session: SparkSession) -> None:
        """Register the function with ``session``, unless its calls are inlined as plain SQL."""
        entry = self.entry
        implementation = self.implementation
        name = self._private_name if self.takes_texts else entry.name
        if implementation is None:
            _register_jvm(session, name, entry)
        elif isinstance(implementation, SqlTableFunction):
            _register_sql_table(session, entry, implementation)
        elif entry.kind == "table":
            session.udtf.register(
                name, F.udtf(implementation, returnType=entry.return_type)
            )
        elif not isinstance(implementation, SqlFunction):
            session.udf.register(name, _make_arrow_udf(entry, implementation))

    @property
    def takes_texts(self) -> bool:
        if isinstance(self.implementation, SqlFunction | SqlTableFunction):
            return isinstance(self.implementation, SqlFunction)
        return self.entry.kind == "scalar"

    def expand(self, arguments: list[str]) -> str:
        """Return the SQL for a call to this function, casting every argument to string."""
        if len(arguments) != self.entry.argument_count:
            raise FunctionError(
                f"{self.entry.name} takes {self.entry.argument_count} argument(s)"
            )
        string_args = [f"CAST(({argument}) AS STRING)" for argument in arguments]
        if not isinstance(self.implementation, SqlFunction):
            return f"{self._private_name}({', '.join(string_args)})"
        arg_refs = [f"_arguments[{index}]" for index in range(len(string_args))]
        body = self.implementation.sql(*arg_refs)
        # Bind arguments first if inlining would evaluate one twice or risk lambda variable capture.
        if "->" in body or any(body.count(ref) != 1 for ref in arg_refs):
            body = let("_arguments", f"array({', '.join(string_args)})", body)
        else:
            body = self.implementation.sql(*string_args)
        match self.entry.data_type:
            case NullType():
                return f"IF(({body}) IS NULL, NULL, NULL)"
            case DateType():
                body = f"string({body})"
        return f"CAST(({body}) AS {self.entry.data_type.simpleString()})"

    @property
    def _private_name(self) -> str:
        """Internal name that avoids shadowing built-ins that other function bodies may call."""
        return f"configured_{self.entry.name.lower().encode().hex()}"


# Available to every job without being declared in its configuration.
ALWAYS_REGISTERED = Function(
    FunctionEntry("myudf", "fn.Suffix", 1, "string"), builtin.Suffix()
)


def register_functions(
    session: SparkSession,
    function_info: str | Sequence[Mapping] | None,
    classes: Mapping[str, object] | None = None,
) -> Callable[[str], str]:
    """Register ``myudf`` and the configured functions with ``session``.

    Returns a callable that rewrites SQL using these functions so it can run in that session.

    If ``classes`` is given, it acts as an allowlist and nothing is imported. Otherwise each
    mainClass is resolved as a built-in class, then as the dotted path of a Python class or
    function, and finally as a JVM class.
    """
    configured = [
        _load_function(entry, classes) for entry in parse_entries(function_info)
    ]
    functions = {
        func.entry.name.lower(): func for func in [ALWAYS_REGISTERED, *configured]
    }
    for function in functions.values():
        function.register(session)
    expansions = {
        name: func.expand for name, func in functions.items() if func.takes_texts
    }
    return partial(expand_calls, expansions=expansions)


def _load_function(
    entry: FunctionEntry, classes: Mapping[str, object] | None
) -> Function:
    """Resolve the implementation of ``entry`` and validate the declared argument count."""
    target = _resolve_class(entry.main_class, classes)
    if target is None:
        return Function(entry, None)
    dummy_args = [None] * entry.argument_count
    try:
        if entry.kind == "table" and hasattr(target, "eval"):
            inspect.signature(target.eval).bind("self", *dummy_args)
            return Function(entry, target)
        implementation = target(**entry.options) if inspect.isclass(target) else target
        inspect.signature(getattr(implementation, "sql", implementation)).bind(
            *dummy_args
        )
    except (TypeError, ValueError) as error:
        raise FunctionError(
            f"{entry.main_class} can't be called as stated: {error}"
        ) from error
    if len(dummy_args) not in getattr(
        implementation, "argument_counts", [len(dummy_args)]
    ):
        raise FunctionError(
            f"{entry.main_class} doesn't take {len(dummy_args)} arguments"
        )
    return Function(entry, implementation)


def _resolve_class(name: str, classes: Mapping[str, object] | None) -> object | None:
    if classes is not None:
        if name not in classes:
            raise FunctionError(f"unknown function class {name!r}")
        return classes[name]
    if name in builtin.CLASSES:
        return builtin.CLASSES[name]
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError):
        return None


def _register_jvm(session: SparkSession, name: str, entry: FunctionEntry) -> None:
    if entry.kind == "aggregate":
        session.udf.registerJavaUDAF(name, entry.main_class)
    else:
        session.udf.registerJavaFunction(name, entry.main_class, entry.data_type)
    # Spark only validates the argument count when it analyses a call.
    session.sql(
        f"SELECT {identifier(name)}({', '.join(['NULL'] * entry.argument_count)})"
    )


def _register_sql_table(
    session: SparkSession, entry: FunctionEntry, function: SqlTableFunction
) -> None:
    names = [f"argument_{index}" for index in range(len(function.argument_types))]
    signature = ", ".join(map(" ".join, zip(names, function.argument_types)))
    session.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {identifier(entry.name)}({signature}) "
        f"RETURNS TABLE({entry.return_type}) RETURN SELECT * FROM inline({function.sql(*names)})"
    )


def _make_arrow_udf(entry: FunctionEntry, implementation: Callable):
    """Wrap a Python callable as an Arrow UDF."""
    arrow_type = to_arrow_type(entry.data_type)

    def scalar(*columns: pa.Array) -> pa.Array:
        column_values = [column.to_pylist() for column in columns]
        results = [implementation(*row) for row in zip(*column_values)]
        if pa.types.is_null(arrow_type):
            return pa.nulls(len(results))
        return pa.array(results).cast(arrow_type)

    def vectorized(*columns: pa.Array) -> pa.Array:
        return implementation(*columns)

    def aggregate(*columns: pa.Array) -> object:
        return implementation(*columns)

    # Spark infers the UDF type from the type hints.
    wrapper = {"scalar": scalar, "vectorized": vectorized, "aggregate": aggregate}[
        entry.kind
    ]
    udf = F.arrow_udf(wrapper, entry.data_type)
    deterministic = getattr(implementation, "deterministic", True)
    return udf if deterministic else udf.asNondeterministic()
