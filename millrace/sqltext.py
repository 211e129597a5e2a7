"""Quoting and expression helpers for building Spark SQL strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape "$" to prevent Spark's ${...} variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.translate(_ESCAPES) + "'"


def identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named exactly ``name``, even if it contains dots or backticks."""
    return F.col(identifier(name))


def let(name: str, expr: str, body: str) -> str:
    """Build SQL that evaluates ``expr`` once and binds the result to ``name`` in ``body``."""
    return f"transform(array({expr}), {name} -> {body})[0]"


def evaluate_once(expr: str) -> str:
    """Wrap an expensive select expression in a single-row generator so it is evaluated once.

    Catalyst inlines a regular column's expression into every filter it pushes down, and each
    copy is evaluated separately. A generator blocks this predicate pushdown.
    """
    return f"explode_outer(array({expr}))"
