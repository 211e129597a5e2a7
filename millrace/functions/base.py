"""Base classes for user-defined functions implemented in SQL.

These functions are inlined into the calling query, so they run in the JVM like any built-in
expression. Python and JVM UDFs need no base class.
"""

from abc import ABC, abstractmethod


class SqlFunction(ABC):
    """A scalar function with string arguments, usable wherever a SQL expression is allowed."""

    @abstractmethod
    def sql(self, *arguments: str) -> str:
        """Return the SQL expression for the result, given an expression for each argument."""


class SqlTableFunction(ABC):
    """A table-valued function that returns zero or more rows per call."""

    argument_types: tuple[str, ...]

    @abstractmethod
    def sql(self, *arguments: str) -> str:
        """Return the SQL for an array of structs, one per output row, given the argument names."""
