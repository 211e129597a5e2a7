"""Built-in function classes."""

from millrace.functions.base import SqlFunction
from millrace.sqltext import let


class Suffix(SqlFunction):
    """Appends ``_new`` to a string. Returns ``null_new`` for null input."""

    def sql(self, expr: str) -> str:
        return f"concat(coalesce({expr}, 'null'), '_new')"


class Glue(SqlFunction):
    """Concatenates one to eight strings with a ``|`` separator, rendering nulls as ``null``."""

    argument_counts = range(1, 9)

    def sql(self, *exprs: str) -> str:
        return " || '|' || ".join(f"coalesce({expr}, 'null')" for expr in exprs)


class Size(SqlFunction):
    """Returns the length of a string in code points, or null for null input."""

    def sql(self, expr: str) -> str:
        return f"char_length({expr})"


class Widen(SqlFunction):
    """Expands a name into the JSON object ``{"name": <name><digit>, "city": "bj<digit>"}``.

    Each call generates one random digit. Use ``json_tuple`` to extract the fields as columns.
    """

    deterministic = False

    def sql(self, name: str) -> str:
        name = f"coalesce({name}, 'null')"
        struct_expr = (
            f"named_struct('name', concat({name}, digit), 'city', concat('bj', digit))"
        )
        return let("digit", self._digit(name), f"to_json({struct_expr})")

    def _digit(self, name: str) -> str:
        return "floor(rand() * 10)"


class WidenRepeatably(Widen):
    """Deterministic variant of :class:`Widen` whose digit is the name's length modulo 10."""

    deterministic = True

    def _digit(self, name: str) -> str:
        return f"char_length({name}) % 10"


# Aliases that a job configuration can use to reference these classes.
CLASSES = {
    "fn.Suffix": Suffix,
    "fn.Glue": Glue,
    "fn.Size": Size,
    "fn.Widen": Widen,
    "fn.WidenRepeatably": WidenRepeatably,
}
