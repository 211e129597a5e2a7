"""Expand calls to configured functions in a SQL statement before Spark parses it."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

# Maps a call's argument expressions to the SQL that replaces the call.
Expansion = Callable[[list[str]], str]

_WHITESPACE_OR_COMMENT = r"\s++|--[^\r\n]*+|/\*.*?\*/"
_SQL_TOKEN = re.compile(
    rf"""(?P<blank>{_WHITESPACE_OR_COMMENT})
    | [rR]'[^']*+' | [rR]"[^"]*+" | '(?:[^'\\]|\\.)*+' | "(?:[^"\\]|\\.)*+"
    | (?P<name>\w++|`(?:[^`]|``)*+`) (?P<opening>(?:{_WHITESPACE_OR_COMMENT})*+\()?
    | .""",
    re.DOTALL | re.VERBOSE,
)
# After these tokens, "name(" is not an unqualified function call (e.g. it is an alias or a type).
_NON_CALL_PREFIXES = {".", ")", "as", "with"}


@dataclass
class _Parentheses:
    """Parser state for an open parenthesis and the comma-separated items parsed so far."""

    opening: str
    expansion: Expansion | None = None
    items: list[str] = field(default_factory=lambda: [""])

    def closed(self) -> str:
        if self.expansion:
            return f" {self.expansion(self.items)} "
        return f"{self.opening}{','.join(self.items)})"


def expand_calls(sql_text: str, expansions: Mapping[str, Expansion]) -> str:
    """Expand each call in ``sql_text`` to a function in ``expansions``, innermost first.

    Keys must be lowercase and are matched case-insensitively. Literals and comments are preserved,
    and syntax validation is left to Spark.
    """
    stack, prev_token = [_Parentheses("")], ""
    for match in _SQL_TOKEN.finditer(sql_text):
        token = match[0]
        if match["opening"] and prev_token not in _NON_CALL_PREFIXES:
            name = match["name"].removeprefix("`").removesuffix("`").replace("``", "`")
            stack.append(_Parentheses(token, expansions.get(name.lower())))
        elif match["opening"] or token == "(":
            stack.append(_Parentheses(token))
        elif token == ",":
            stack[-1].items.append("")
        else:
            fragment = (
                stack.pop().closed() if token == ")" and len(stack) > 1 else token
            )
            stack[-1].items[-1] += fragment
        if not match["blank"]:
            prev_token = token.lower()
    return "".join(frame.opening + ",".join(frame.items) for frame in stack)
