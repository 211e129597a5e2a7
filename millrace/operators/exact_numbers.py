"""Round-trip JSON numbers through a VARIANT losslessly. Functions take and return SQL text.

A variant keeps up to 38 digits and stores numbers with an exponent as doubles. Any number that
could lose precision is wrapped as ``{"$number": "<its text>"}`` and unwrapped on output.
"""

from millrace.operators.marked_json import NUMBER
from millrace.sqltext import sql_literal

_LOSSLESS_NUMBER = r"-?+(?:[\d.]{1,38}+|[\d.]{1,15}+[eE][+-]?+\d{1,2}+)(?![\d.eE])"
_NEXT_LOSSY_NUMBER = (
    rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|{_LOSSLESS_NUMBER})*+)({NUMBER})'
)
_WRAPPED_NUMBER = rf'\{{"\$number":"(?!{_LOSSLESS_NUMBER})({NUMBER})"\}}'


def wrap_numbers(json_expr: str) -> str:
    """Wrap the numbers in a JSON string that could lose precision when parsed as a variant."""
    replacement = sql_literal(r'$1{"\$number":"$2"}')
    return (
        f"regexp_replace({json_expr}, {sql_literal(_NEXT_LOSSY_NUMBER)}, {replacement})"
    )


def unwrap_numbers(json_expr: str) -> str:
    """Restore wrapped numbers in ``to_json`` output to their original literals."""
    return f"regexp_replace({json_expr}, {sql_literal(_WRAPPED_NUMBER)}, '$1')"
