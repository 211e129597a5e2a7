"""Parse URLs according to RFC 3986.

Spark's ``parse_url`` follows the older RFC 2396: it accepts non-ASCII characters and returns no
host for a hostname that contains an underscore.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.sqltext import sql_literal

# The grammar from RFC 3986, appendix A. Percent-encoding is validated separately.
_UNRESERVED_AND_SUB_DELIMS = r"A-Za-z0-9\-._~!$&'()*+,;="
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_H16 = r"\p{XDigit}{1,4}"
_LS32 = rf"(?:{_H16}:{_H16}|{_OCTET}(?:\.{_OCTET}){{3}})"
_IPV6_SUFFIXES = [*(f"(?:{_H16}:){{{n}}}{_LS32}" for n in range(5, -1, -1)), _H16, ""]
_IPV6_PREFIXES = ["", *(f"(?:(?:{_H16}:){{0,{n}}}{_H16})?" for n in range(7))]
_IPV6 = "|".join(
    [f"(?:{_H16}:){{6}}{_LS32}", *map("::".join, zip(_IPV6_PREFIXES, _IPV6_SUFFIXES))]
)
_HOST = rf"[{_UNRESERVED_AND_SUB_DELIMS}%]++|\[(?:{_IPV6}|[vV]\p{{XDigit}}++\.[{_UNRESERVED_AND_SUB_DELIMS}:]++)\]"
_HTTP_URL = (
    rf"\Ahttps?://(?:[{_UNRESERVED_AND_SUB_DELIMS}%:]*+@)?(?:{_HOST})(?::\d*+)?"
    rf"(?:/[{_UNRESERVED_AND_SUB_DELIMS}%:@/]*+)?(?:\?[{_UNRESERVED_AND_SUB_DELIMS}%:@/?]*+)?(?:#[{_UNRESERVED_AND_SUB_DELIMS}%:@/?]*+)?\z"
)
_INVALID_PERCENT_ENCODING = r"%(?!\p{XDigit}{2})"

# Patterns that extract each component. They assume the URL has already been validated.
_URL_PART_PATTERNS = {
    "host": r"\A\w++://(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:]++)",
    "path": r"\A\w++://[^/?#]++([^?#]*+)",
    "query": r"\A[^?#]++\?([^#]*+)",
    "fragment": r"#(.*)",
}


def parse_http_url(url: str) -> Column:
    """Parse a string column into struct(host, path, query, fragment), or null for an invalid URL.

    A valid URL starts with ``http://`` or ``https://`` and has a host. Case and percent-encoding
    are preserved. The path may be empty; query and fragment are null if absent.
    """
    is_valid = f"{url} RLIKE {sql_literal(_HTTP_URL)} AND NOT {url} RLIKE {sql_literal(_INVALID_PERCENT_ENCODING)}"
    parts = ", ".join(
        f"'{name}', get(regexp_extract_all({url}, {sql_literal(pattern)}), 0)"
        for name, pattern in _URL_PART_PATTERNS.items()
    )
    return F.expr(f"IF({is_valid}, named_struct({parts}), NULL)")
