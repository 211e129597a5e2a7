"""Allowing and blocking URLs by host and path patterns, with built-in functions only.

Each rule is filed under the one of its literal tokens that the fewest addresses have. An address
fetches the rules filed under its own tokens, and only those run their regular expressions, so
the work grows with the plausible matches and not with addresses times rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup, salted_join
from millrace.storage import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A rule's token is a whole token of what it matches, unless it touches a wildcard or the open end.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Every address has this token. Rules without a literal one are filed under it.
_ANY_TOKEN = ""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Each row with its URL's ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule``, a host followed by a path such as ``example.com/shop/``,
    and ``verdict``, allow or block. A rule fits its host and all subdomains if the URL's path
    starts with its own. ``*`` stands for any characters within the host or within the path. The
    longest fitting rule decides; among equally long ones, a blocking one, and then the last in
    text order. Without a fitting rule, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Rules that are null or empty
    or have another verdict are ignored. Repeated rows stay repeated, either table may be empty,
    and columns named like the four new ones are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    url = rows[url_column]
    parts = {"host": url_host(url), "path": url_path(url)}
    parted = rows.withColumns(parts).drop("rule", "verdict")
    with scratch_folder(rows.sparkSession) as scratch:
        addresses = materialize(parted.select("host", "path").distinct(), scratch)
        address = F.concat("host", "path")
        own_tokens = F.array_distinct(F.regexp_extract_all(address, F.lit(_TOKEN), 0))
        tokens = addresses.withColumn(
            "token", F.explode(F.array_append(own_tokens, _ANY_TOKEN))
        )
        index = _index_by_rarest_token(
            materialize(_compile_rules(rules), scratch), tokens
        )
        candidates = lookup(tokens, materialize(index, scratch), "token", "inner")
        # "block" sorts after "allow", so it wins among rules of one length.
        strongest = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias(
            "strongest"
        )
        decided = materialize(
            candidates.filter(F.regexp_like(address, F.col("pattern")))
            .groupBy("host", "path")
            .agg(strongest)
            .select("host", "path", "strongest.rule", "strongest.verdict")
        )
    keyed = parted.select("host", "path", F.struct("*").alias("row"))
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    # Addresses compress so well that their files would pass for small enough to broadcast.
    joined = salted_join(keyed, decided.hint("merge"), ["host", "path"])
    return joined.select("row.*", "rule", verdict)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """``rule``, ``verdict`` and ``pattern``, once for each ``token`` that could file the rule."""
    usable = rules.filter((F.col("rule") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    host = F.translate(
        F.substring_index("rule", "/", 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    path = F.substr("rule", F.length(host) + 1)
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _as_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _as_regex(path, ".*"),
    )
    spelled_out = F.concat(host, F.lit("/"), path)
    literals = F.array_distinct(
        F.regexp_extract_all(spelled_out, F.lit(_LITERAL_TOKEN), 0)
    )
    compiled = (
        usable.select("rule", "verdict").distinct().withColumn("pattern", pattern)
    )
    return compiled.withColumn("token", F.explode_outer(literals)).fillna(
        _ANY_TOKEN, "token"
    )


def _as_regex(part: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(part, r"[\\.^$+?()\[\]{}|]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard)


def _index_by_rarest_token(compiled: DataFrame, tokens: DataFrame) -> DataFrame:
    counts = (
        lookup(tokens, compiled.select("token"), "token", "semi")
        .groupBy("token")
        .count()
    )
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias(
        "token"
    )
    return (
        lookup(compiled, counts, "token")
        .groupBy("rule", "verdict", "pattern")
        .agg(rarest)
    )
