"""Profile the fields and JSON types found in payloads, regardless of the declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import marked_json
from millrace.operators.marked_json import NUMBER
from millrace.operators.plain_json import STRING_CONTENT

# Matches a key, a string, a complete number token, or everything from a malformed string onward.
# Each match is replaced by its groups around a 0, so valid JSON stays valid and invalid JSON invalid:
#     {"name":"ann","score":[12,3.5]}  ->  {"name0":"0","score0":[0,0]}
_TOKEN = (
    rf'(?s)("{STRING_CONTENT})("\s*+:)|("){STRING_CONTENT}"'
    rf'|(?<![\w.+-]){NUMBER}(?![\w.+-])|(".*+)'
)
_SHAPE_REPLACEMENT = r"$1$3$4\0$2$3"


def profile_field_types(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per combination of ``keys``, top-level ``field`` and JSON type (``kind``).

    The ``messages`` column counts the distinct message ids that have the field with that type.
    ``first_seen`` and ``last_seen`` are their earliest and latest arrival times. Payloads that
    aren't exactly one JSON object are ignored.

    Most payloads are identical once their values are masked, so JSON is parsed once per payload
    shape rather than once per message.
    """
    masked_payload = F.regexp_replace("payload", _TOKEN, _SHAPE_REPLACEMENT).alias(
        "outline"
    )
    shape_stats = (
        messages.select(*keys, "message_id", "arrived_at", masked_payload)
        .distinct()
        .groupBy(*keys, "outline")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return (
        shape_stats.selectExpr(
            "*", f"inline({marked_json.parse_all_members('outline')}) AS (key, sent)"
        )
        .withColumn("field", F.expr("left(key, length(key) - 1)"))
        .withColumn("kind", F.expr(marked_json.kind("sent")))
        .groupBy(*keys, "field", "kind")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
