"""Reports that parse the free-text columns of the feedback forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sizing import repartition_if_needed
from millrace.quiz.tables import table
from millrace.sqltext import sql_literal

_WORD = sql_literal(r"[\p{L}\p{M}\p{Nd}]++")
_TICKET = sql_literal(r"TK-([0-9]{4,}+)")
_NUMERAL = sql_literal(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z")
_DAY_FIRST_DATE = sql_literal(r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z")
_ISO_DATE = sql_literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def feedback_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lowercased word's frequency, distinct form count and earliest position."""
    tokens = repartition_if_needed(table(spark, data_dir, "feedback_forms")).selectExpr(
        "form_id",
        f"posexplode(regexp_extract_all(body, {_WORD}, 0)) AS (position, token)",
    )
    return tokens.groupBy(F.lower("token").alias("word")).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("form_id").alias("forms"),
        F.min("position").alias("earliest_position"),
    )


def feedback_ticket_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticket numbers in each form's body, extract the first, and mask them all."""
    return table(spark, data_dir, "feedback_forms").selectExpr(
        "form_id",
        f"array_size(regexp_extract_all(body, {_TICKET})) AS tickets",
        f"get(regexp_extract_all(body, {_TICKET}), 0) AS first_ticket",
        f"regexp_replace(body, {_TICKET}, 'TK-#') AS masked_body",
    )


def feedback_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each form's stars, amount, consent and date into typed values, or null if invalid."""
    normalized = table(spark, data_dir, "feedback_forms").selectExpr(
        "form_id",
        "trim(stars) AS stars",
        "trim(paid) AS paid",
        "lower(trim(agreed)) AS agreed",
        f"regexp_replace(trim(sent_on), {_DAY_FIRST_DATE}, '$3-$2-$1') AS sent_on",
    )
    return normalized.selectExpr(
        "form_id",
        f"IF(stars RLIKE {_NUMERAL}, try_cast(substring_index(stars, '.', 1) AS INT), NULL) stars",
        f"IF(paid RLIKE {_NUMERAL}, try_cast(paid AS DECIMAL(10,2)), NULL) AS paid",
        """CASE WHEN agreed IN ('t', 'true', 'y', 'yes', '1') THEN true
                WHEN agreed IN ('f', 'false', 'n', 'no', '0') THEN false END AS agreed""",
        f"IF(sent_on RLIKE {_ISO_DATE}, try_cast(sent_on AS DATE), NULL) AS sent_on",
    )
