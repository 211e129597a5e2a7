"""Derived string, numeric and date columns for learners and attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.skew import lookup
from millrace.quiz.tables import table

# IANA names that Spark resolves although Java doesn't list them as region IDs.
_EXCLUDED_ZONES = {"EST", "HST", "MST", "GMT+0", "GMT-0"}


def learner_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names, split and mask emails, and compute the name-to-local-part edit distance."""
    normalized = table(spark, data_dir, "learners").selectExpr(
        "name",
        "tier",
        "lower(trim(regexp_replace(name, '[_ ]+', ' '))) AS clean_name",
        r"IF(trim(email) RLIKE r'\A[^@]+@[^@]+\z', split(lower(trim(email)), '@'), NULL) AS mail",
    )
    return normalized.selectExpr(
        "name",
        "clean_name",
        "octet_length(name) AS name_bytes",
        "mail[1] AS mail_host",
        "concat(left(mail[0], 1), '***@', mail[1]) AS masked_email",
        "levenshtein(clean_name, mail[0]) AS name_distance",
        "rpad(upper(tier), 5, '.') AS tier_code",
    )


def learner_points_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and bucket each learner's points, and unpack their flag bits."""
    return table(spark, data_dir, "learners").selectExpr(
        "name",
        "ln(points) AS log_points",
        "IF(points >= 0, sqrt(points), NULL) AS root_points",
        "bigint(bround(CAST(points AS DECIMAL(19,0)) * 0.01)) AS hundreds",
        "int(pmod(points, 16)) AS shard",
        "flags & 1 = 1 AS verified",
        "int(shiftright(flags, 4) & 15) AS notify_level",
        "shiftrightunsigned(flags, 32) AS high_word",
        "lpad(hex(flags), 16, '0') AS flags_hex",
    )


def attempt_local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each attempt's start to the time zone of its learner's city and derive date parts.

    Falls back to UTC when the learner, the city or a valid time zone name is missing.
    """
    attempts = table(spark, data_dir, "attempts").select(
        "attempt_id", "name", "started_at"
    )
    is_valid_zone = F.array_contains(
        F.split(F.lit(" ".join(_get_zone_names(spark))), " "), F.col("time_zone")
    )
    zones = (
        table(spark, data_dir, "cities")
        .filter(is_valid_zone)
        .select("city", "time_zone")
    )
    learners = table(spark, data_dir, "learners").select("name", "city", "joined_at")
    started_attempts = attempts.filter("started_at IS NOT NULL")
    joined = lookup(lookup(started_attempts, learners, "name"), zones, "city")
    return (
        joined.withColumn("zone", F.expr("coalesce(time_zone, 'UTC')"))
        .withColumn("local_time", F.expr("convert_timezone('UTC', zone, started_at)"))
        .selectExpr(
            "attempt_id",
            "zone",
            "local_time",
            "weekday(date(local_time)) + 1 AS weekday",
            "weekofyear(date(local_time)) AS iso_week",
            "quarter(date(local_time)) AS quarter",
            "last_day(date(local_time)) AS month_end",
            "datediff(date(started_at), date(joined_at)) AS member_days",
        )
    )


def _get_zone_names(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names Spark supports, excluding its offsets and aliases."""
    java_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    supported_zones = set(java_zone_ids.strip("[]").split(", ")) | _EXCLUDED_ZONES
    return sorted(name for name in supported_zones if not name.startswith("SystemV/"))
