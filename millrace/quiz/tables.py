"""Schemas and readers for the quiz service's topics and file tables. Timestamps are naive UTC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.decode import decode, may_contain_any, select_valid_records
from millrace.operators.sizing import repartition_if_needed
from millrace.operators.skew import sample_for_skew
from millrace.schema import parse_schema
from millrace.sources.files import StoredTopics

SCORES = "score_messages"
ACTIVITY = "activity_messages"
PROFILES = "profile_messages"

TOPIC_SCHEMAS = {
    # One quiz result.
    SCORES: {"name": "string", "age": "int", "score": "array<int>"},
    # One event in a user session.
    ACTIVITY: {
        "event_id": "long",
        "name": "string",
        "event_time": "timestamp",
        "action": "string",
        "course": "string",
        "amount": "decimal(10,2)",
        "attrs": "map<string, string>",
    },
    # A full profile update. A null payload is a tombstone for the person named in the message key.
    PROFILES: {
        "name": "string",
        "city": "string",
        "age": "int",
        "points": "long",
        "rating": "float",
        "balance": "double",
        "active": "boolean",
        "legacy": "null",
        "joined": "date",
        "settings": "object",
        "score": "array<int>",
        "tags": "array<string>",
        "labels": "map<string, string>",
        "counters": "map<string, int>",
        "extras": "map<string, object>",
        "devices": "array<map<string, string>>",
    },
}

# The first column of each table is never null. It is also unique, except in feedback_forms.
TABLE_SCHEMAS = {
    "learners": """name STRING, city STRING, born DATE, joined_at TIMESTAMP_NTZ, tier STRING,
        points BIGINT, flags BIGINT, email STRING, invited_by STRING""",
    "attempts": """attempt_id BIGINT, name STRING, course STRING, channel STRING,
        started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, mark INT, study_hours DOUBLE,
        fee DECIMAL(10,2), answers ARRAY<STRUCT<topic: STRING, points: INT, seconds: INT>>,
        passed BOOLEAN""",
    "feedback_forms": """form_id BIGINT, attempt_id BIGINT, stars STRING, paid STRING,
        agreed STRING, sent_on STRING, body STRING, page_url STRING, client_xml STRING""",
    "lookup_replies": "name STRING, status INT, body STRING",
    "courses": """course STRING, title STRING, subject STRING, difficulty INT,
        price DECIMAL(10,2), tags ARRAY<STRING>""",
    "cities": "city STRING, city_name STRING, province STRING, time_zone STRING",
    "grade_bands": "band_id BIGINT, scheme STRING, grade STRING, low_mark INT, high_mark INT",
    "job_specs": """job_name STRING, batch_seconds INT, source_servers STRING,
        sink_servers STRING, consumer_group STRING, source_topic STRING, sink_topic STRING,
        source_schema STRING, sink_schema STRING, function_info STRING, sql_text STRING""",
}

# The sum of a score record's non-null scores, 0 if it has none.
SCORE_TOTAL = "aggregate(score, 0L, (total, points) -> total + coalesce(points, 0))"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a file table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_file_table_configs(data_dir: str, *names: str) -> dict[str, dict]:
    """Build the job config entries for the given file tables."""
    return {
        name: {"path": table_path(data_dir, name), "schema": TABLE_SCHEMAS[name]}
        for name in names
    }


def archive(data_dir: str, *topics: str) -> StoredTopics:
    """Return a source that reads the stored messages of the given topics."""
    return StoredTopics({topic: table_path(data_dir, topic) for topic in topics})


def messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read all stored messages of a topic."""
    return archive(data_dir, topic).read(spark)


def read_repartitioned_messages(
    spark: SparkSession, data_dir: str, topic: str
) -> DataFrame:
    """Read :func:`messages`, repartitioning if needed so expensive payload work uses all cores."""
    return repartition_if_needed(messages(spark, data_dir, topic), "message_id")


def read_decoded_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read all stored messages of a topic and decode them with its schema."""
    return decode(
        read_repartitioned_messages(spark, data_dir, topic),
        parse_schema(TOPIC_SCHEMAS[topic]),
    )


def records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Return message_id, arrived_at and the fields of each valid record, one row per delivery.

    To deduplicate redelivered messages, select message_id with the fields needed and call
    ``distinct``, which is cheaper than deduplicating full payloads.
    """
    return _records(read_repartitioned_messages(spark, data_dir, topic), topic)


def read_sampled_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a sample of :func:`records` for hot key detection. Only the sample is decoded."""
    return _records(sample_for_skew(messages(spark, data_dir, topic)), topic)


def read_actions(
    spark: SparkSession, data_dir: str, actions: Sequence[str]
) -> DataFrame:
    """Read the activity :func:`records` whose action exactly matches one of ``actions``."""
    candidates_df = read_repartitioned_messages(spark, data_dir, ACTIVITY).filter(
        may_contain_any(actions)
    )
    return _records(candidates_df, ACTIVITY).filter(F.col("action").isin(*actions))


def extract_profile_changes(decoded_profiles_df: DataFrame) -> DataFrame:
    """Extract upserts (valid records) and deletes (tombstones) from decoded profile messages."""
    is_tombstone = "payload IS NULL AND msg_key IS NOT NULL"
    return decoded_profiles_df.filter(f"reason IS NULL OR {is_tombstone}").selectExpr(
        "IF(reason IS NULL, record.name, msg_key) AS name",
        "arrived_at",
        "message_id",
        "reason IS NOT NULL AS deleted",
        "record.city",
        "record.points",
    )


def _records(messages_df: DataFrame, topic: str) -> DataFrame:
    return select_valid_records(
        messages_df, parse_schema(TOPIC_SCHEMAS[topic]), ["message_id", "arrived_at"]
    )
