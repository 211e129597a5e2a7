"""Reports built on range, as-of and inequality joins, all avoiding nested loop joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.peers import compare_with_peers
from millrace.operators.ranges import range_join
from millrace.operators.timeline import as_of_join, aggregate_events_in_ranges
from millrace.operators.timestamps import floor_time
from millrace.quiz.tables import (
    ACTIVITY,
    PROFILES,
    SCORE_TOTAL,
    SCORES,
    read_decoded_messages,
    extract_profile_changes,
    records,
    read_sampled_records,
    table,
)


def attempt_grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each marked attempt to every grade band that contains its mark; bands may overlap."""
    marks = table(spark, data_dir, "attempts").select("attempt_id", "mark")
    bands = table(spark, data_dir, "grade_bands")
    graded = range_join(marks, "mark", bands, "low_mark", "high_mark")
    return graded.select("attempt_id", "band_id", "mark", "scheme", "grade")


def activity_during_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's event count, hint count and first and last event per attempt with activity."""
    intervals = table(spark, data_dir, "attempts").selectExpr(
        "attempt_id AS id", "name AS key", "started_at AS start", "finished_at AS end"
    )
    events = records(spark, data_dir, ACTIVITY).selectExpr(
        "message_id AS id",
        "name AS key",
        "event_time AS time",
        "int(action = 'hint') AS is_hint",
    )
    sum_exprs = {"events": F.lit(1), "hints": F.col("is_hint")}
    return aggregate_events_in_ranges(
        intervals, events.distinct(), sum_exprs
    ).withColumnRenamed("id", "attempt_id")


def scores_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score record to its sender's city and points as of its arrival time."""
    scores = records(spark, data_dir, SCORES).select("message_id", "arrived_at", "name")
    changes = extract_profile_changes(read_decoded_messages(spark, data_dir, PROFILES))
    joined = as_of_join(
        scores, changes, "name", "arrived_at", "message_id", into="profile"
    )
    return joined.selectExpr(
        "message_id",
        "name",
        "IF(profile.deleted, NULL, profile.message_id) AS profile_message_id",
        "profile.city",
        "profile.points",
    )


def batch_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score total with those from other users of the same age in the same second."""

    def select_score_totals(scores: DataFrame) -> DataFrame:
        batch_start = floor_time("arrived_at", 1).alias("batch_start")
        return scores.select(
            "message_id", batch_start, "age", "name", F.expr(f"{SCORE_TOTAL} AS total")
        )

    score_totals = select_score_totals(records(spark, data_dir, SCORES)).distinct()
    sample = select_score_totals(read_sampled_records(spark, data_dir, SCORES))
    peer_stats = compare_with_peers(
        score_totals, ["batch_start", "age"], "name", "total", sample
    )
    return peer_stats.selectExpr(
        "message_id",
        "batch_start",
        "total",
        "peers",
        "beaten",
        "best_peer AS best_peer_total",
    )
