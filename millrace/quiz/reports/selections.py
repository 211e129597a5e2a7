"""Reports that filter attempts or add derived columns to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.conversions import is_finite
from millrace.operators.skew import lookup, sample_for_skew
from millrace.operators.timestamps import seconds_between
from millrace.quiz.tables import table
from millrace.storage import materialize


def attempt_computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each attempt's setting, duration, outcome, fee due and marks per study hour."""
    duration = seconds_between("started_at", "finished_at")
    has_finite_hours = F.expr(is_finite("study_hours"))
    return table(spark, data_dir, "attempts").select(
        "attempt_id",
        F.expr("""coalesce(
            map('web', 'remote', 'app', 'remote', 'kiosk', 'on_site', 'paper', 'on_site')[channel],
            'other') AS setting"""),
        F.when(F.expr("finished_at >= started_at"), duration).alias("duration_seconds"),
        F.expr("""CASE WHEN finished_at IS NULL THEN 'unfinished'
                       WHEN mark IS NULL THEN 'unmarked'
                       WHEN mark >= 60 THEN 'high'
                       ELSE 'low' END AS outcome"""),
        F.expr("coalesce(fee, 0.00) AS fee_due"),
        F.when(has_finite_hours, F.try_divide("mark", "study_hours")).alias(
            "mark_per_hour"
        ),
    )


def attempt_review_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borderline or unfinished attempts that need manual review.

    Excludes guests, paper attempts, drawing and history courses, and malformed course codes.
    """
    for_review = table(spark, data_dir, "attempts").filter(r"""
        (mark BETWEEN 50 AND 65 OR finished_at IS NULL)
        AND course RLIKE r'\A[A-Z]{3}-[0-9]{3}\z' AND left(course, 3) NOT IN ('DRA', 'HIS')
        AND name NOT LIKE 'guest%'
        AND NOT channel <=> 'paper'
    """)
    return for_review.select("attempt_id", "name", "course", "channel", "mark")


def above_course_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered learners' attempts that have feedback and a mark above the course mean."""
    marked_attempts = table(spark, data_dir, "attempts").filter(
        "course IS NOT NULL AND mark IS NOT NULL"
    )
    marked_attempts = marked_attempts.select("attempt_id", "name", "course", "mark")
    course_totals = marked_attempts.groupBy("course").agg(
        F.sum("mark").alias("total"), F.count("*").alias("n")
    )
    # Few attempts have feedback, so apply this semi join first. IDs are unique, so it needs no salting.
    ids_with_feedback = (
        table(spark, data_dir, "feedback_forms").select("attempt_id").distinct()
    )
    candidates = marked_attempts.join(ids_with_feedback, "attempt_id", "semi")
    sample = sample_for_skew(marked_attempts)
    with_totals = lookup(
        candidates, materialize(course_totals), "course", "inner", sample
    )
    learners = table(spark, data_dir, "learners").select("name")
    return lookup(
        with_totals.filter("mark * n > total"), learners, "name", "semi", sample
    ).selectExpr("attempt_id", "course", "mark", "total / n AS course_mean")
