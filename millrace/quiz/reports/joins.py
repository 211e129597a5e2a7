"""Reports built on equi-joins between topics and tables.

The shared account ``guest`` makes ``name`` a skewed join key, so each join either pre-aggregates
its large side or uses :func:`millrace.operators.skew.lookup`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.chains import trace_roots
from millrace.operators.skew import lookup, sample_for_skew
from millrace.quiz.tables import (
    SCORE_TOTAL,
    SCORES,
    read_actions,
    records,
    read_sampled_records,
    table,
)


def scores_with_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered learners' score records with the total and the learner's city and tier."""
    scores = records(spark, data_dir, SCORES).selectExpr(
        "message_id", "name", "age", f"{SCORE_TOTAL} AS total"
    )
    learners = table(spark, data_dir, "learners").select("name", "city", "tier")
    joined = lookup(
        scores, learners, "name", "inner", read_sampled_records(spark, data_dir, SCORES)
    )
    return joined.select("message_id", "name", "age", "total", "city", "tier")


def unknown_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score records whose name has no exact match among registered learners."""
    columns = ["message_id", "arrived_at", "name", "age"]
    scores = records(spark, data_dir, SCORES).select(columns)
    learners = table(spark, data_dir, "learners").select("name")
    unmatched = lookup(
        scores, learners, "name", "anti", read_sampled_records(spark, data_dir, SCORES)
    )
    return unmatched.select(columns)


def paying_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learners who have paid a positive amount at least once."""
    payers = (
        read_actions(spark, data_dir, ["pay"])
        .filter("amount > 0")
        .select("name")
        .distinct()
    )
    learners = table(spark, data_dir, "learners").select("name", "city", "tier")
    return learners.join(payers, "name", "semi")


def province_subject_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, refunds, net amount and payers by payer province and subject.

    Transactions with an unknown learner, city or course are excluded.
    """
    transactions = read_actions(spark, data_dir, ["pay", "refund"])
    transactions = transactions.select(
        "message_id", "name", "course", "action", "amount"
    ).distinct()
    subjects = table(spark, data_dir, "courses").select("course", "subject")
    user_totals = (
        lookup(transactions, subjects, "course", "inner")
        .groupBy("name", "subject")
        .agg(
            F.expr("count_if(action = 'pay') AS payments"),
            F.expr("count_if(action = 'refund') AS refunds"),
            F.sum("amount").alias("amount"),
        )
    )
    learners = table(spark, data_dir, "learners").select("name", "city")
    provinces = table(spark, data_dir, "cities").select("city", "province")
    return (
        lookup(user_totals.join(learners, "name"), provinces, "city", "inner")
        .groupBy("province", "subject")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("refunds").alias("refunds"),
            F.sum("amount").cast("decimal(20,2)").alias("net_amount"),
            F.expr("count_if(payments > 0) AS payers"),
        )
    )


def learner_attempt_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, fees, last start and feedback forms per learner, even if there are none."""
    attempts = table(spark, data_dir, "attempts").filter("name IS NOT NULL")
    attempt_stats = attempts.groupBy("name").agg(
        F.count("*").alias("attempts"),
        F.sum("fee").alias("fees"),
        F.max("started_at").alias("last_started"),
    )
    forms = table(spark, data_dir, "feedback_forms").select("form_id", "attempt_id")
    attempt_users = attempts.select("attempt_id", "name")
    form_counts = (
        lookup(forms, attempt_users, "attempt_id", "inner", sample_for_skew(forms))
        .groupBy("name")
        .agg(F.count_distinct("form_id").alias("forms"))
    )
    learners = table(spark, data_dir, "learners").select("name", "tier")
    joined = learners.join(attempt_stats, "name", "left").join(
        form_counts, "name", "left"
    )
    return joined.fillna({"attempts": 0, "forms": 0})


def topic_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic submissions with the archive's finished attempts by user, course and day."""
    submitted = read_actions(spark, data_dir, ["submit"]).selectExpr(
        "message_id", "name", "course", "date(event_time) AS day", "1 AS submissions"
    )
    archived = table(spark, data_dir, "attempts").selectExpr(
        "name", "course", "date(finished_at) AS day", "1 AS archived"
    )
    # Summing over the union is equivalent to a full outer join of the two counts, in one shuffle.
    counts = (
        submitted.distinct()
        .unionByName(archived.dropna(), allowMissingColumns=True)
        .groupBy("name", "course", "day")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.sum("archived").alias("archived"),
        )
    )
    status_expr = """CASE WHEN archived IS NULL THEN 'topic_only'
                     WHEN submissions IS NULL THEN 'archive_only'
                     WHEN submissions = archived THEN 'equal'
                     ELSE 'differs' END"""
    return counts.withColumn("status", F.expr(status_expr))


def course_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily attempts and fees per course for all months with any attempts."""
    attempts = table(spark, data_dir, "attempts").filter("started_at IS NOT NULL")
    daily_totals = attempts.groupBy("course", F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("attempts"), F.sum("fee").alias("fees")
    )
    # The number of months is bounded, so they fit in one array, exploded into days per course.
    months = attempts.selectExpr(
        "collect_set(trunc(date(started_at), 'month'))"
    ).scalar()
    date_spine = (
        table(spark, data_dir, "courses")
        .select("course", months.alias("months"))
        .selectExpr("course", "explode(months) AS month")
        .selectExpr("course", "explode(sequence(month, last_day(month))) AS day")
    )
    return date_spine.join(daily_totals, ["course", "day"], "left").selectExpr(
        "course",
        "day",
        "coalesce(attempts, 0) AS attempts",
        "coalesce(fees, 0.00) AS fees",
    )


def invite_roots_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each learner's invitation chain, flagging chains that have no root."""
    learner_roots = trace_roots(
        table(spark, data_dir, "learners"), "name", "invited_by"
    )
    return learner_roots.withColumn("endless", F.col("root").isNull())
