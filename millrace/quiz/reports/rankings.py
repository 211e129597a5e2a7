"""Ranking and window reports per course, per user or across the whole topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.ordered import (
    Farthest,
    Nearest,
    OrderedGroups,
    TrailingValues,
    WindowFrame,
    Sum,
)
from millrace.operators.skew import lookup, sample_for_skew
from millrace.operators.timeline import trailing_sums
from millrace.quiz.tables import SCORE_TOTAL, SCORES, records, table
from millrace.storage import materialize

LEADERBOARD_SIZE = 100


def course_mark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marked attempt's ranks, cumulative distribution and quartile within its course.

    The metrics are derived from each course's mark histogram. Only breaking ties between equal
    marks, by attempt_id, requires a pass over the individual attempts.
    """
    keys = ["course", "mark"]
    attempts = table(spark, data_dir, "attempts").select("attempt_id", *keys)
    marked_attempts = attempts.filter("course IS NOT NULL AND mark IS NOT NULL")
    over_mark_desc = "OVER (PARTITION BY course ORDER BY mark DESC)"
    mark_ranks = (
        marked_attempts.groupBy(keys)
        .count()
        .selectExpr(
            *keys,
            "sum(count) OVER (PARTITION BY course) AS n",
            f"sum(count) {over_mark_desc} AS at_or_above",
            f"sum(count) {over_mark_desc} - count AS higher",
            f"count(*) {over_mark_desc} AS dense_place",
        )
    )
    numbered = OrderedGroups(marked_attempts, keys, ["attempt_id"]).fold(
        among_equals=Sum(F.lit(1))
    )
    ranked = lookup(
        numbered,
        materialize(mark_ranks),
        keys,
        "inner",
        sample_for_skew(marked_attempts),
    )
    # As in ntile(4), each quartile has n DIV 4 rows and the first n % 4 get one extra row.
    past_quartile_exprs = (
        f"int(place > {q} * (n DIV 4) + least({q}, n % 4))" for q in (1, 2, 3)
    )
    return ranked.withColumn("place", F.expr("higher + among_equals")).selectExpr(
        "attempt_id",
        *keys,
        "place",
        "higher + 1 AS shared_place",
        "dense_place",
        "higher / greatest(n - 1, 1) AS relative_place",
        "at_or_above / n AS share_at_or_above",
        f"1 + {' + '.join(past_quartile_exprs)} AS quartile",
    )


def attempt_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, lead, first and latest marks, running fees and a 5-attempt moving mean per user."""
    attempts = table(spark, data_dir, "attempts").filter(
        "name IS NOT NULL AND started_at IS NOT NULL"
    )
    mark_struct = F.struct("mark")
    windowed = OrderedGroups(attempts, ["name"], ["started_at", "attempt_id"]).fold(
        previous=Nearest(mark_struct, WindowFrame.BEFORE),
        next=Nearest(mark_struct, WindowFrame.AFTER),
        first=Farthest(mark_struct),
        latest_mark=Nearest("mark"),
        fees=Sum("fee"),
        recent=TrailingValues("mark", 5),
    )
    return windowed.withColumn(
        "marks", F.expr("array_compact(recent.value)")
    ).selectExpr(
        "attempt_id",
        "name",
        "previous.mark AS previous_mark",
        "next.mark AS next_mark",
        "first.mark AS first_mark",
        "latest_mark",
        "CAST(coalesce(fees, 0) AS DECIMAL(20,2)) AS running_fees",
        "try_divide(aggregate(marks, 0L, (sum, mark) -> sum + mark), size(marks)) AS moving_mean",
    )


def trailing_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attempt, total its course's attempts and fees over the hour up to its start."""
    attempts = table(spark, data_dir, "attempts").filter(
        "course IS NOT NULL AND started_at IS NOT NULL"
    )
    sum_exprs = {
        "attempts_last_hour": F.lit(1),
        "fees_last_hour": F.expr("coalesce(fee, 0.00)"),
    }
    rolling_totals = trailing_sums(
        attempts, "course", "started_at", "attempt_id", 3600, sum_exprs
    )
    return rolling_totals.withColumn(
        "fees_last_hour", F.col("fees_last_hour").cast("decimal(20,2)")
    )


def course_top_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three attempts per course by mark, breaking ties by earliest start.

    Each task keeps only its local top three per course before the shuffle, so hot keys are cheap.
    """
    rank_window = Window.partitionBy("course").orderBy(
        F.desc("mark"), F.asc_nulls_last("started_at"), "attempt_id"
    )
    return (
        table(spark, data_dir, "attempts")
        .filter("course IS NOT NULL AND mark IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 3")
        .select("course", "place", "attempt_id", "name", "mark")
    )


def global_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by total score across the whole topic."""
    scores = records(spark, data_dir, SCORES).selectExpr(
        "message_id", "name", f"{SCORE_TOTAL} AS total"
    )
    sort_order = [F.desc("total"), F.asc("name")]
    top_users = (
        scores.distinct()
        .groupBy("name")
        .agg(F.sum("total").alias("total"), F.count("*").alias("records"))
        .orderBy(*sort_order)
        .limit(LEADERBOARD_SIZE)
    )
    return top_users.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )
