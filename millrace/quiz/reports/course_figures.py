"""Aggregations over the attempt archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.conversions import is_finite
from millrace.operators.ordered import BLOCK_COLUMN, OrderedGroups
from millrace.operators.skew import lookup
from millrace.quiz.tables import table

# Statistics within this tolerance of zero are treated as rounding error and reported as 0.
_EPSILON = 1e-9


def busy_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, distinct counts, mean mark and fees for courses with at least 5 users."""
    return spark.sql(
        """
        SELECT course, count(*) AS attempts, count(mark) AS marked,
               count(DISTINCT name) AS people, count(DISTINCT channel) AS channels,
               count(DISTINCT date(started_at)) AS days, avg(mark) AS mean_mark,
               sum(fee) AS fees, sum(DISTINCT fee) AS distinct_fees
        FROM {attempts}
        GROUP BY course
        HAVING people >= 5
        """,
        attempts=table(spark, data_dir, "attempts"),
    )


def fee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total attempts and fees by course, by subject, by month and overall, tagged by ``level``."""
    subjects = table(spark, data_dir, "courses").select("course", "subject")
    attempts = table(spark, data_dir, "attempts").selectExpr(
        "course", "trunc(date(started_at), 'month') AS month", "fee"
    )
    # Grouping sets copy each input row once per set, so pre-aggregate at the finest grain.
    return spark.sql(
        """
        WITH finest AS (
            SELECT subject, course, month, count(*) AS attempts, sum(fee) AS fees
            FROM {attempts} GROUP BY subject, course, month
        )
        SELECT CASE WHEN grouping(course) = 0 THEN 'course'
                    WHEN grouping(subject) = 0 THEN 'subject'
                    WHEN grouping(month) = 0 THEN 'month'
                    ELSE 'all' END AS level,
               subject, course, month,
               sum(attempts) AS attempts, CAST(sum(fees) AS DECIMAL(20,2)) AS fees
        FROM finest
        GROUP BY GROUPING SETS ((subject, course), (subject), (month), ())
        """,
        attempts=lookup(attempts, subjects, "course"),
    )


def course_mark_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each course's marks and their correlation with study hours."""
    valid_attempts = table(spark, data_dir, "attempts").filter(
        f"course IS NOT NULL AND mark IS NOT NULL AND {is_finite('study_hours')}"
    )
    marks_vary = "min(mark) < max(mark)"
    hours_vary = "min(study_hours) < max(study_hours)"
    pearson = "try_divide(covar_pop(mark, study_hours), stddev_pop(mark) * stddev_pop(study_hours))"
    stat_exprs = {
        "mean_mark": "avg(mark)",
        "var_mark": "var_samp(mark)",
        "stddev_mark": "stddev_samp(mark)",
        "covar": "covar_samp(mark, study_hours)",
        "correlation": f"IF({marks_vary} AND {hours_vary}, {pearson}, NULL)",
        "skew": f"IF({marks_vary}, skewness(mark), NULL)",
        "excess_kurtosis": f"IF({marks_vary}, kurtosis(mark), NULL)",
    }
    course_stats = valid_attempts.groupBy("course").agg(
        F.count("*").alias("n"),
        *(F.expr(sql).alias(name) for name, sql in stat_exprs.items()),
    )
    return course_stats.withColumns(
        {
            name: F.expr(f"IF(abs({name}) <= {_EPSILON}, 0D, {name})")
            for name in stat_exprs
        }
    )


def course_mark_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's exact quartiles and 95th percentile from a histogram of its marks."""
    marked_attempts = table(spark, data_dir, "attempts").filter("mark IS NOT NULL")
    histogram = marked_attempts.groupBy("course", "mark").count()
    percentiles = F.percentile("mark", [0.25, 0.5, 0.75, 0.95], F.col("count"))
    return (
        histogram.groupBy("course")
        .agg(F.sum("count").alias("n"), percentiles.alias("p"))
        .selectExpr(
            "course", "n", "p[0] AS p25", "p[1] AS p50", "p[2] AS p75", "p[3] AS p95"
        )
    )


def learner_course_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the time-ordered marks and distinct channels for each user and course.

    Skewed groups are sorted in blocks across tasks, and their marks are merged without sort keys.
    """
    keys = ["name", "course"]
    attempts = table(spark, data_dir, "attempts").filter(
        "name IS NOT NULL AND course IS NOT NULL AND started_at IS NOT NULL"
    )
    groups = OrderedGroups(attempts, keys, ["started_at", "attempt_id"])
    timestamped_marks = (
        "collect_list(IF(mark IS NULL, NULL, struct(started_at, attempt_id, mark)))"
    )
    histories = groups.rows.groupBy(*keys, BLOCK_COLUMN).agg(
        F.expr(f"sort_array({timestamped_marks}).mark AS marks"),
        F.collect_set("channel").alias("channels"),
    )
    if groups.has_hot_groups:
        histories = histories.groupBy(*keys).agg(
            F.expr(
                f"flatten(sort_array(collect_list(struct({BLOCK_COLUMN}, marks))).marks) AS marks"
            ),
            F.expr("array_distinct(flatten(collect_list(channels))) AS channels"),
        )
    return histories.selectExpr(
        *keys,
        "marks",
        "sort_array(channels) AS channels",
        "try_element_at(marks, 1) AS first_mark",
        "try_element_at(marks, -1) AS last_mark",
    )
