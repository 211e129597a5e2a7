"""Set operations on (name, course) pairs from the topic's start events and archived attempts.

Both the set and multiset form of every operation are derived from each pair's count per source,
which takes a single pre-aggregated shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.quiz.tables import read_actions, table


def enrolment_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in either source, with their UNION ALL row count as ``copies``."""
    return _count_enrolments(spark, data_dir).selectExpr(
        "name", "course", "in_topic + in_archive AS copies"
    )


def enrolment_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in both sources, with their INTERSECT ALL row count as ``copies``."""
    intersection = _count_enrolments(spark, data_dir).filter(
        "in_topic > 0 AND in_archive > 0"
    )
    return intersection.selectExpr(
        "name", "course", "least(in_topic, in_archive) AS copies"
    )


def enrolment_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that occur more often in the archive than in the topic.

    ``copies`` is the EXCEPT ALL row count; ``only_in_archive`` flags the pairs EXCEPT returns.
    """
    difference = _count_enrolments(spark, data_dir).filter("in_archive > in_topic")
    return difference.selectExpr(
        "name",
        "course",
        "in_archive - in_topic AS copies",
        "in_topic = 0 AS only_in_archive",
    )


def _count_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    start_events = read_actions(spark, data_dir, ["start"]).selectExpr(
        "name", "course", "true AS streamed"
    )
    attempts = table(spark, data_dir, "attempts").selectExpr(
        "name", "course", "false AS streamed"
    )
    return (
        start_events.unionByName(attempts)
        .groupBy("name", "course")
        .agg(
            F.expr("count_if(streamed) AS in_topic"),
            F.expr("count_if(NOT streamed) in_archive"),
        )
    )
