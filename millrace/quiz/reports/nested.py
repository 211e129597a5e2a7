"""Reports that explode or reshape arrays, maps and structs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.quiz.tables import PROFILES, SCORES, records, table


def explode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per score; an empty array yields one null-score row."""
    scores = (
        records(spark, data_dir, SCORES)
        .select("message_id", "name", "score")
        .distinct()
    )
    exploded = scores.selectExpr("*", "posexplode_outer(score) AS (position, points)")
    return exploded.select("message_id", "position", "name", "points")


def flatten_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each attempt into one row per answer and flatten the answer struct into columns."""
    attempts = table(spark, data_dir, "attempts")
    exploded = attempts.selectExpr("*", "posexplode(answers) AS (position, answer)")
    return exploded.select("attempt_id", "position", "course", "answer.*")


def unpivot_profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each profile's age, points, tag count and counters into (measure, value) rows."""
    profiles = records(spark, data_dir, PROFILES).selectExpr(
        "message_id",
        "age",
        "points",
        "size(tags) AS tags",
        "map_entries(counters) AS counters",
    )
    measures = """concat(
        map_entries(map('age', age, 'points', points, 'tags', tags)),
        transform(counters, c -> struct('counters.' || c.key AS key, bigint(c.value) AS value))
    )"""
    return profiles.distinct().selectExpr(
        "message_id", f"inline({measures}) AS (measure, value)"
    )


def score_array_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter scores to 0-100 and derive each message's top 3, distinct values, deltas and weighted sum."""
    valid_scores = records(spark, data_dir, SCORES).selectExpr(
        "message_id", "filter(score, points -> points BETWEEN 0 AND 100) AS kept"
    )
    return valid_scores.distinct().selectExpr(
        "message_id",
        "kept",
        "slice(sort_array(kept, false), 1, 3) AS top_three",
        "sort_array(array_distinct(kept)) AS distinct_scores",
        "transform(slice(kept, 2, size(kept)), (points, at) -> points - kept[at]) AS changes",
        """aggregate(transform(kept, (points, at) -> points * (at + 1L)), 0L,
                     (total, weighted) -> total + weighted) AS weighted_total""",
        "array_contains(kept, 100) AS has_perfect",
    )


def profile_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each profile's device maps, then its labels, keeping the last non-null value per key."""
    profiles = records(spark, data_dir, PROFILES).selectExpr(
        "message_id",
        "transform(concat(devices, array(labels)), m -> map_entries(m)) AS maps",
    )
    entries = (
        profiles.distinct()
        .selectExpr(
            "message_id",
            "size(maps) AS layers",
            "posexplode_outer(maps) (layer, pairs)",
        )
        .selectExpr(
            "message_id", "layer", "layer = layers - 1 AS is_label", "inline(pairs)"
        )
        .filter("value IS NOT NULL")
    )
    return entries.groupBy("message_id", F.col("key").alias("property")).agg(
        F.max_by("value", "layer").alias("value"),
        F.expr("IF(bool_or(is_label), 'labels', 'devices') AS origin"),
        F.expr("int(count(*) - 1) AS overridden"),
    )
