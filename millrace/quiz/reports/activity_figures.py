"""Aggregations over the activity topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.funnel import count_stages_reached
from millrace.quiz.tables import ACTIVITY, records

ACTIONS = ("open", "start", "hint", "submit", "pay", "refund")

# Funnel stages in order, mapping each action to its output count column.
FUNNEL = {"open": "opened", "start": "started", "submit": "submitted", "pay": "paid"}


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, distinct users and amounts over a cube of day, action and OS.

    ``rolled_up`` is the grouping ID bitmask of rolled-up dimensions: 4 day, 2 action, 1 OS.
    """
    # The cube expands each input row eightfold, so pre-aggregate by user and dimensions first.
    user_totals = (
        records(spark, data_dir, ACTIVITY)
        .groupBy(
            F.expr("date(event_time) AS day"),
            "action",
            F.expr("attrs['os'] AS os"),
            "name",
        )
        .agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
    )
    cube = user_totals.cube("day", "action", "os").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("events"),
        F.count_distinct("name").alias("people"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
    return cube.select("rolled_up", "day", "action", "os", "events", "people", "amount")


def course_action_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each course's event counts into one column per known action, plus ``others``."""
    action = F.col("action")
    action_counts = [F.count_if(action == name).alias(f"{name}s") for name in ACTIONS]
    other_count = F.count_if(~action.isin(*ACTIONS)).alias("others")
    return (
        records(spark, data_dir, ACTIVITY)
        .groupBy("course")
        .agg(*action_counts, other_count)
    )


def course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per course who reached each funnel stage: open, start, submit, then pay."""
    events = records(spark, data_dir, ACTIVITY)
    user_stages = count_stages_reached(
        events, ["course", "name"], "event_time", "action", list(FUNNEL)
    )
    stage_counts = [
        F.count_if(F.col("stages") > stage_index).alias(name)
        for stage_index, name in enumerate(FUNNEL.values())
    ]
    funnel = user_stages.groupBy("course").agg(*stage_counts).filter("opened > 0")
    return funnel.withColumn("conversion", F.try_divide("paid", "opened"))
