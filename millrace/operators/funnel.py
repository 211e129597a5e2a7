"""Funnel analysis: measure each group's progress through a fixed sequence of stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sqltext import let


def count_stages_reached(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_col: str,
    stages: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and a ``stages`` column counting the stages each group completed in order.

    A stage is reached by the first event with a matching ``step_col`` at or after the time the
    previous stage was reached. ``time_col`` must be a timestamp with second precision.

    To avoid collecting an entire group, events are aggregated per day, where second precision
    bounds the number of distinct events. Each day is reduced to a small transition table mapping
    starting stage to ending stage. The daily tables are then applied in chronological order.
    """
    stage_number = F.array_position(F.lit(list(stages)), F.col(step_col)).cast("int")
    stage_events = events.select(
        *keys, F.col(time_col).alias("_time"), stage_number.alias("_stage")
    )
    advance_stage = "(reached, stage) -> IF(stage = reached + 1, stage, reached)"
    transition_table = let(
        "steps",
        "sort_array(_events)._stage",
        f"transform(sequence(0, {len(stages)}), begun -> aggregate(steps, begun, {advance_stage}))",
    )
    daily_transitions = (
        stage_events.filter("_stage > 0")
        .groupBy(*keys, F.to_date("_time").alias("_day"))
        .agg(F.collect_set(F.struct("_time", "_stage")).alias("_events"))
        .selectExpr(*keys, "_day", f"{transition_table} AS _outcomes")
    )
    sorted_tables = "sort_array(collect_list(struct(_day, _outcomes)))._outcomes"
    return daily_transitions.groupBy(*keys).agg(
        F.expr(
            f"aggregate({sorted_tables}, 0, (reached, outcome) -> outcome[reached]) AS stages"
        )
    )
