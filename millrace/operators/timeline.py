"""Temporal joins and window aggregations that avoid generating row pairs.

Each operator unions its inputs into one timeline per key and computes its result from running
aggregates. The cost is one sort regardless of how many rows overlap, and hot keys are split by
:class:`millrace.operators.ordered.OrderedGroups`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import Nearest, OrderedGroups, WindowFrame, Sum
from millrace.storage import materialize

_SORT_COLUMNS = ["_time", "_step", "_id"]


def _timeline_position(time_col: Column | str, step: int, id_col: str) -> list[Column]:
    """Return a row's timeline sort columns; ``step`` orders row types with the same timestamp."""
    time_col = F.col(time_col) if isinstance(time_col, str) else time_col
    return [
        time_col.alias("_time"),
        F.lit(step).alias("_step"),
        F.col(id_col).alias("_id"),
    ]


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, id_col: str, into: str
) -> DataFrame:
    """Add the latest change for each row's key at or before its time, as the struct ``into``.

    Both inputs must have non-null ``key``, ``time_col`` and ``id_col`` columns. Ties between
    changes are broken by the highest id. ``into`` is null if there is no change yet. Duplicate
    rows are adjacent on the timeline, and only the first is kept.
    """
    updates = changes.select(
        key, time_col, id_col, F.lit(0).alias("_step"), F.struct("*").alias(into)
    )
    probes = df.withColumn("_step", F.lit(1))
    timeline = materialize(probes.unionByName(updates, allowMissingColumns=True))
    sort_cols = [time_col, "_step", id_col]
    windowed = OrderedGroups(timeline, [key], sort_cols).fold(
        **{into: Nearest(into, WindowFrame.BEFORE)},
        _previous=Nearest(F.struct(*sort_cols), WindowFrame.BEFORE),
    )
    is_duplicate = F.struct(*sort_cols).eqNullSafe(F.col("_previous"))
    return windowed.filter((F.col("_step") == 1) & ~is_duplicate).select(
        *df.columns, into
    )


def aggregate_events_in_ranges(
    ranges: DataFrame, events: DataFrame, sums: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the events with a matching key in each time range, inclusive of both bounds.

    ``ranges`` has the columns id, key, start and end; ``events`` has id, key and time. The result
    has one row per range that contains events: id, the named ``sums``, first_event, last_event.
    """
    ranges = ranges.filter("key IS NOT NULL AND start <= end")
    boundaries = ranges.select(
        "key",
        F.inline(
            F.array(
                F.struct(*_timeline_position("start", 0, "id")),
                F.struct(*_timeline_position("end", 2, "id")),
            )
        ),
    )
    value_cols = [value.alias(name) for name, value in sums.items()]
    event_rows = events.filter("time IS NOT NULL").select(
        "key", *_timeline_position("time", 1, "id"), *value_cols
    )
    timeline = materialize(event_rows.unionByName(boundaries, allowMissingColumns=True))

    event_time = F.expr("IF(_step = 1, _time, NULL)")
    windowed = OrderedGroups(timeline, ["key"], _SORT_COLUMNS).fold(
        **{name: Sum(name) for name in sums},
        _next=Nearest(event_time, WindowFrame.AFTER),
        _previous=Nearest(event_time),
    )
    sign = F.expr("IF(_step = 0, -1, 1)")
    return (
        windowed.filter("_step <> 1")
        .groupBy(F.col("_id").alias("id"))
        .agg(
            *(F.sum(sign * F.col(name)).alias(name) for name in sums),
            F.expr("max(_next) FILTER (WHERE _step = 0) AS first_event"),
            F.expr("max(_previous) FILTER (WHERE _step = 2) AS last_event"),
        )
        .filter("first_event <= last_event")
    )


def trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    window_seconds: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return ``id_col``, ``key``, ``time_col`` and the named sums over each row's trailing window.

    The window covers rows with the same key from ``window_seconds`` before the row up to its own
    time, including both bounds and all ties. A row is added to the running sums at its timestamp
    and subtracted just after ``window_seconds``, so the cost doesn't depend on rows per window.
    """

    def build_entry(timestamp: Column | str, step: int, sign: int) -> Column:
        deltas = ((value * sign).alias(name) for name, value in sums.items())
        return F.struct(*_timeline_position(timestamp, step, id_col), *deltas)

    expiry = F.col(time_col) + F.expr(f"INTERVAL '{window_seconds}.000001' SECOND")
    entries = F.array(
        build_entry(time_col, 0, 1),
        build_entry(expiry, 0, -1),
        build_entry(time_col, 1, 0),
    )
    timeline = df.select(key, F.inline(entries))
    windowed = OrderedGroups(timeline, [key], _SORT_COLUMNS).fold(
        **{name: Sum(name) for name in sums}
    )
    return windowed.filter("_step = 1").select(
        F.col("_id").alias(id_col), key, F.col("_time").alias(time_col), *sums
    )
