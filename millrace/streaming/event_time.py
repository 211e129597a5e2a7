"""Event-time validation and watermarking for jobs that run on an unbounded stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.replay import END_OF_INPUT
from millrace.sqltext import identifier

# Rejection reason for an otherwise valid record whose event time is too far from its arrival time.
OUT_OF_TOLERANCE = "off_time"
# The calendar repeats every 400 years, so this shifts any date past 1970 and keeps its weekday.
_EARLY_SHIFT = f"INTERVAL '{5 * 146_097}' DAY"


def flag_out_of_tolerance(
    decoded: DataFrame,
    field: str,
    tolerance_seconds: int,
    allow_pre_epoch: bool = False,
) -> DataFrame:
    """Set a rejection reason on valid records whose event time is outside the tolerance.

    A producer's clock can run far ahead, and a single such record would otherwise advance the
    watermark past all other records. Without ``allow_pre_epoch``, event times at or before Spark's
    initial watermark (the Unix epoch) are also flagged. A replay's end-of-input marker passes
    through with no event time.
    """
    event_time = f"record.{identifier(field)}"
    on_time = f"abs(arrived_at - {event_time}) <= INTERVAL '{tolerance_seconds}' SECOND"
    if not allow_pre_epoch:
        on_time += f" AND {event_time} > TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    is_end = f"arrived_at = {END_OF_INPUT}"
    reason = f"IF({is_end}, NULL, coalesce(reason, IF({on_time}, NULL, '{OUT_OF_TOLERANCE}')))"
    return decoded.withColumn("reason", F.expr(reason))


def with_watermark(
    records: DataFrame,
    field: str,
    tolerance_seconds: int,
    allow_pre_epoch: bool = False,
) -> DataFrame:
    """Apply a watermark that never drops an on-time record as late.

    One record may be ahead of its arrival time by the full tolerance and the next behind by the
    same amount, so the watermark delay is just over twice the tolerance. A replay's end-of-input
    marker advances the watermark, finalizing all open state, and is then filtered out.

    ``allow_pre_epoch`` shifts event times forward; :func:`restore_event_times` reverses the shift.
    """
    event_time = identifier(field)
    end_time = f"timestamp({END_OF_INPUT})"
    shifted_time = f"{event_time} + {_EARLY_SHIFT}" if allow_pre_epoch else event_time
    return (
        records.withColumn(
            field, F.expr(f"coalesce(timestamp({shifted_time}), {end_time})")
        )
        .withWatermark(field, f"{2 * tolerance_seconds + 1} seconds")
        # observe() blocks predicate pushdown, so every record advances the watermark,
        # regardless of the statement's filters.
        .observe("on_time", F.count("*").alias("records"))
        .filter(f"{event_time} < {end_time}")
    )


def restore_event_times(result: DataFrame) -> DataFrame:
    """Reverse the event-time shift. Event times are a result's only timezone-aware timestamps."""
    temp_cols = [f"_{index}" for index in range(len(result.columns))]
    select_exprs = (
        f"{col_name} - {_EARLY_SHIFT}" if sql_type == "timestamp" else col_name
        for col_name, (_, sql_type) in zip(temp_cols, result.dtypes)
    )
    return result.toDF(*temp_cols).selectExpr(*select_exprs).toDF(*result.columns)
