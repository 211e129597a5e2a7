"""Route late records to a side output, which Spark's built-in watermarks do not support."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.concurrency import meanwhile
from millrace.operators.skew import lookup
from millrace.operators.timestamps import floor_time
from millrace.sinks.base import Sink
from millrace.sinks.folders import ParquetSink
from millrace.storage import Folder, cached

# One row per interval: its maximum event time and the maximum across all earlier intervals.
_WATERMARK_STATE_SCHEMA = (
    "batch_start TIMESTAMP_NTZ, latest TIMESTAMP_NTZ, earlier TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class LateRecordSplitter(Sink):
    """Routes each record to ``late`` or ``timely``, adding batch_start and watermark columns.

    Records are bucketed into intervals by ``arrived_at``. An interval's watermark is the maximum
    ``event_time`` of all earlier intervals minus the allowed lateness; the first has none. A record
    is late if its event time is before its watermark. Micro-batches must contain complete
    intervals, in order. Each saves its watermark state in ``state`` for the next batch to read.
    """

    late: Sink
    timely: Sink
    state: Folder
    event_time: str
    interval_seconds: int
    allowance_seconds: int

    def write(self, df: DataFrame, batch_id: int) -> None:
        store = ParquetSink(self.state)
        interval_start = floor_time("arrived_at", self.interval_seconds)
        with cached(df.withColumn("batch_start", interval_start)) as records:
            prev_state = (
                store.read(_WATERMARK_STATE_SCHEMA, batch_id - 1)
                if batch_id > 0
                else None
            )
            store.write(self._advance(prev_state, records), batch_id)
            watermarks = store.read(_WATERMARK_STATE_SCHEMA, batch_id).selectExpr(
                "batch_start",
                f"earlier - INTERVAL '{self.allowance_seconds}' SECOND AS watermark",
            )
            joined = lookup(records, watermarks, "batch_start")
            is_late = F.coalesce(
                F.col(self.event_time) < F.col("watermark"), F.lit(False)
            )
            with meanwhile(
                df.sparkSession, self.late.write, joined.filter(is_late), batch_id
            ):
                self.timely.write(joined.filter(~is_late), batch_id)

    def _advance(self, prev_state: DataFrame | None, records: DataFrame) -> DataFrame:
        max_times = records.groupBy("batch_start").agg(
            F.max(self.event_time).alias("latest")
        )
        if prev_state is not None:
            # The previous maximum gets a null batch_start, so it sorts before every interval.
            prev_max = prev_state.selectExpr("max(latest) AS latest")
            max_times = max_times.unionByName(prev_max, allowMissingColumns=True)
        # This unpartitioned window has one row per interval in the batch, regardless of volume.
        window = Window.orderBy("batch_start").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return max_times.withColumn("earlier", F.max("latest").over(window))
