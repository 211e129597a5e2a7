"""Buffer messages until their interval closes.

Micro-batch boundaries depend on trigger timing, and a backlog arrives as a single batch. An
interval-scoped job needs complete intervals, so its messages pass through :class:`IntervalBuffer`.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import astuple, dataclass
from threading import Timer

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.timestamps import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from millrace.plans.batch import BatchProcessor
from millrace.plans.intervals import BATCH_START
from millrace.plans.spec import JobSpec
from millrace.storage import Folder, cached
from millrace.streaming.shared_input import SharedInput

# A restart reruns the latest batch, which needs the previous batch's state.
_RETAINED_STATE_VERSIONS = 3
_CLOCK_FILE = "_clock"

# A micro-batch's messages, with their earliest and latest arrival times in microseconds.
_Arrivals = tuple[DataFrame, int | None, int | None]


@dataclass(frozen=True)
class _TopicClock:
    """Current topic time, latest arrival and end of the last closed interval, in microseconds."""

    now: int
    latest_arrival: int
    closed_until: int

    @classmethod
    def of(cls, state_dir: Folder) -> _TopicClock:
        return cls(*map(int, (state_dir / _CLOCK_FILE).read().split()))

    @property
    def has_open_messages(self) -> bool:
        return self.latest_arrival >= self.closed_until


class IntervalBuffer:
    """A ``foreachBatch`` handler that passes only closed intervals to ``processor``.

    The topic clock tracks the latest arrival time. It advances with wall-clock time while the
    topic is idle, but pauses while the job is stopped, so a backlog is split like live traffic.
    An interval closes ``grace_seconds`` after its end. Messages that arrive after that are not
    dropped: their interval is processed again with only the late messages.

    Each micro-batch saves the clock and buffered messages in ``folder`` before any result is
    written, so a retried batch closes the same intervals. With ``shared``, the job's first
    micro-batch is shared with other jobs.
    """

    def __init__(
        self,
        spec: JobSpec,
        processor: BatchProcessor,
        folder: Folder,
        shared: SharedInput | None = None,
    ):
        self._live, self._input_has_ended = True, False
        self._spec = spec
        self._process = processor
        self._shared = shared
        self._states = folder / "states"
        self._alarms = folder / "alarms"
        self._length = spec.batch_seconds * MICROS_PER_SECOND
        self._last_call: float | None = None
        self._timer: Timer | None = None
        self._made: deque[list[Folder]] = deque([[]])

    def has_run(self) -> bool:
        return self._states.exists()

    def with_alarms(self, messages: DataFrame) -> DataFrame:
        """Add a heartbeat file source to force batches, as Spark skips triggers with no input."""
        self._alarms.create()
        reader = messages.sparkSession.readStream.option("ignoreMissingFiles", True)
        empty_stream = reader.text(self._alarms.path).filter("value = ''").select()
        return messages.unionByName(empty_stream, allowMissingColumns=True)

    def wake(self) -> None:
        """Write a heartbeat file so the next trigger runs a batch even without new messages."""
        temp_file = self._alarms.fresh("_draft")
        heartbeat_file = self._alarms.fresh("alarm")
        temp_file.write("wake")
        temp_file.publish_as(heartbeat_file)
        self._made[-1].append(heartbeat_file)

    def following(self, deliveries: Iterable[bool], resuming: bool) -> Iterator[bool]:
        """Wrap a bounded source's deliveries so that the last one closes all intervals."""
        self._live = False
        for is_last in deliveries:
            if is_last and resuming:
                # An interrupted batch is retried first, and it does not contain the end of input.
                yield False
            if is_last:
                self._input_has_ended = True
                self.wake()
            yield is_last

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        prev_dir, next_dir = (
            self._states / f"{version:012}" for version in (batch_id - 1, batch_id)
        )
        spark = arrived.sparkSession
        arrival_time = epoch_micros("arrived_at")
        created_paths = []
        has_started = self._last_call is not None
        if self._timer:
            self._timer.cancel()
        with self._hold(arrived, batch_id) as (messages, first_arrival, latest_arrival):
            if prev_dir.exists():
                prev_clock = _TopicClock.of(prev_dir)
                messages = messages.union(
                    spark.read.schema(arrived.schema).parquet(prev_dir.path)
                )
            elif first_arrival is not None or self._live and self._spec.run_idle:
                prev_clock = self._starting_at(first_arrival)
            else:
                return
            if not next_dir.exists():
                clock, temp_dir = self._advanced(
                    prev_clock, latest_arrival
                ), self._states.fresh("_draft")
                pending = messages if clock.has_open_messages else messages.limit(0)
                pending.filter(arrival_time >= clock.closed_until).write.parquet(
                    temp_dir.path
                )
                (temp_dir / _CLOCK_FILE).write(" ".join(map(str, astuple(clock))))
                temp_dir.publish_as(next_dir)
                created_paths.append(next_dir)
            clock = _TopicClock.of(next_dir)
            interval_starts = spark.range(
                prev_clock.closed_until, clock.closed_until, self._length
            )
            intervals = interval_starts.select(
                from_epoch_micros("id").alias(BATCH_START)
            )
            self._process(
                messages.filter(arrival_time < clock.closed_until), batch_id, intervals
            )
        self._retire(created_paths)
        if self._live and (self._spec.run_idle or clock.has_open_messages):
            self._ensure_next_batch(busy=has_started and latest_arrival is not None)

    def _hold(
        self, arrived: DataFrame, batch_id: int
    ) -> AbstractContextManager[_Arrivals]:
        if (
            batch_id == 0
            and self._shared
            and self._shared.is_current(arrived.sparkSession)
        ):
            return nullcontext(self._shared.once(_cached_arrivals, arrived))
        return _cached_arrivals(arrived)

    def _ensure_next_batch(self, busy: bool) -> None:
        """Send a heartbeat, deferred until a busy topic goes idle since Spark tracks every file."""
        if not busy:
            self.wake()
            return
        self._timer = Timer(2 * self._spec.batch_seconds, self.wake)
        self._timer.daemon = True
        self._timer.start()

    def _starting_at(self, first_arrival: int | None) -> _TopicClock:
        start = time.time_ns() // 1000 if first_arrival is None else first_arrival
        return _TopicClock(start, start, start - start % self._length)

    def _advanced(self, clock: _TopicClock, latest_arrival: int | None) -> _TopicClock:
        prev_call_time, self._last_call = self._last_call, time.monotonic()
        if latest_arrival is not None:
            now = max(clock.now, latest_arrival)
        elif prev_call_time is None or not self._live:
            now = clock.now
        else:
            now = clock.now + round(
                (self._last_call - prev_call_time) * MICROS_PER_SECOND
            )
        grace_micros = self._spec.grace_seconds * MICROS_PER_SECOND
        cutoff = now + self._length if self._input_has_ended else now - grace_micros
        latest = clock.latest_arrival if latest_arrival is None else latest_arrival
        closed_until = max(clock.closed_until, cutoff - cutoff % self._length)
        return _TopicClock(now, max(clock.latest_arrival, latest), closed_until)

    def _retire(self, created_paths: list[Folder]) -> None:
        self._made.append(created_paths)
        while len(self._made) > _RETAINED_STATE_VERSIONS:
            for folder in self._made.popleft():
                folder.remove()


@contextmanager
def _cached_arrivals(arrived: DataFrame) -> Iterator[_Arrivals]:
    arrival_time = epoch_micros("arrived_at")
    with cached(arrived) as messages:
        yield messages, *messages.select(
            F.min(arrival_time), F.max(arrival_time)
        ).first()
