"""Process one bounded batch: decode, validate, enrich, run the statement and write."""

from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row

from millrace.operators.decode import is_decoded
from millrace.operators.encode import encode
from millrace.operators.enrich import enrich
from millrace.operators.sizing import repartition_if_needed
from millrace.operators.timestamps import floor_time
from millrace.plans.intervals import (
    BATCH_START,
    generate_intervals_for_dates,
    run_by_batch_start,
    run_per_interval,
)
from millrace.plans.job import Job
from millrace.plans.screening import PersistStrategy, MessageValidator, SideOutputs
from millrace.plans.spec import OnInvalid, Scope, SpecError
from millrace.plans.statement import SOURCE
from millrace.sinks.base import Sink, WriterIdentity
from millrace.sources.base import Source, estimate_batch_count
from millrace.storage import Folder, cached, scratch_folder, stored


class BatchProcessor:
    """A ``foreachBatch`` callable that processes raw or decoded messages and writes to a sink.

    For interval-scoped jobs, messages are assigned to intervals by arrival time, and each call
    must contain complete intervals. For other jobs, all messages in a call form one batch.
    """

    def __init__(
        self,
        job: Job,
        sink: Sink,
        side_outputs: SideOutputs,
        hold: PersistStrategy = cached,
    ):
        self._job = job
        self._sink = sink
        self._by_arrival = job.spec.scope == Scope.INTERVAL
        self._keep = [
            *([BATCH_START] if self._by_arrival else []),
            *job.spec.message_columns,
        ]
        self._hold = hold
        self._screen = MessageValidator(
            job.spec.on_invalid,
            self._keep,
            side_outputs,
            hold,
            overlap=not job.remote_lookups,
        )

    def __call__(
        self,
        messages: DataFrame,
        batch_id: int,
        elapsed_intervals: DataFrame | None = None,
    ) -> None:
        """Process a batch. ``elapsed_intervals`` defaults to all intervals of the arrival dates."""
        job = self._job
        decoded = (
            messages
            if is_decoded(messages)
            else job.decode(repartition_if_needed(messages, "payload"))
        )
        with (
            self._screen(
                decoded.select("*", self._batch_start()), batch_id
            ) as validated,
            self._records(validated.passed) as records,
            scratch_folder(messages.sparkSession) as scratch,
        ):
            records = self._with_replies(records, scratch)
            if self._by_arrival:
                intervals = self._intervals(
                    messages, elapsed_intervals, validated.skipped
                )
                if job.spec.by_batch_start:
                    result = run_by_batch_start(job.statement, records, intervals)
                else:
                    result = run_per_interval(
                        job.statement, records, intervals, scratch
                    )
            elif validated.skipped is not None and not validated.skipped.isEmpty():
                return
            else:
                result = job.statement.apply(records)
            interval_col = self._sink.interval_column if self._by_arrival else None
            deliver(
                job.sink_rows(result, interval_col), batch_id, self._sink, job.spec.echo
            )

    def _batch_start(self) -> Column:
        """Return the interval start, from arrival time in interval scope or else the current time."""
        now = f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S}'"
        timestamp = "arrived_at" if self._by_arrival else now
        return floor_time(timestamp, self._job.spec.batch_seconds).alias(BATCH_START)

    def _records(self, accepted_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Build the ``source`` table, persisting it if it is reused and not already persisted."""
        job = self._job
        records = accepted_df.select(*self._keep, "record.*")
        num_reads = len(job.remote_lookups) + job.statement.sql_text.lower().count(
            SOURCE
        )
        if num_reads > 1 and job.spec.on_invalid in (OnInvalid.DROP, OnInvalid.NULL):
            return self._hold(records)
        return nullcontext(records)

    def _with_replies(self, records: DataFrame, scratch: Folder) -> DataFrame:
        """Add each lookup's response. Keys that need no earlier response are read before the joins."""
        enriched, response_cols = records, []
        for lookup in self._job.remote_lookups:
            key_source = (
                enriched if any(map(lookup.may_read, response_cols)) else records
            )
            enriched = enrich(
                enriched,
                lookup.keys,
                lookup.endpoint,
                lookup.transport,
                lookup.into,
                scratch,
                key_source,
            )
            response_cols.append(lookup.into)
        return enriched

    def _intervals(
        self,
        messages: DataFrame,
        elapsed_intervals: DataFrame | None,
        skipped: DataFrame | None,
    ) -> DataFrame:
        """Return the batch_start of each interval that the statement should run for."""
        active_intervals = messages.select(self._batch_start())
        if not (self._job.spec.run_idle and self._job.answers_when_idle):
            intervals = active_intervals.distinct()
        elif elapsed_intervals is None:
            intervals = generate_intervals_for_dates(
                messages, self._job.spec.batch_seconds
            )
        else:
            intervals = active_intervals.union(elapsed_intervals).distinct()
        return (
            intervals
            if skipped is None
            else intervals.join(skipped, BATCH_START, "anti")
        )


def run_batch(job: Job, source: Source, sink: Sink, folder: Folder) -> None:
    """Process all of ``source`` as one bounded table, writing side outputs to ``folder``."""
    if job.spec.scope == Scope.STREAM:
        raise SpecError("option", "a job of stream scope can't run on a bounded table")
    sink.claim(WriterIdentity.of(folder / "bounded_run"))
    persist_strategy = (
        cached if estimate_batch_count(job.session, source) == 1 else stored
    )
    BatchProcessor(job, sink, SideOutputs(folder), persist_strategy)(
        source.read(job.session), 0
    )


def run_on_tables(job: Job, sink: Sink, folder: Folder) -> None:
    """Run a job with no source topic once over the file tables it references."""
    if not job.spec.reads_only_tables:
        raise SpecError("topic", "this job needs its source topic")
    sink.claim(WriterIdentity.of(folder / "bounded_run"))
    result = job.statement.apply(job.session.range(0).select())
    deliver(job.sink_rows(result), 0, sink, job.spec.echo)


def deliver(rows: DataFrame, batch_id: int, sink: Sink, echo: bool) -> None:
    """Write a batch to the sink and, if ``echo`` is set, print exactly the records written."""
    if not echo:
        sink.write(rows, batch_id)
        return
    with cached(rows):
        sink.write(rows, batch_id)
        encode(rows.drop(sink.interval_column or "")).foreachPartition(_print_records)


def _print_records(records: Iterable[Row]) -> None:
    for record in records:
        print(record.value, flush=True)
