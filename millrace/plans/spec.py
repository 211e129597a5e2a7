"""Job configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum


class SpecError(ValueError):
    """Raised for an invalid job configuration. ``fault`` names the category that failed.

    Categories are validated in this order: interval, topic, schema, option, function, statement,
    sink.
    """

    def __init__(self, fault: str, detail: str):
        super().__init__(f"{fault}: {detail}")
        self.fault = fault
        self.detail = detail


class Scope(StrEnum):
    """Which records the ``source`` table contains when the statement runs."""

    # One micro-batch: all messages received since the previous one.
    BATCH = "batch"
    # The messages that arrived in one interval of batch_seconds; adds a batch_start column to the
    # result. Unlike BATCH, batch boundaries are the same for live traffic, backlogs and archives.
    INTERVAL = "interval"
    # The unbounded stream. Aggregations and joins keep state across batches.
    STREAM = "stream"


class OnInvalid(StrEnum):
    """Policy for handling a payload that fails validation."""

    # Quarantine it with its rejection reason.
    QUARANTINE = "quarantine"
    # Drop it. Intended for topics whose invalid payloads another job already quarantines.
    DROP = "drop"
    # Pass it through, with null for missing or invalid fields.
    NULL = "null"
    # Quarantine and report its entire batch, then continue with the next batch.
    SKIP_BATCH = "skip_batch"
    # Fail the job before any of the batch is written.
    FAIL = "fail"


@dataclass(frozen=True)
class JobSpec:
    """The full definition of a job. Validation is deferred until the job is compiled.

    Attributes:
        source_topic: one topic or a comma-separated list. A job that reads only its
            ``tables`` omits both this and the source schema.
        source_schema, sink_schema: see :mod:`millrace.schema`.
        sql_text: a single Spark SQL query over the ``source`` table.
        function_info: see :func:`millrace.functions.entries.parse_entries`.
        batch_seconds: the micro-batch interval.
        source_servers, sink_servers, consumer_group: broker settings for live runs.
        source_options, sink_options: additional options for the broker connector.
        nulls_as_zero: write a null number as 0 and a null boolean as false, instead of omitting
            the field.
        run_idle: also run the statement for empty intervals. For an archive, this covers
            every interval of each date that has at least one message.
        by_batch_start: in interval scope, ``source`` contains multiple intervals and has a
            batch_start column, which the statement itself must join on, group by and return.
            The ``intervals`` table lists the start times. This lets any statement run as a
            single query plan, even one that Spark can't rewrite that way automatically.
        grace_seconds: how long a live interval stays open after its end, for in-flight messages.
        echo: print each written record to the log of the executor that wrote it.
        source_fields: the fields exposed in ``source`` (default: all). Other fields are still
            validated, but are never converted, cached or stored for replay.
        message_columns: message columns, such as message_id or arrived_at, to include in
            ``source`` before the record's fields.
        tables: additional tables for the statement, mapping each name to the arguments of
            :class:`millrace.sources.tables.FileTable`.
        remote_lookup: a lookup, or list of lookups, enriching ``source`` from a web service. Each
            has ``key`` (a column, or a list of SQL expressions), ``into`` (the response column)
            and ``endpoint`` (the arguments of :class:`millrace.sources.remote.Endpoint`).
        event_time: in stream scope, the timestamp field that drives the watermark.
        tolerance_seconds: the maximum absolute difference between event_time and arrival time.
        early_events: keep events up to the Unix epoch, where Spark's watermarks begin, instead
            of quarantining them. event_time is shifted forward 2000 years for the statement, and
            TIMESTAMP results are shifted back. Months, weekdays, differences and windows that
            evenly divide a week are unaffected; don't use it if the statement reads the year.
        revise_results: in stream scope, emit a group's row on every update, instead of once
            when it is final.
        settings: Spark SQL config overrides for this job only.
    """

    job_name: str
    source_topic: str | None = None
    sink_topic: str | None = None
    source_schema: str | Mapping[str, str] | None = None
    sink_schema: str | Mapping[str, str] | None = None
    sql_text: str | None = None
    function_info: str | Sequence[Mapping] | None = None
    batch_seconds: int | None = 1

    source_servers: str | None = None
    sink_servers: str | None = None
    consumer_group: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    sink_options: Mapping[str, str] = field(default_factory=dict)

    scope: str = Scope.BATCH
    on_invalid: str = OnInvalid.QUARANTINE
    nulls_as_zero: bool = False
    run_idle: bool = False
    by_batch_start: bool = False
    grace_seconds: int = 2
    echo: bool = False

    source_fields: Sequence[str] = ()
    message_columns: Sequence[str] = ()
    tables: Mapping[str, Mapping] = field(default_factory=dict)
    remote_lookup: Mapping | Sequence[Mapping] | None = None

    event_time: str | None = None
    tolerance_seconds: int = 600
    early_events: bool = False
    revise_results: bool = False

    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> JobSpec:
        """Parse a spec from a JSON object whose keys are the attribute names."""
        try:
            return cls(**json.loads(text))
        except (json.JSONDecodeError, TypeError) as error:
            raise SpecError("option", f"not a job configuration: {error}") from error

    @property
    def reads_only_tables(self) -> bool:
        return (
            bool(self.tables)
            and self.source_topic is None
            and self.source_schema is None
        )

    @property
    def source_topics(self) -> list[str]:
        return split_topics(self.source_topic or "")


def split_topics(topics: str) -> list[str]:
    """Split a comma-separated list of topics into distinct names, preserving order."""
    return list(dict.fromkeys(name.strip() for name in topics.split(",")))
