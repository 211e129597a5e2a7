"""Validate a job spec and compile it into a runnable job."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from millrace.functions.registry import register_functions
from millrace.operators.decode import decode
from millrace.operators.encode import conform_to_schema, find_missing_fields
from millrace.plans.intervals import BATCH_START, INTERVALS
from millrace.plans.session import create_job_session
from millrace.plans.spec import JobSpec, OnInvalid, Scope, SpecError
from millrace.plans.statement import SOURCE, Statement
from millrace.schema import parse_schema
from millrace.sources.base import MESSAGE_SCHEMA
from millrace.sources.remote import Endpoint, HttpTransport, Transport
from millrace.sources.tables import FileTable
from millrace.sqltext import identifier

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class RemoteLookup:
    """A call to ``endpoint``, keyed by the SQL expressions ``keys``, with output column ``into``."""

    keys: list[str]
    into: str
    endpoint: Endpoint
    transport: Transport

    def may_read(self, column_name: str) -> bool:
        """Return False only if no key expression can reference ``column_name``."""
        keys_sql = " ".join(self.keys).replace("`", "").casefold()
        return "*" in keys_sql or column_name.replace("`", "").casefold() in keys_sql


@dataclass(frozen=True)
class Job:
    """A validated job, ready to run in the application that ``spark`` belongs to."""

    spark: SparkSession
    spec: JobSpec
    statement: Statement
    source_schema: StructType
    sink_schema: StructType
    remote_lookups: list[RemoteLookup]

    @cached_property
    def session(self) -> SparkSession:
        """The isolated session the job uses to read, transform and write data."""
        return create_job_session(self.spark, self.spec.settings)

    def decode(self, messages_df: DataFrame) -> DataFrame:
        """Validate messages against the source schema and decode the fields the job uses."""
        return decode(messages_df, self.source_schema, self.spec.source_fields)

    def sink_rows(self, result_df: DataFrame, first_as: str | None = None) -> DataFrame:
        """Conform the statement's result to the sink schema; see :func:`conform_to_schema`."""
        return conform_to_schema(
            result_df, self.sink_schema, self.spec.nulls_as_zero, first_as
        )

    @cached_property
    def answers_when_idle(self) -> bool:
        """Whether the statement may return rows for an empty interval."""
        return self.spec.by_batch_start or not _analyze_statement(self).isEmpty()


def compile_job(
    spark: SparkSession,
    spec: JobSpec,
    topics: Collection[str] | None = None,
    classes: Mapping[str, object] | None = None,
    transport: Transport | None = None,
    check_types: bool = True,
) -> Job:
    """Compile ``spec`` into a job, raising :class:`SpecError` on the first validation failure.

    Does not read messages, execute the statement or modify ``spark``. ``topics`` and
    ``classes`` are optional allowlists of source topics and function classes.
    ``transport`` overrides the default HTTP transport for remote lookups. With
    ``check_types``, each result column must also be convertible to its sink field's type.
    """
    with _reraise_as_spec_error("interval"):
        if not isinstance(spec.batch_seconds, int) or spec.batch_seconds < 1:
            raise ValueError("batch_seconds must be a whole number of at least 1")
    with _reraise_as_spec_error("topic"):
        is_known = all(spec.source_topics) and (
            topics is None or spec.source_topic in topics
        )
        if not is_known and not spec.reads_only_tables:
            raise ValueError(f"unknown source topic {spec.source_topic!r}")
        if not spec.sink_topic:
            raise ValueError("the sink topic is missing")
    with _reraise_as_spec_error("schema"):
        no_source = spec.reads_only_tables
        source_schema = StructType() if no_source else parse_schema(spec.source_schema)
        sink_schema = parse_schema(spec.sink_schema)
    with _reraise_as_spec_error("option"):
        _check_options(spec, source_schema)
        session = create_job_session(spark, spec.settings)
        for name, table_config in spec.tables.items():
            FileTable(**table_config).read(session).createOrReplaceTempView(name)
        lookups = _build_remote_lookups(spec, transport or HttpTransport())
    with _reraise_as_spec_error("function"):
        expand_sql = register_functions(session, spec.function_info, classes)
    with _reraise_as_spec_error("statement"):
        statement = Statement(session, expand_sql(spec.sql_text or ""))
        job = Job(spark, spec, statement, source_schema, sink_schema, lookups)
        result_df = _analyze_statement(job)
    with _reraise_as_spec_error("sink"):
        if missing_fields := find_missing_fields(result_df, sink_schema):
            raise ValueError(
                f"the result has no column for {', '.join(missing_fields)}"
            )
        if check_types:
            conform_to_schema(result_df, sink_schema)
    return job


@contextmanager
def _reraise_as_spec_error(fault: str) -> Iterator[None]:
    """Re-raise errors from invalid settings as a :class:`SpecError` in the category ``fault``."""
    try:
        yield
    except (ValueError, TypeError, KeyError, AttributeError, *SPARK_ERRORS) as error:
        raise SpecError(fault, summarize_error(error)) from error


def summarize_error(error: Exception) -> str:
    """Return an error's first line, omitting the plans and stack traces that Spark appends."""
    message = str(getattr(error, "java_exception", error))
    return message.strip().partition("\n")[0] or type(error).__name__


def _check_options(spec: JobSpec, source_schema: StructType) -> None:
    scope = Scope(spec.scope)
    on_invalid = OnInvalid(spec.on_invalid)
    if unknown_cols := set(spec.message_columns) - set(MESSAGE_SCHEMA.names):
        raise ValueError(f"messages have no column {', '.join(sorted(unknown_cols))}")
    if unknown_cols := set(spec.source_fields) - set(source_schema.names):
        raise ValueError(
            f"the source schema has no field {', '.join(sorted(unknown_cols))}"
        )
    added_cols = {
        *spec.message_columns,
        *([BATCH_START] if scope is Scope.INTERVAL else []),
    }
    if conflicts := added_cols & set(source_schema.names):
        raise ValueError(
            f"the source schema already has a field {', '.join(sorted(conflicts))}"
        )
    if spec.by_batch_start and scope is not Scope.INTERVAL:
        raise ValueError("by_batch_start needs interval scope")
    if not isinstance(spec.grace_seconds, int) or spec.grace_seconds < 0:
        raise ValueError("grace_seconds must be a whole number of at least 0")
    if spec.early_events and not spec.event_time:
        raise ValueError("early_events needs event_time")
    if scope is not Scope.STREAM:
        if spec.event_time or spec.revise_results:
            raise ValueError("event_time and revise_results need stream scope")
        return
    if (
        spec.run_idle
        or spec.remote_lookup
        or on_invalid in (OnInvalid.SKIP_BATCH, OnInvalid.FAIL)
    ):
        raise ValueError(
            "run_idle, remote_lookup and strict modes need batch or interval scope"
        )
    event_time_type = _get_source_field_types(spec, source_schema).get(spec.event_time)
    if spec.event_time and event_time_type != TimestampNTZType():
        raise ValueError(f"source has no timestamp field {spec.event_time}")


def _get_source_field_types(
    spec: JobSpec, source_schema: StructType
) -> dict[str, DataType]:
    """Map each record field selected for ``source`` to its type, in schema order."""
    selected_fields = spec.source_fields or source_schema.names
    return {
        field.name: field.dataType
        for field in source_schema
        if field.name in selected_fields
    }


def _build_remote_lookups(spec: JobSpec, transport: Transport) -> list[RemoteLookup]:
    configs = (
        [spec.remote_lookup]
        if isinstance(spec.remote_lookup, Mapping)
        else spec.remote_lookup
    )
    lookups = []
    for config in filter(None, configs or ()):
        endpoint = Endpoint(**config["endpoint"])
        key = config["key"]
        key_exprs = [identifier(key)] if isinstance(key, str) else list(key)
        endpoint.request(*key_exprs)
        lookups.append(RemoteLookup(key_exprs, config["into"], endpoint, transport))
    return lookups


def _analyze_statement(job: Job) -> DataFrame:
    """Analyze the statement against an empty ``source`` table and return the result DataFrame."""
    spec = job.spec
    dtypes = {name: MESSAGE_SCHEMA[name].dataType for name in spec.message_columns}
    dtypes |= _get_source_field_types(spec, job.source_schema)
    if spec.event_time:
        dtypes[spec.event_time] = TimestampType()
    exprs = (
        f"CAST(NULL AS {t.simpleString()}) {identifier(name)}"
        for name, t in dtypes.items()
    )
    empty_df = job.statement.session.range(0).selectExpr(*exprs)
    for lookup in job.remote_lookups:
        key_cols = (F.expr(key).cast("string") for key in lookup.keys)
        empty_df = empty_df.withColumn(lookup.into, F.concat(*key_cols))
    start_expr = f"CAST(NULL AS TIMESTAMP_NTZ) AS {BATCH_START}"
    tables = {SOURCE: empty_df}
    if spec.by_batch_start:
        tables = {
            SOURCE: empty_df.selectExpr(start_expr, "*"),
            INTERVALS: empty_df.selectExpr(start_expr),
        }
    job.statement.require_query(**tables)
    result_df = job.statement.over(**tables)
    if spec.by_batch_start:
        return result_df.select(BATCH_START, "*")
    return (
        result_df.selectExpr(start_expr, "*")
        if spec.scope == Scope.INTERVAL
        else result_df
    )
