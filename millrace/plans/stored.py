"""Compile and run jobs stored in a configuration table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from millrace.concurrency import run_concurrently
from millrace.operators.decode import decode
from millrace.operators.sizing import repartition_if_needed
from millrace.operators.timestamps import floor_time
from millrace.plans.intervals import BATCH_START, run_by_batch_start
from millrace.plans.job import SPARK_ERRORS, Job, compile_job, summarize_error
from millrace.plans.screening import (
    SideOutputs,
    accepted,
    rejected,
    project_for_validation,
)
from millrace.plans.spec import JobSpec, Scope, SpecError
from millrace.sinks.folders import JsonFolder
from millrace.sources.base import Source
from millrace.storage import Folder, materialize, scratch_folder

# The JobSpec attributes stored as columns in the configuration table.
STORED_COLUMNS = (
    "job_name",
    "batch_seconds",
    "source_servers",
    "sink_servers",
    "consumer_group",
    "source_topic",
    "sink_topic",
    "source_schema",
    "sink_schema",
    "function_info",
    "sql_text",
)
# Optional boolean column; treated as false if missing or null.
BY_BATCH_START = "by_batch_start"
# Errors that fail a single job without affecting the others.
JOB_ERRORS = (*SPARK_ERRORS, OSError, ValueError)

log = logging.getLogger(__name__)


class Status(StrEnum):
    REFUSED = "refused"
    FAILED = "failed"
    DONE = "done"


@dataclass(frozen=True)
class Outcome:
    """A job's final status, plus its output and message counts for a successful bounded run."""

    job_name: str
    status: Status
    reason: str | None = None
    output: JsonFolder | None = None
    messages: int | None = None
    invalid: int | None = None

    @classmethod
    def failure(cls, job_name: str, error: Exception) -> Outcome:
        log.warning("job %s has failed: %s", job_name, summarize_error(error))
        return cls(job_name, Status.FAILED, summarize_error(error))


def compile_stored_jobs(
    specs_df: DataFrame,
    topics: Collection[str] | None = None,
    classes: Mapping[str, object] | None = None,
) -> dict[str, Job | SpecError]:
    """Map each job name to its compiled job or validation error. Errors are also logged.

    ``specs_df`` is collected because query plans can only be built on the driver. It has one row
    per job and doesn't grow with topic volume. Sink fields are matched by name here; their types
    are checked by :func:`run_stored_jobs`. A row that sets by_batch_start gets interval scope, so
    its statement runs as a single plan across all intervals.
    """

    def try_compile(spec: JobSpec) -> Job | SpecError:
        try:
            return compile_job(
                specs_df.sparkSession, spec, topics, classes, check_types=False
            )
        except SpecError as error:
            log.warning("job %s is refused: %s", spec.job_name, error)
            return error

    flag_col = (
        specs_df[BY_BATCH_START] if BY_BATCH_START in specs_df.columns else F.lit(False)
    )
    config_df = specs_df.select(
        *STORED_COLUMNS, flag_col.try_cast("boolean").alias(BY_BATCH_START)
    )
    job_specs = [_row_to_spec(row) for row in config_df.collect()]
    results = run_concurrently(specs_df.sparkSession, try_compile, job_specs)
    return {spec.job_name: result for spec, result in zip(job_specs, results)}


def split_compiled_jobs(
    compiled: Mapping[str, Job | SpecError],
) -> tuple[list[Job], list[Outcome]]:
    """Split the results of :func:`compile_stored_jobs` into valid jobs and REFUSED outcomes."""
    jobs = [job for job in compiled.values() if isinstance(job, Job)]
    errors = {
        name: error for name, error in compiled.items() if isinstance(error, SpecError)
    }
    return jobs, [
        Outcome(name, Status.REFUSED, str(error)) for name, error in errors.items()
    ]


def run_stored_jobs(
    jobs: Sequence[Job], get_source: Callable[[str], Source], folder: Folder
) -> list[Outcome]:
    """Run each job over its entire topic as one batch and return the outcomes in input order.

    A failed job leaves no output records and doesn't affect the others.

    Decoding dominates the cost, so it is done once for all jobs that share a topic and source
    schema. Their statements then scan only the typed columns they need.
    """

    def get_input_key(job: Job) -> tuple[str, str]:
        return job.spec.source_topic, job.source_schema.json()

    def decode_input(job: Job) -> tuple[DataFrame, dict[str, int]] | Exception:
        input_folder = folder.fresh("input")
        observation = Observation()
        try:
            messages_df = repartition_if_needed(
                get_source(job.spec.source_topic).read(job.session), "payload"
            )
            observed_df = project_for_validation(
                decode(messages_df, job.source_schema)
            ).observe(
                observation,
                F.count("*").alias("messages"),
                F.count("rejected").alias("invalid"),
            )
            materialized_df = materialize(observed_df, scratch)
            SideOutputs(input_folder).quarantine.write(rejected(materialized_df), 0)
        except JOB_ERRORS as error:
            return error
        return accepted(materialized_df).select("record.*"), observation.get

    def run_job(job: Job) -> Outcome:
        name = job.spec.job_name
        decoded = inputs[get_input_key(job)]
        if isinstance(decoded, Exception):
            return Outcome.failure(name, decoded)
        (source_df, counts), sink = decoded, JsonFolder(
            folder.named("job", name).fresh("output")
        )
        try:
            sink.write(job.sink_rows(_run_as_single_batch(job, source_df)), 0)
        except JOB_ERRORS as error:
            return Outcome.failure(name, error)
        return Outcome(name, Status.DONE, output=sink, **counts)

    job_by_input = {get_input_key(job): job for job in jobs}
    with scratch_folder(folder.spark) as scratch:
        inputs = dict(
            zip(
                job_by_input,
                run_concurrently(folder.spark, decode_input, job_by_input.values()),
            )
        )
        return run_concurrently(folder.spark, run_job, jobs)


def _row_to_spec(row: Row) -> JobSpec:
    spec = JobSpec(**{name: row[name] for name in STORED_COLUMNS})
    return (
        replace(spec, scope=Scope.INTERVAL, by_batch_start=True)
        if row[BY_BATCH_START]
        else spec
    )


def _run_as_single_batch(job: Job, source_df: DataFrame) -> DataFrame:
    """Apply the statement. With by_batch_start, assign all records to the current interval."""
    if not job.spec.by_batch_start:
        return job.statement.apply(source_df)
    now_expr = f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S}'"
    batch_start = floor_time(now_expr, job.spec.batch_seconds).alias(BATCH_START)
    interval_df = source_df.sparkSession.range(1).select(batch_start)
    return run_by_batch_start(
        job.statement, source_df.select(batch_start, "*"), interval_df
    )
