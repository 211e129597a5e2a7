"""Jobs configured in the job_specs table."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.builtin import CLASSES
from millrace.plans.job import Job, compile_job
from millrace.plans.spec import JobSpec, SpecError
from millrace.plans.stored import (
    BY_BATCH_START,
    Outcome,
    compile_stored_jobs,
    run_stored_jobs,
    split_compiled_jobs,
)
from millrace.quiz.tables import (
    SCORES,
    TABLE_SCHEMAS,
    TOPIC_SCHEMAS,
    archive,
    table,
    table_path,
)
from millrace.storage import create_run_folder
from millrace.streaming.brokers import FileBroker
from millrace.streaming.stored import replay_stored

# Restrict stored specs to an allowlist so that a table row cannot load arbitrary code.
_ALLOWED_CLASSES = {name: CLASSES[name] for name in ("fn.Glue", "fn.Size")}

# Two jobs that pass validation but can fail at runtime, to demonstrate failure isolation.
SINK_MISMATCH_JOB = JobSpec(
    job_name="unfit_sink",
    source_topic=SCORES,
    sink_topic="drills",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={"v": "int"},
    sql_text="SELECT score AS v FROM source",
)
RUNTIME_ERROR_JOB = replace(
    SINK_MISMATCH_JOB,
    job_name="raising",
    sql_text="SELECT IF(age < 0, raise_error('an age is negative'), age) AS v FROM source",
)


def job_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored job spec is accepted and, if not, its first validation error.

    Does not read any messages or execute the jobs' SQL.
    """
    compile_results = _compile_all(spark, data_dir)
    faults = {
        name: error.fault
        for name, error in compile_results.items()
        if isinstance(error, SpecError)
    }
    fault_map = F.map_from_arrays(F.lit(list(faults)), F.lit(list(faults.values())))
    fault_col = fault_map.cast("map<string,string>")[F.col("job_name")]
    specs_df = table(spark, data_dir, "job_specs")
    return specs_df.select(
        "job_name", fault_col.isNull().alias("accepted"), fault_col.alias("fault")
    )


def configured_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid stored job over its entire topic and return the output records.

    Rejected and failed jobs are logged. Jobs run concurrently, each with its own session and
    output, which isolates their functions and source tables from one another.
    """
    jobs, _ = split_compiled_jobs(_compile_all(spark, data_dir))
    outcomes = run_stored_jobs(
        jobs, partial(archive, data_dir), create_run_folder(spark, "stored_jobs")
    )
    output_dfs = (
        outcome.output.lines().select(
            F.lit(job.spec.job_name), F.lit(job.spec.sink_topic), "value"
        )
        for job, outcome in zip(jobs, outcomes)
        if outcome.output
    )
    return _union_all(
        spark, "job_name STRING, sink_topic STRING, record STRING", output_dfs
    )


def job_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored jobs alongside two fault-injection jobs and report each outcome.

    A job is rejected, fails or completes. Completed jobs report counts of input messages, invalid
    messages and records found in the output; rejected and failed jobs report the reason.
    """
    jobs, rejected = split_compiled_jobs(_compile_all(spark, data_dir))
    failing_jobs = [
        compile_job(spark, spec, check_types=False)
        for spec in (SINK_MISMATCH_JOB, RUNTIME_ERROR_JOB)
    ]
    outcomes = run_stored_jobs(
        jobs + failing_jobs,
        partial(archive, data_dir),
        create_run_folder(spark, "stored_jobs"),
    )

    def build_report(index: int, outcome: Outcome) -> DataFrame:
        output_df = outcome.output.lines() if outcome.output else spark.range(0)
        is_stored = index < len(rejected) + len(jobs)
        report_values = (
            is_stored,
            outcome.job_name,
            outcome.status.value,
            outcome.messages,
            outcome.invalid,
        )
        return output_df.select(
            *map(F.lit, report_values), F.count("*"), F.lit(outcome.reason)
        )

    schema = """stored BOOLEAN, job_name STRING, status STRING, messages BIGINT, invalid BIGINT,
        written BIGINT, reason STRING"""
    return _union_all(
        spark, schema, (build_report(*item) for item in enumerate(rejected + outcomes))
    )


def stored_jobs_live(
    spark: SparkSession, data_dir: str, min_slices: int = 1
) -> DataFrame:
    """Stream each topic through the valid stored jobs, each with its own batch interval.

    Each query processes one arrival-time interval at a time, including idle intervals. Archived
    topics are used in place of live brokers. Returns every published record with its batch_start.
    """
    jobs, _ = split_compiled_jobs(_compile_all(spark, data_dir))
    folder = create_run_folder(spark, "stored_jobs")
    broker = FileBroker(archive(data_dir, *TOPIC_SCHEMAS).paths, folder / "published")
    replay_stored(jobs, broker, folder, min_slices)
    output_dfs = (
        broker.sink(spec)
        .messages()
        .select(F.lit(spec.job_name), F.lit(spec.sink_topic), "arrived_at", "payload")
        for spec in (job.spec for job in jobs)
    )
    schema = (
        "job_name STRING, sink_topic STRING, batch_start TIMESTAMP_NTZ, record STRING"
    )
    return _union_all(spark, schema, output_dfs)


def _compile_all(spark: SparkSession, data_dir: str) -> dict[str, Job | SpecError]:
    schema = f"{TABLE_SCHEMAS['job_specs']}, {BY_BATCH_START} BOOLEAN"
    specs_df = spark.read.schema(schema).parquet(table_path(data_dir, "job_specs"))
    return compile_stored_jobs(specs_df, TOPIC_SCHEMAS, _ALLOWED_CLASSES)


def _union_all(spark: SparkSession, schema: str, dfs: Iterable[DataFrame]) -> DataFrame:
    empty_df = spark.read.schema(schema).parquet()
    return reduce(DataFrame.union, dfs, empty_df)
