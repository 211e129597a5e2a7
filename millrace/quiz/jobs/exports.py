"""Jobs that export archived data for downstream systems."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.concurrency import run_concurrently
from millrace.operators.skew import lookup
from millrace.plans.batch import run_on_tables
from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec
from millrace.quiz.tables import (
    ACTIVITY,
    TABLE_SCHEMAS,
    build_file_table_configs,
    records,
    table,
)
from millrace.schema import parse_schema
from millrace.sinks.exports import export_clustered, export_sorted
from millrace.sinks.folders import JsonFolder, ParquetSink
from millrace.sources.tables import FileTable
from millrace.storage import materialize, create_run_folder, stored

ATTEMPT_RECORDS = JobSpec(
    job_name="export_attempts",
    sink_topic="attempt_records",
    sink_schema="""{"attempt_id": "long", "name": "string", "day": "date", "mark": "long",
                    "passed": "boolean", "points": "array<int>"}""",
    sql_text="SELECT *, date(started_at) AS day, answers.points AS points FROM attempts",
)

ATTEMPT_SUMMARIES = replace(
    ATTEMPT_RECORDS,
    sink_schema="""{"attempt_id": "long", "name": "string", "day": "date", "mark": "int",
                    "study_hours": "double", "passed": "boolean"}""",
    nulls_as_zero=True,
)

FORMS_WITH_COURSES = JobSpec(
    job_name="join_exchanged_tables",
    sink_topic="forms_with_courses",
    sink_schema={
        "form_id": "long",
        "attempt_id": "long",
        "body": "string",
        "mark": "int",
        "fee": "decimal(10,2)",
        "started_at": "timestamp",
        "title": "string",
    },
    sql_text="""
        SELECT form_id, attempt_id, body, mark, fee, started_at, title
        FROM feedback_forms LEFT JOIN attempts USING (attempt_id) LEFT JOIN courses USING (course)
    """,
)

EXCHANGE_FORMATS = {"feedback_forms": "csv", "attempts": "json", "courses": "orc"}

# Write tasks per bucket scale with its size, so the bucket count doesn't limit parallelism.
NUM_BUCKETS = 8


def sink_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each attempt as a JSON record matching the sink schema and return the raw lines."""
    sink = _export_attempts(spark, data_dir, ATTEMPT_RECORDS)
    attempt_id_expr = "bigint(get_json_object(value, '$.attempt_id')) AS attempt_id"
    return sink.lines().selectExpr(attempt_id_expr, "value AS record")


def sink_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attempts for consumers that expect 0 for a null number and false for a null boolean."""
    sink = _export_attempts(spark, data_dir, ATTEMPT_SUMMARIES)
    return sink.read(parse_schema(ATTEMPT_SUMMARIES.sink_schema))


def file_format_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three tables as CSV, JSON Lines and ORC, then join forms to attempts and courses.

    The query reads only the exported files and returns the same result as on the original tables.
    """
    folder = create_run_folder(spark, "exchange")

    def export_table(name: str) -> tuple[str, dict]:
        file_table = FileTable(
            (folder / name).path, EXCHANGE_FORMATS[name], TABLE_SCHEMAS[name]
        )
        file_table.write(table(spark, data_dir, name))
        return name, asdict(file_table)

    table_configs = dict(run_concurrently(spark, export_table, EXCHANGE_FORMATS))
    job = compile_job(spark, replace(FORMS_WITH_COURSES, tables=table_configs))
    sink = ParquetSink(folder / job.spec.sink_topic)
    run_on_tables(job, sink, folder)
    return sink.read(job.sink_schema)


def sorted_attempt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export attempts sorted by descending mark and return each row's position in the output."""
    sort_order = [
        F.desc_nulls_last("mark"),
        F.asc_nulls_first("course"),
        F.asc("attempt_id"),
    ]
    attempts_df = table(spark, data_dir, "attempts")
    exported_df = export_sorted(
        attempts_df, sort_order, create_run_folder(spark, "sorted_attempts")
    )
    return exported_df.select("attempt_id", "position", "mark", "course")


def clustered_activity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export activity in buckets, clustered by learner and sorted by event time per learner.

    Returns each event's per-learner sequence number (step), bucket and position within it (slot).
    """
    events_df = records(spark, data_dir, ACTIVITY).select(
        "message_id", "name", "event_time"
    )
    folder = create_run_folder(spark, "clustered_activity")
    # Range partitioning scans its input twice, so materialize it to avoid decoding twice.
    with stored(events_df.distinct()) as deduplicated_df:
        exported_df = export_clustered(
            deduplicated_df, "name", ["event_time", "message_id"], NUM_BUCKETS, folder
        )
    first_slots_df = exported_df.groupBy("name").agg(F.min("slot").alias("first_slot"))
    return lookup(exported_df, materialize(first_slots_df), "name").selectExpr(
        "message_id",
        "name",
        "event_time",
        "slot - first_slot + 1 AS step",
        "bucket",
        "slot",
    )


def _export_attempts(spark: SparkSession, data_dir: str, spec: JobSpec) -> JsonFolder:
    job = compile_job(
        spark, replace(spec, tables=build_file_table_configs(data_dir, "attempts"))
    )
    folder = create_run_folder(spark, spec.job_name)
    sink = JsonFolder(folder / spec.sink_topic)
    run_on_tables(job, sink, folder)
    return sink
