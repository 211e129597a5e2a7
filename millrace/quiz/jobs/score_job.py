"""The built-in job, which derives a new name and a city from the name in each quiz result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec
from millrace.quiz.jobs.launch import stream_to_json
from millrace.quiz.tables import SCORES, TOPIC_SCHEMAS, archive
from millrace.sinks.folders import JsonSnapshotSink
from millrace.storage import Folder, create_run_folder

_MOREFIELD = {"funcName": "morefield", "inParams": "string", "returnType": "string"}

SCORE_JOB = JobSpec(
    job_name="widen_scores",
    source_topic=SCORES,
    sink_topic="widened_scores",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={
        "newname": "string",
        "city": "string",
        "age": "int",
        "score": "array<int>",
    },
    function_info=[{**_MOREFIELD, "mainClass": "fn.Widen"}],
    sql_text="""
        SELECT wide.newname, wide.city, result.age, result.score
        FROM source AS result
        LATERAL VIEW json_tuple(morefield(result.name), 'name', 'city') wide AS newname, city
    """,
)

REPEATABLE_SCORE_JOB = replace(
    SCORE_JOB, function_info=[{**_MOREFIELD, "mainClass": "fn.WidenRepeatably"}]
)


def builtin_score_job(
    spark: SparkSession, data_dir: str, echo: bool = False
) -> DataFrame:
    """Stream the score topic through the built-in job, quarantining invalid payloads.

    Each valid record gets one random digit as the suffix of both its new name and its city. With
    ``echo``, the written records are also printed.
    """
    return stream_to_json(spark, data_dir, replace(SCORE_JOB, echo=echo))


def builtin_score_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the built-in job's output from the entire archived topic in a single batch run.

    The suffix digit is the name's length modulo 10, so reruns are deterministic. A rerun with the
    same ``output_dir`` overwrites the previous records; by default a new folder is used.
    """
    job = compile_job(spark, REPEATABLE_SCORE_JOB)
    folder = create_run_folder(spark, job.spec.job_name)
    sink = JsonSnapshotSink(
        Folder(spark, output_dir) if output_dir else folder / job.spec.sink_topic
    )
    run_batch(job, archive(data_dir, SCORES), sink, folder)
    return sink.read(job.sink_schema)
