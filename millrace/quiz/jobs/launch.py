"""Run a job over the quiz service's archived topics."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec
from millrace.quiz.tables import archive
from millrace.sinks.folders import JsonFolder
from millrace.sources.remote import Transport
from millrace.storage import create_run_folder
from millrace.streaming.runner import run_archive

# Stateful jobs replay even a small archive in this many slices, each from the previous checkpoint.
REPLAY_SLICES = 2


def stream_to_json(
    spark: SparkSession,
    data_dir: str,
    spec: JobSpec,
    min_slices: int = 1,
    transport: Transport | None = None,
) -> DataFrame:
    """Stream the job's source topics to a new JSON sink and return the written records."""
    job = compile_job(spark, spec, transport=transport)
    folder = create_run_folder(spark, spec.job_name)
    sink = JsonFolder(folder / spec.sink_topic)
    run_archive(job, archive(data_dir, *spec.source_topics), sink, folder, min_slices)
    return sink.read(job.sink_schema)
