"""Recovery scenarios: restarting or redeploying a job, and reprocessing quarantined records."""

from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.screening import SideOutputs
from millrace.plans.spec import JobSpec
from millrace.quiz.tables import SCORES, TOPIC_SCHEMAS, archive
from millrace.sinks.base import Sink
from millrace.sinks.folders import JsonFolder
from millrace.sources.files import QuarantineSource
from millrace.sources.replay import ReplaySource
from millrace.storage import create_run_folder
from millrace.streaming.brokers import get_consumer_group_folder
from millrace.streaming.runner import create_replay_source, run_stream

SCORE_COPY = JobSpec(
    job_name="copy_scores",
    source_topic=SCORES,
    sink_topic="copied_scores",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={"message_id": "long", **TOPIC_SCHEMAS[SCORES]},
    message_columns=["message_id"],
    sql_text="SELECT * FROM source",
)

# Some producers encode the score array as a string, which fails schema validation.
SCORE_REPAIR = replace(
    SCORE_COPY,
    job_name="repair_scores",
    source_topic="quarantine",
    sink_topic="repaired_scores",
    source_schema={**TOPIC_SCHEMAS[SCORES], "score": "string"},
    sql_text=r"""
        SELECT message_id, name, age, from_json(score, 'array<int>') AS score
        FROM source
        WHERE score RLIKE r'\A\[(?:-?(?:0|[1-9]\d{0,8})(?:, ?(?=[-\d])|(?=\])))*+\]\z'
    """,
)

FIRST_VERSION = JobSpec(
    job_name="publish_ages",
    consumer_group="age_readers",
    source_topic=SCORES,
    sink_topic="ages",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={"version": "int", "name": "string", "age": "int"},
    sql_text="SELECT 1 AS version, name, age FROM source",
)
SECOND_VERSION = replace(
    FIRST_VERSION,
    source_schema={**TOPIC_SCHEMAS[SCORES], "age": "double"},
    sink_schema={"version": "int", "name": "string", "age": "double", "best": "int"},
    sql_text="SELECT 2 AS version, name, age, array_max(score) AS best FROM source",
)
REDEPLOYED_AT = datetime(2025, 3, 31)

# One batch before the first stop, one interrupted by the second stop, and one after both.
_NUM_BATCHES = 3


class _FailAfterWriteSink(Sink):
    """Sink that simulates a failure after a batch is written but before its checkpoint commit."""

    def __init__(self, sink: Sink):
        self._sink = sink
        self.stopped = False

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._sink.write(df, batch_id)
        self.stopped = True
        raise InterruptedError(f"the drill stops the job inside batch {batch_id}")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy valid score records to a JSON sink over three runs, interrupting the first two.

    Each run resumes from the checkpoint, so every record appears in the output exactly as many
    times as it does in the topic.
    """
    job = compile_job(spark, SCORE_COPY)
    folder = create_run_folder(spark, job.spec.job_name)
    sink = JsonFolder(folder / job.spec.sink_topic)
    source = create_replay_source(job, archive(data_dir, SCORES), folder, _NUM_BATCHES)

    run_stream(job, source, sink, folder, max_deliveries=1)
    failing_sink = _FailAfterWriteSink(sink)
    try:
        run_stream(job, source, failing_sink, folder)
    except StreamingQueryException:
        if not failing_sink.stopped:
            raise
    run_stream(job, source, sink, folder)
    return sink.read(job.sink_schema)


def job_upgrade_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade a job mid-stream to a version with different schemas and SQL.

    The second version locates the first one's checkpoint by job name and consumer group and
    appends to the same output, so each message is processed by exactly one version.
    """
    folder = create_run_folder(spark, FIRST_VERSION.job_name)
    sink = JsonFolder(folder / FIRST_VERSION.sink_topic)
    source = ReplaySource(
        archive(data_dir, SCORES), folder / "topic", cut_at=[REDEPLOYED_AT]
    )
    for spec, max_deliveries in ((FIRST_VERSION, 1), (SECOND_VERSION, None)):
        job = compile_job(spark, spec)
        run_stream(
            job, source, sink, get_consumer_group_folder(folder, spec), max_deliveries
        )
    return sink.read(job.sink_schema)


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined records whose only error is a string-encoded score array.

    The repair job reads only the first job's quarantine, not the topic. Returns the repaired rows.
    """
    copy_job = compile_job(spark, SCORE_COPY)
    repair_job = compile_job(spark, SCORE_REPAIR)
    folder = create_run_folder(spark, copy_job.spec.job_name)
    run_batch(
        copy_job,
        archive(data_dir, SCORES),
        JsonFolder(folder / copy_job.spec.sink_topic),
        folder,
    )
    quarantine_source = QuarantineSource(SideOutputs(folder).quarantine.folder.path)

    folder = create_run_folder(spark, repair_job.spec.job_name)
    sink = JsonFolder(folder / repair_job.spec.sink_topic)
    run_batch(repair_job, quarantine_source, sink, folder)
    return sink.read(repair_job.sink_schema)
