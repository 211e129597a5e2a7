"""Alerting jobs that process a topic in arrival order and flag matching records."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.timestamps import seconds_between
from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec, OnInvalid
from millrace.quiz.jobs.launch import REPLAY_SLICES
from millrace.quiz.tables import ACTIVITY, SCORES, TOPIC_SCHEMAS, archive
from millrace.sinks.folders import ParquetSink
from millrace.storage import create_run_folder
from millrace.streaming.lateness import LateRecordSplitter
from millrace.streaming.new_highs import NewMaxDetector
from millrace.streaming.runner import run_archive

_MESSAGE_FIELDS = {"message_id": "long", "arrived_at": "timestamp"}
_EVENT_FIELDS = {
    name: dtype for name, dtype in TOPIC_SCHEMAS[ACTIVITY].items() if name != "attrs"
}

LATE_RECORDS_JOB = JobSpec(
    job_name="watch_lateness",
    source_topic=ACTIVITY,
    sink_topic="late_activity",
    source_schema=TOPIC_SCHEMAS[ACTIVITY],
    sink_schema={**_MESSAGE_FIELDS, **_EVENT_FIELDS},
    batch_seconds=60,
    on_invalid=OnInvalid.DROP,
    source_fields=list(_EVENT_FIELDS),
    message_columns=list(_MESSAGE_FIELDS),
    sql_text="SELECT DISTINCT * FROM source",
)

PERSONAL_BESTS = JobSpec(
    job_name="watch_bests",
    source_topic=SCORES,
    sink_topic="personal_bests",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={**_MESSAGE_FIELDS, "name": "string", "best": "int"},
    on_invalid=OnInvalid.DROP,
    message_columns=list(_MESSAGE_FIELDS),
    sql_text="SELECT *, array_max(score) AS best FROM source WHERE array_max(score) IS NOT NULL",
)


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late and on-time events to separate sinks.

    An event is late if it is over ten minutes behind the maximum event time of earlier one-minute
    batches. Returns the late events, each with the watermark it missed and its lag in seconds.
    """
    spec = LATE_RECORDS_JOB
    folder = create_run_folder(spark, spec.job_name)
    late_sink = ParquetSink(folder / spec.sink_topic)
    on_time_sink = ParquetSink(folder / "timely")
    splitter = LateRecordSplitter(
        late_sink,
        on_time_sink,
        folder / "state",
        "event_time",
        spec.batch_seconds,
        spec.tolerance_seconds,
    )
    run_archive(
        compile_job(spark, spec),
        archive(data_dir, ACTIVITY),
        splitter,
        folder,
        REPLAY_SLICES,
    )
    late_df = late_sink.read(
        "message_id BIGINT, batch_start TIMESTAMP_NTZ, event_time TIMESTAMP_NTZ, "
        "watermark TIMESTAMP_NTZ"
    )
    return late_df.withColumn(
        "seconds_behind", seconds_between("event_time", "watermark")
    )


def stream_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a result's highest score exceeds that person's previous best."""
    spec = PERSONAL_BESTS
    folder = create_run_folder(spark, spec.job_name)
    alert_sink = ParquetSink(folder / spec.sink_topic)
    detector = NewMaxDetector(
        alert_sink, folder / "state", "name", ["arrived_at", "message_id"], "best"
    )
    run_archive(
        compile_job(spark, spec),
        archive(data_dir, SCORES),
        detector,
        folder,
        REPLAY_SLICES,
    )
    return alert_sink.read(
        "message_id BIGINT, name STRING, best INT, previous_best INT, records_before BIGINT"
    )
