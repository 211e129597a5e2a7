"""Jobs that ingest topics into tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.concurrency import run_concurrently
from millrace.operators.decode import decode
from millrace.operators.sizing import repartition_if_needed
from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.screening import QUARANTINE_SCHEMA, SideOutputs
from millrace.plans.session import create_job_session
from millrace.plans.spec import JobSpec
from millrace.quiz.tables import (
    ACTIVITY,
    PROFILES,
    TOPIC_SCHEMAS,
    archive,
    extract_profile_changes,
    table,
)
from millrace.schema import parse_schema
from millrace.sinks.folders import JsonFolder, PartitionedTableSink
from millrace.sinks.keyed_table import UpsertTableSink
from millrace.storage import create_run_folder
from millrace.streaming.drain import create_batch_writer, drain
from millrace.streaming.runner import run_archive

ACTIVITY_BY_DAY = JobSpec(
    job_name="land_activity",
    source_topic=ACTIVITY,
    sink_topic="activity_by_day",
    source_schema=TOPIC_SCHEMAS[ACTIVITY],
    sink_schema={
        "event_day": "date",
        "message_id": "long",
        "arrived_at": "timestamp",
        "event_id": "long",
        "name": "string",
        "event_time": "timestamp",
        "action": "string",
        "course": "string",
        "amount": "decimal(10,2)",
    },
    source_fields=["event_id", "name", "event_time", "action", "course", "amount"],
    message_columns=["message_id", "arrived_at"],
    sql_text="SELECT date(event_time) AS event_day, * FROM source",
)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every topic into valid and quarantined records and return the quarantined ones.

    Each invalid message appears once, with its payload, the rejection reason and, if the payload
    parses as a record, the first invalid field.
    """

    def validate_topic(topic: str) -> DataFrame:
        schema = TOPIC_SCHEMAS[topic]
        spec = JobSpec(
            f"screen_{topic}", topic, "valid", schema, schema, "SELECT * FROM source"
        )
        folder = create_run_folder(spark, spec.job_name)
        valid_sink = JsonFolder(folder / spec.sink_topic)
        run_batch(
            compile_job(spark, spec), archive(data_dir, topic), valid_sink, folder
        )
        return SideOutputs(folder).quarantine.read(QUARANTINE_SCHEMA)

    quarantined_df = reduce(
        DataFrame.union, run_concurrently(spark, validate_topic, TOPIC_SCHEMAS)
    )
    return quarantined_df.select(
        "topic", "message_id", "reason", "field", "payload"
    ).distinct()


def stream_to_dated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append activity to a table partitioned by event day, including all late records."""
    job = compile_job(spark, ACTIVITY_BY_DAY)
    folder = create_run_folder(spark, job.spec.job_name)
    sink = PartitionedTableSink(folder / job.spec.sink_topic, "event_day")
    run_archive(job, archive(data_dir, ACTIVITY), sink, folder)
    return sink.read(job.sink_schema)


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each learner's current city and points into a table seeded from the learners table.

    For each name, the change with the latest arrival time is kept regardless of delivery order.
    Deletes are therefore stored as tombstones, so that they take precedence over older changes
    delivered later.
    """
    session = create_job_session(spark)
    folder = create_run_folder(spark, "current_profiles")
    initial_df = table(spark, data_dir, "learners").selectExpr(
        "name",
        "CAST(NULL AS TIMESTAMP_NTZ) AS arrived_at",
        "bigint(NULL) AS message_id",
        "false AS deleted",
        "city",
        "points",
    )
    sink = UpsertTableSink(
        folder / "table", initial_df.schema, ["name"], ["arrived_at", "message_id"]
    )
    sink.create(initial_df)

    def upsert_batch(messages_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode(
            repartition_if_needed(messages_df), parse_schema(TOPIC_SCHEMAS[PROFILES])
        )
        sink.write(extract_profile_changes(decoded_df), batch_id)

    source = archive(data_dir, PROFILES)
    writer = create_batch_writer(
        source.stream(session), upsert_batch, folder / "progress"
    )
    drain(session, source.deliveries(), [writer])
    current_df = sink.read().filter(~F.col("deleted"))
    return current_df.selectExpr("name", "city", "points", "arrived_at AS changed_at")
