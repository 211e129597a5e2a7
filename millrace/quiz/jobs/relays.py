"""Jobs that relay records between topics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.encode import json_text
from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec
from millrace.quiz.echo_service import EchoTransport
from millrace.quiz.jobs.launch import stream_to_json
from millrace.quiz.jobs.score_job import SCORE_JOB
from millrace.quiz.tables import (
    ACTIVITY,
    PROFILES,
    SCORES,
    TOPIC_SCHEMAS,
    archive,
    table_path,
)
from millrace.sinks.folders import JsonFolder
from millrace.sources.files import JsonLinesTopics
from millrace.sources.kafka import KafkaSource
from millrace.sources.remote import RecordedTransport
from millrace.storage import create_run_folder
from millrace.streaming.brokers import FileBroker, start_on_brokers
from millrace.streaming.runner import run_archive

PROFILE_RELAY = JobSpec(
    job_name="relay_profiles",
    source_topic=PROFILES,
    sink_topic="relayed_profiles",
    source_schema=TOPIC_SCHEMAS[PROFILES],
    sink_schema=TOPIC_SCHEMAS[PROFILES],
    sql_text="SELECT * FROM source",
)

SCORE_INTAKE = JobSpec(
    job_name="score_intake",
    source_topic=f"{SCORES},{PROFILES}",
    sink_topic="all_scores",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={"topic": "string", **TOPIC_SCHEMAS[SCORES]},
    message_columns=["topic"],
    sql_text="SELECT * FROM source",
)

BEST_SCORES = JobSpec(
    job_name="best_scores",
    source_topic=SCORES,
    sink_topic="best_scores",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={"name": "string", "age": "int", "best": "int"},
    sql_text="SELECT name, age, array_max(score) AS best FROM source",
)

BEST_BY_AGE = JobSpec(
    job_name="best_by_age",
    source_topic=BEST_SCORES.sink_topic,
    sink_topic="best_by_age",
    source_schema=BEST_SCORES.sink_schema,
    sink_schema={
        "age": "int",
        "records": "long",
        "people": "long",
        "top_best": "int",
        "mean_best": "double",
    },
    sql_text="""
        SELECT age, count(*) AS records, count(DISTINCT name) AS people,
               max(best) AS top_best, avg(best) AS mean_best
        FROM source GROUP BY age
    """,
)

DIRECTORY_LOOKUP = JobSpec(
    job_name="directory_lookup",
    source_topic=SCORES,
    sink_topic="scores_with_replies",
    source_schema=TOPIC_SCHEMAS[SCORES],
    sink_schema={
        "message_id": "long",
        "name": "string",
        "age": "int",
        "reply": "string",
    },
    source_fields=["name", "age"],
    message_columns=["message_id"],
    remote_lookup={
        "key": "name",
        "into": "reply",
        "endpoint": {
            "url": "https://directory.invalid/people",
            "key_parameter": "name",
            "headers": {"Accept": "application/json"},
        },
    },
    sql_text="SELECT * FROM source",
)

DIRECTORY_REQUESTS = JobSpec(
    job_name="directory_requests",
    source_topic=ACTIVITY,
    sink_topic="activity_with_replies",
    source_schema=TOPIC_SCHEMAS[ACTIVITY],
    sink_schema={"message_id": "long", "get_reply": "string", "post_reply": "string"},
    source_fields=["event_id", "name", "action", "course", "attrs"],
    message_columns=["message_id"],
    remote_lookup=[
        {
            "key": ["name", "course", "coalesce(attrs['os'], 'null')"],
            "into": "get_reply",
            "endpoint": {
                "url": "http://directory.invalid/visits",
                "key_parameter": ["name", "course", "os"],
            },
        },
        {
            "key": ["to_json(struct(event_id, name, action))"],
            "into": "post_reply",
            "endpoint": {
                "url": "https://directory.invalid/events",
                "method": "POST",
                "body": "document",
            },
        },
    ],
    sql_text="SELECT * FROM source",
)


def broker_topic_relay(
    spark: SparkSession, data_dir: str, servers: str | None = None
) -> DataFrame:
    """Run the built-in job in one-second micro-batches and return the published keys and values.

    With ``servers``, the job consumes from and publishes to those Kafka brokers, starting at the
    latest offsets and running until stopped. Otherwise, it reads the archived topic, publishes to
    a folder and stops once all available data is processed.
    """
    broker_options = {
        "source_servers": servers,
        "sink_servers": servers,
        "consumer_group": "score_relay",
    }
    job = compile_job(spark, replace(SCORE_JOB, **broker_options))
    folder = create_run_folder(spark, job.spec.job_name)
    if servers:
        [query] = start_on_brokers(job, folder)
        query.awaitTermination()
        published_df = KafkaSource(servers, [job.spec.sink_topic]).read(spark)
        return published_df.selectExpr("msg_key AS key", "payload AS value")

    broker = FileBroker(archive(data_dir, SCORES).paths, folder / "published")
    [query] = start_on_brokers(job, folder, broker)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return (
        broker.sink(job.spec)
        .messages()
        .selectExpr("msg_key AS key", "payload AS value")
    )


def all_types_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay profiles, which use every supported type, from source through SQL to sink unchanged.

    The result represents maps as entry arrays sorted by key and free-form values as JSON strings.
    """
    map_exprs = {
        "labels": "sort_array(map_entries(labels))",
        "counters": "sort_array(map_entries(counters))",
        "devices": "transform(devices, device -> sort_array(map_entries(device)))",
    }
    relayed_df = stream_to_json(spark, data_dir, PROFILE_RELAY).drop("legacy")
    json_cols = {
        name: json_text(name, relayed_df.schema[name].dataType)
        for name in ("settings", "extras")
    }
    return relayed_df.withColumns(
        json_cols | {name: F.expr(sql) for name, sql in map_exprs.items()}
    )


def multi_topic_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score and profile topics as one stream, keeping only name, age and score."""
    return stream_to_json(spark, data_dir, SCORE_INTAKE)


def chained_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate best scores by age in two chained jobs, where the second reads the first's sink.

    A record with no scores has a null ``best``, so it fails validation in the second job.
    """
    upstream_job = compile_job(spark, BEST_SCORES)
    downstream_job = compile_job(spark, BEST_BY_AGE)

    folder = create_run_folder(spark, upstream_job.spec.job_name)
    intermediate_sink = JsonFolder(folder / upstream_job.spec.sink_topic)
    intermediate_sink.folder.create()
    run_archive(upstream_job, archive(data_dir, SCORES), intermediate_sink, folder)

    folder = create_run_folder(spark, downstream_job.spec.job_name)
    source = JsonLinesTopics(
        {downstream_job.spec.source_topic: intermediate_sink.folder.path}
    )
    sink = JsonFolder(folder / downstream_job.spec.sink_topic)
    run_batch(downstream_job, source, sink, folder)
    return sink.read(downstream_job.sink_schema)


def remote_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed score record with a directory service lookup by name.

    Recorded responses are used instead of network calls. A failed request yields an empty
    string.
    """
    transport = RecordedTransport(table_path(data_dir, "lookup_replies"), "name")
    return stream_to_json(spark, data_dir, DIRECTORY_LOOKUP, transport=transport)


def remote_request_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the responses to two directory service requests.

    The GET request sends the name, course and device OS and is redirected to HTTPS. The POST
    request sends the event as JSON. A stub echo service is used instead of network calls, and a
    failed request yields an empty string.
    """
    transport = EchoTransport(table_path(data_dir, "lookup_replies"))
    return stream_to_json(spark, data_dir, DIRECTORY_REQUESTS, transport=transport)
