"""Stateful streaming jobs that run SQL on the unbounded activity stream.

For jobs with a watermark, ``source`` contains only on-time records: those whose event_time is
within ten minutes before or after their arrival time.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.job import compile_job
from millrace.plans.spec import JobSpec, OnInvalid, Scope
from millrace.quiz.jobs.launch import REPLAY_SLICES, stream_to_json
from millrace.quiz.tables import (
    ACTIVITY,
    TOPIC_SCHEMAS,
    archive,
    build_file_table_configs,
)
from millrace.sinks.keyed_table import UpsertTableSink
from millrace.storage import create_run_folder
from millrace.streaming.runner import run_archive

_EVENT_TIME_OPTIONS = {"event_time": "event_time", "early_events": True}
# Start events with the same name, course and half hour are salted across this many join keys.
_NUM_SALTS = 8


def _build_activity_spec(
    name: str, sql_text: str, sink_schema: dict[str, str], **options
) -> JobSpec:
    # Drop invalid records: the job that loads this topic's date-partitioned table quarantines them.
    return JobSpec(
        job_name=name,
        source_topic=ACTIVITY,
        sink_topic=name,
        source_schema=TOPIC_SCHEMAS[ACTIVITY],
        sink_schema=sink_schema,
        sql_text=sql_text,
        scope=Scope.STREAM,
        on_invalid=OnInvalid.DROP,
        **options,
    )


TUMBLING_ACTIONS = _build_activity_spec(
    "action_windows",
    """
    SELECT window.start AS window_start, window.end AS window_end, action,
           count(*) AS events, sum(amount) AS amount
    FROM source
    GROUP BY window(event_time, '10 minutes'), action
    """,
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "action": "string",
        "events": "long",
        "amount": "decimal(20,2)",
    },
    source_fields=["event_time", "action", "amount"],
    **_EVENT_TIME_OPTIONS,
)

SLIDING_COURSES = _build_activity_spec(
    "course_windows",
    """
    SELECT window.start AS window_start, course,
           count(*) AS events, count_if(action = 'submit') AS submits, sum(amount) AS amount
    FROM source
    GROUP BY window(event_time, '1 hour', '15 minutes'), course
    """,
    {
        "window_start": "timestamp",
        "course": "string",
        "events": "long",
        "submits": "long",
        "amount": "decimal(20,2)",
    },
    source_fields=["event_time", "action", "course", "amount"],
    revise_results=True,
)

SESSIONS = _build_activity_spec(
    "sessions",
    """
    SELECT name, session_window.start AS session_start, max(event_time) AS last_event,
           count(*) AS events, sum(amount) AS amount
    FROM source
    GROUP BY name, session_window(event_time, '30 minutes')
    """,
    {
        "name": "string",
        "session_start": "timestamp",
        "last_event": "timestamp",
        "events": "long",
        "amount": "decimal(20,2)",
    },
    source_fields=["name", "event_time", "amount"],
    **_EVENT_TIME_OPTIONS,
)

# Deduplicate with an aggregate because dropDuplicates keeps an arbitrary row within a batch.
DEDUPLICATED_EVENTS = _build_activity_spec(
    "first_sends",
    """
    SELECT event_id, event_time, earliest.*
    FROM (
        SELECT event_id, event_time,
               min(struct(arrived_at, message_id, name, action, course, amount)) AS earliest
        FROM source
        GROUP BY event_id, event_time
    )
    """,
    {
        "event_id": "long",
        "event_time": "timestamp",
        "message_id": "long",
        "name": "string",
        "action": "string",
        "course": "string",
        "amount": "decimal(10,2)",
    },
    source_fields=["event_id", "name", "event_time", "action", "course", "amount"],
    **_EVENT_TIME_OPTIONS,
    message_columns=["message_id", "arrived_at"],
)

# The join key includes a half-hour bucket, so starts are only compared with nearby submissions,
# and a salt to spread hot buckets across tasks. Each submission is replicated to every salt of its
# own bucket and the previous one. GROUP BY deduplicates redeliveries, starting before the shuffle.
STARTS_WITH_SUBMISSIONS = _build_activity_spec(
    "starts_with_submissions",
    f"""
    WITH starts AS (
        SELECT message_id, name, course, event_time, pmod(hash(message_id), {_NUM_SALTS}) AS salt,
               floor(unix_seconds(event_time) / 1800) AS half_hour
        FROM source WHERE action = 'start'
        GROUP BY message_id, name, course, event_time
    ), submissions AS (
        SELECT message_id, name, course, event_time,
               floor(unix_seconds(event_time) / 1800) AS half_hour
        FROM source WHERE action = 'submit'
        GROUP BY message_id, name, course, event_time
    ), offered AS (
        SELECT message_id, name, course, event_time,
               explode(array(half_hour - 1, half_hour)) AS half_hour, salt
        FROM submissions LATERAL VIEW explode(sequence(0, {_NUM_SALTS - 1})) AS salt
    )
    SELECT s.message_id AS start_id, o.message_id AS submit_id, s.name, s.course,
           unix_seconds(o.event_time) - unix_seconds(s.event_time) AS seconds_taken
    FROM starts s
    LEFT JOIN offered o
      ON o.name = s.name AND o.course = s.course AND o.half_hour = s.half_hour AND o.salt = s.salt
     AND o.event_time >= s.event_time AND o.event_time <= s.event_time + INTERVAL 30 MINUTES
    """,
    {
        "start_id": "long",
        "submit_id": "long",
        "name": "string",
        "course": "string",
        "seconds_taken": "long",
    },
    source_fields=["name", "event_time", "action", "course"],
    **_EVENT_TIME_OPTIONS,
    message_columns=["message_id"],
)

# This stream is stateless, so adaptive query execution applies to each batch: Spark broadcasts a
# table that is small enough, and otherwise splits partitions skewed by a hot name or course.
ENRICHED_ACTIVITY = _build_activity_spec(
    "enriched_activity",
    """
    SELECT message_id, source.name, source.course, action,
           courses.course IS NOT NULL AS known_course, title, subject, tier
    FROM source
    LEFT JOIN learners ON learners.name = source.name
    LEFT JOIN courses ON courses.course = source.course
    """,
    {
        "message_id": "long",
        "name": "string",
        "course": "string",
        "action": "string",
        "known_course": "boolean",
        "title": "string",
        "subject": "string",
        "tier": "string",
    },
    message_columns=["message_id"],
)


def stream_tumbling_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events per action in ten-minute tumbling windows, emitting each once final."""
    return stream_to_json(spark, data_dir, TUMBLING_ACTIONS, REPLAY_SLICES)


def stream_sliding_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-course totals for one-hour windows that slide every fifteen minutes.

    There is no watermark, so a record updates its four windows however late it arrives.
    Arrival order therefore doesn't matter, and the archive is streamed without reordering.
    """
    job = compile_job(spark, SLIDING_COURSES)
    folder = create_run_folder(spark, job.spec.job_name)
    sink = UpsertTableSink(
        folder / job.spec.sink_topic, job.sink_schema, ["window_start", "course"]
    )
    run_archive(job, archive(data_dir, ACTIVITY), sink, folder)
    return sink.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each learner's on-time events, splitting on gaps of more than thirty minutes."""
    return stream_to_json(spark, data_dir, SESSIONS, REPLAY_SLICES)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time events, keeping the earliest arrival.

    The deduplication key is (event_id, event_time). Each event is emitted and evicted from state
    as soon as no further duplicate can arrive on time.
    """
    return stream_to_json(spark, data_dir, DEDUPLICATED_EVENTS, REPLAY_SLICES)


def stream_start_submit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each start to the learner's submissions for that course in the next thirty minutes.

    An unmatched start produces one row with nulls once its join window expires.
    """
    return stream_to_json(spark, data_dir, STARTS_WITH_SUBMISSIONS, REPLAY_SLICES)


def stream_course_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the course's title and subject and the learner's tier."""
    table_configs = build_file_table_configs(data_dir, "courses", "learners")
    return stream_to_json(
        spark, data_dir, replace(ENRICHED_ACTIVITY, tables=table_configs)
    )
