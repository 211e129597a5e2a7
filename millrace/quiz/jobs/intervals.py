"""Jobs that query a topic one batch interval at a time.

A batch holds the messages that arrived in one interval; no state is kept between batches. The first
queries are written for a single batch. Those with a subquery, outer join, rollup or sliding window
reference batch_start explicitly, so they also run as a single plan for any number of intervals.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.job import compile_job
from millrace.plans.screening import BATCH_REPORT_SCHEMA, SideOutputs
from millrace.plans.spec import JobSpec, OnInvalid, Scope
from millrace.quiz.jobs.launch import stream_to_json
from millrace.quiz.tables import (
    ACTIVITY,
    SCORE_TOTAL,
    SCORES,
    TOPIC_SCHEMAS,
    archive,
    build_file_table_configs,
)
from millrace.sinks.folders import JsonFolder
from millrace.storage import create_run_folder
from millrace.streaming.runner import run_archive


def _build_interval_spec(
    name: str,
    sql_text: str,
    sink_fields: dict[str, str],
    topic: str = SCORES,
    **options,
) -> JobSpec:
    # Drop invalid records by default, since other jobs quarantine them for these topics.
    options.setdefault("on_invalid", OnInvalid.DROP)
    return JobSpec(
        job_name=name,
        source_topic=topic,
        sink_topic=name,
        source_schema=TOPIC_SCHEMAS[topic],
        sink_schema={"batch_start": "timestamp", **sink_fields},
        sql_text=sql_text,
        scope=Scope.INTERVAL,
        **options,
    )


AGE_TOTALS = _build_interval_spec(
    "age_totals",
    f"""
    SELECT age, count(*) AS records, sum({SCORE_TOTAL}) AS total, max(array_max(score)) AS best
    FROM source GROUP BY age
    """,
    {"age": "int", "records": "long", "total": "long", "best": "int"},
)

HEARTBEAT = _build_interval_spec(
    "heartbeat",
    """
    SELECT count(*) AS records, count(DISTINCT name) AS people,
           max(age) AS max_age, avg(age) AS mean_age
    FROM source
    """,
    {"records": "long", "people": "long", "max_age": "int", "mean_age": "double"},
    batch_seconds=60,
    run_idle=True,
)

TOP_SCORES = _build_interval_spec(
    "top_scores",
    f"""
    SELECT row_number() OVER (ORDER BY total DESC, name, age) AS place, name, age, total
    FROM (SELECT name, age, {SCORE_TOTAL} AS total FROM source
          ORDER BY total DESC, name, age LIMIT 3)
    """,
    {"place": "int", "name": "string", "age": "int", "total": "long"},
)

DISTINCT_RECORDS = _build_interval_spec(
    "distinct_records",
    "SELECT name, age, score, count(*) AS copies FROM source GROUP BY name, age, score",
    {**TOPIC_SCHEMAS[SCORES], "copies": "long"},
)

CLEAN_BATCHES = _build_interval_spec(
    "clean_batches",
    "SELECT name, age, score FROM source",
    TOPIC_SCHEMAS[SCORES],
    on_invalid=OnInvalid.SKIP_BATCH,
)

# Compare total * count with the sum to avoid rounding errors from division.
ABOVE_MEAN = _build_interval_spec(
    "above_mean",
    f"""
    SELECT batch_start, name, age, total, double(points) / records AS batch_mean
    FROM (SELECT *, {SCORE_TOTAL} AS total FROM source)
    JOIN (SELECT batch_start, sum(CAST({SCORE_TOTAL} AS DECIMAL(20))) AS points, count(*) AS records
          FROM source GROUP BY batch_start) USING (batch_start)
    WHERE CAST(total AS DECIMAL(20)) * records > points
    """,
    {"name": "string", "age": "int", "total": "long", "batch_mean": "double"},
    by_batch_start=True,
)

# Spark's skew join optimization handles left and anti joins, but not full outer joins.
SUBMIT_PAY_MATCH = _build_interval_spec(
    "submissions_with_payments",
    """
    WITH submissions AS (SELECT * FROM source WHERE action = 'submit'),
         payments AS (SELECT * FROM source WHERE action = 'pay')
    SELECT batch_start, name, course,
           s.event_id AS submit_event, p.event_id AS pay_event, p.amount AS paid
    FROM submissions s LEFT OUTER JOIN payments p USING (batch_start, name, course)
    UNION ALL
    SELECT batch_start, name, course, NULL, event_id, amount
    FROM payments ANTI JOIN submissions USING (batch_start, name, course)
    """,
    {
        "name": "string",
        "course": "string",
        "submit_event": "long",
        "pay_event": "long",
        "paid": "decimal(10,2)",
    },
    ACTIVITY,
    source_fields=["event_id", "name", "action", "course", "amount"],
    batch_seconds=60,
    by_batch_start=True,
)

# Pre-aggregate by name to reduce a shared account to one row per second and avoid a distinct count.
REGION_ROLLUP = _build_interval_spec(
    "region_totals",
    f"""
    WITH people AS (
        SELECT batch_start, name, count(*) AS records, sum({SCORE_TOTAL}) AS total
        FROM source GROUP BY batch_start, name
    )
    SELECT batch_start,
           decode(grouping(province) + grouping(city), 0, 'city', 1, 'province', 'all') AS level,
           province, city, sum(records) AS records, count(*) AS people, sum(total) AS total
    FROM people LEFT JOIN learners USING (name) LEFT JOIN cities USING (city)
    GROUP BY batch_start, ROLLUP (province, city)
    """,
    {
        **dict.fromkeys(["level", "province", "city"], "string"),
        **dict.fromkeys(["records", "people", "total"], "long"),
    },
    by_batch_start=True,
)

EVENT_WINDOWS = _build_interval_spec(
    "partial_windows",
    """
    SELECT batch_start, window.start AS window_start,
           count(*) AS events, count(DISTINCT name) AS people, sum(amount) AS amount
    FROM source
    GROUP BY batch_start, window(event_time, '10 minutes', '5 minutes')
    """,
    {
        "window_start": "timestamp",
        "events": "long",
        "people": "long",
        "amount": "decimal(20,2)",
    },
    ACTIVITY,
    source_fields=["name", "event_time", "amount"],
    batch_seconds=60,
    by_batch_start=True,
)


def batch_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, total points and best score by age for each one-second batch."""
    return stream_to_json(spark, data_dir, AGE_TOTALS)


def batch_idle_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a summary every minute, even with no input, to distinguish idle jobs from failed ones."""
    return stream_to_json(spark, data_dir, HEARTBEAT)


def batch_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three results by total points in each one-second batch."""
    return stream_to_json(spark, data_dir, TOP_SCORES)


def batch_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records within each one-second batch and count their occurrences."""
    return stream_to_json(spark, data_dir, DISTINCT_RECORDS)


def batch_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results whose total points exceed the mean of their one-second batch."""
    return stream_to_json(spark, data_dir, ABOVE_MEAN)


def batch_submit_pay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each minute's submissions and payments on name and course."""
    return stream_to_json(spark, data_dir, SUBMIT_PAY_MATCH)


def batch_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each second's record count, learner count and points by city, province and overall."""
    table_configs = build_file_table_configs(data_dir, "learners", "cities")
    return stream_to_json(spark, data_dir, replace(REGION_ROLLUP, tables=table_configs))


def batch_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit per-minute partial aggregates of ten-minute sliding event-time windows for consumers to sum."""
    return stream_to_json(spark, data_dir, EVENT_WINDOWS)


def strict_batch_gate(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Write only the one-second batches with no invalid payloads and return a per-batch report.

    The report lists each batch's message and invalid payload counts alongside the number of
    records found in the output. With ``fail_fast``, an invalid payload fails the job instead.
    """
    spec = (
        replace(CLEAN_BATCHES, on_invalid=OnInvalid.FAIL)
        if fail_fast
        else CLEAN_BATCHES
    )
    folder = create_run_folder(spark, spec.job_name)
    sink = JsonFolder(folder / spec.sink_topic)
    run_archive(compile_job(spark, spec), archive(data_dir, SCORES), sink, folder)
    output_df = sink.read("batch_start TIMESTAMP_NTZ")
    written_counts_df = output_df.groupBy("batch_start").agg(
        F.count("*").alias("written")
    )
    reports_df = SideOutputs(folder).batch_reports.read(BATCH_REPORT_SCHEMA)
    return reports_df.join(written_counts_df, "batch_start", "left").fillna(
        {"written": 0}
    )
