"""Test quiz jobs on small synthetic inputs against manually computed results."""

import uuid
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.quiz.crosscheck import crosscheck_statements
from millrace.quiz.jobs import (
    configured,
    event_time,
    intervals,
    landing,
    recovery,
    user_functions,
)
from millrace.quiz.tables import (
    ACTIVITY,
    PROFILES,
    SCORES,
    archive,
    build_file_table_configs,
    table_path,
)
from millrace.sinks.folders import JsonFolder
from millrace.sources import base
from millrace.streaming.runner import run_archive
from tests.compare import assert_matches_sql, assert_rows
from tests.topics import START_TIME, at, message, score, stored_jobs, write_messages

YEAR_1 = "0001-01-01 00:00"
EPOCH = "1970-01-01 00:00"


def tables(tmp_path, topic, *records):
    """Write (arrival in seconds, payload) pairs to a topic and return the data directory."""
    messages = [
        message(message_id, payload, time)
        for message_id, (time, payload) in enumerate(records)
    ]
    write_messages(tmp_path / f"{topic}.parquet", messages)
    return str(tmp_path)


def event(seconds, action, name="ann", event_id=0):
    fields = {
        "event_id": event_id,
        "name": name,
        "action": action,
        "course": "c",
        "amount": 1.5,
    }
    return seconds, {**fields, "event_time": str(at(seconds))}


def test_keeps_results_above_per_second_mean(spark, tmp_path):
    first_batch = [
        (0, score("a", 1, 1, None)),
        (0.2, score("b", 2)),
        *[(0.9, score("c", 3, 2, 3))] * 2,
    ]
    data_dir = tables(
        tmp_path, SCORES, *first_batch, (0.5, None), (1, score("alone", 1, 9))
    )
    assert_rows(
        intervals.batch_above_mean(spark, data_dir), [(at(0), "c", 3, 5, 2.75)] * 2
    )


def test_submissions_and_payments_join_only_within_same_minute(spark, tmp_path):
    events = [(0, "submit", "a"), (1, "pay", "a"), (2, "pay", "a")]
    events += [(59, "submit", "b"), (60, "pay", "b")]
    data_dir = tables(
        tmp_path, ACTIVITY, *(event(*args, i) for i, args in enumerate(events))
    )
    pairs_df = intervals.batch_submit_pay_match(spark, data_dir).select(
        "submit_event", "pay_event"
    )
    assert_rows(pairs_df, [(0, 1), (0, 2), (3, None), (None, 4)])


@pytest.mark.parametrize(
    "name", "ABOVE_MEAN SUBMIT_PAY_MATCH REGION_ROLLUP EVENT_WINDOWS".split()
)
def test_spark_job_count_does_not_scale_with_intervals(
    spark, data_root, tmp_path, folder, name
):
    table_configs = build_file_table_configs(
        data_root / "sf0.001", "learners", "cities"
    )
    job = compile_job(spark, replace(getattr(intervals, name), tables=table_configs))
    sc = spark.sparkContext
    topic = job.spec.source_topic
    job_counts = []
    for minutes in (2, 200):
        events = [
            event(20 * n, ("submit", "pay")[n % 2], str(n % 3 % 2))
            for n in range(3 * minutes)
        ]
        records = [(time, score("", 1, time % 7) | payload) for time, payload in events]
        source = archive(tables(tmp_path / str(minutes), topic, *records), topic)
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        run_batch(
            job, source, JsonFolder(folder / group_id / "output"), folder / group_id
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(group_id)))
    assert 0 < job_counts[1] <= job_counts[0] + 2


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (
            event_time.stream_tumbling_actions,
            "window_start",
            [YEAR_1, "1969-12-31 23:50", EPOCH],
        ),
        (event_time.stream_sessions, "session_start", [YEAR_1, "1969-12-31 23:59"]),
        (
            event_time.stream_drop_resends,
            "event_time",
            [YEAR_1, "1969-12-31 23:59", EPOCH],
        ),
        (event_time.stream_start_submit_join, "seconds_taken", ["60"]),
    ],
)
def test_processes_events_at_or_before_unix_epoch(
    spark, tmp_path, query, column, expected
):
    year_1, epoch = (
        (datetime(year, 1, 1) - START_TIME).total_seconds() for year in (1, 1970)
    )
    events = event(year_1, "open"), event(epoch - 60, "start"), event(epoch, "submit")
    result_df = query(spark, tables(tmp_path, ACTIVITY, *events))
    assert_rows(result_df.selectExpr(f"left(string({column}), 16)"), zip(expected))


def test_skewed_join_window_is_split_across_tasks(spark, tmp_path, folder):
    events = [
        *(event(seconds, "start") for seconds in range(400)),
        event(500, "submit"),
    ]
    job = compile_job(spark, event_time.STARTS_WITH_SUBMISSIONS)
    sink = JsonFolder(folder / "pairs")
    run_archive(
        job, archive(tables(tmp_path, ACTIVITY, *events), ACTIVITY), sink, folder
    )
    row_counts = [
        row["count"]
        for row in sink.lines().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(row_counts) == 400 and max(row_counts) < 200


@pytest.mark.parametrize(
    "query",
    [
        landing.profile_upsert,
        landing.stream_to_dated_table,
        event_time.stream_sliding_courses,
    ],
)
def test_result_is_independent_of_batch_boundaries_and_order(
    spark, data_root, tmp_path, monkeypatch, query
):
    sample_dir = data_root / "sf0.001"
    (tmp_path / "learners.parquet").symlink_to(table_path(sample_dir, "learners"))
    for topic in (ACTIVITY, PROFILES):
        messages_pdf = pd.read_parquet(table_path(sample_dir, topic)).sort_values(
            "arrived_at"
        )
        rows = messages_pdf.to_dict("records")
        chunk_size = len(messages_pdf) // 3 + 1
        for part in (2, 0, 1):
            file = tmp_path / f"{topic}.parquet" / f"{part}.parquet"
            write_messages(file, rows[part * chunk_size : (part + 1) * chunk_size])
    monkeypatch.setattr(base, "batch_bytes", lambda spark: 1)
    assert_matches_sql(
        query(spark, str(tmp_path)), crosscheck_statements()[query.__name__], sample_dir
    )


def test_upgraded_job_resumes_where_previous_version_stopped(spark, tmp_path):
    cutover = (recovery.REDEPLOYED_AT - START_TIME).total_seconds()
    payloads = [score("a", 1.5, 3, None), score("huge", 2**40)]
    data_dir = tables(
        tmp_path,
        SCORES,
        *((time, payload) for time in (cutover, cutover - 0.1) for payload in payloads),
    )
    expected = [(1, "a", 1.0, None), (2, "a", 1.5, 3), (2, "huge", 2.0**40, None)]
    assert_rows(recovery.job_upgrade_resume(spark, data_dir), expected)


def test_udfs_work_in_generator_lambda_filter_and_order_by(spark, tmp_path):
    profile = {
        **dict.fromkeys(["city", "age", "points", "rating", "balance", "settings"], 12),
        **{
            "active": True,
            "joined": "2024-05-01",
            "score": [1, None],
            "tags": ["a", None],
        },
        **{"counters": {}, "extras": {}, "devices": []},
    }
    arrivals = [(0, "ann"), (1, 'b"😀'), (2, "c"), (3, ""), (60, "d")]
    data_dir = tables(
        tmp_path,
        PROFILES,
        *((time, profile | {"name": name}) for time, name in arrivals),
    )
    common_values = ["a_new", "null_new"], "12.0|2024-05-01 00:00:00|[1, null]"
    assert_rows(
        user_functions.functions_in_any_clause(spark, data_dir),
        [
            (at(0), "ann3", "bj3", 3, *common_values, 1),
            (at(0), 'b"😀3', "bj3", 3, *common_values, 1),
            (at(0), "c1", "bj1", 1, *common_values, 3),
            (at(60), "d1", "bj1", 1, *common_values, 1),
        ],
    )


def test_run_report_distinguishes_refused_failed_and_done_jobs(spark, tmp_path):
    stored_jobs(tmp_path, raising="SELECT DISTINCT age AS v FROM source", typo="SELEC")
    data_dir = tables(tmp_path, SCORES, *[(0, score("a", -1))] * 2, (1, "no record"))
    assert_rows(
        configured.job_run_report(spark, data_dir).withColumn(
            "reason", F.isnotnull("reason")
        ),
        [
            (True, "raising", "done", 3, 1, 1, False),
            (True, "typo", "refused", None, None, 0, True),
            (False, "raising", "failed", None, None, 0, True),
            (False, "unfit_sink", "failed", None, None, 0, True),
        ],
    )


@pytest.mark.parametrize("slices", [1, 3])
def test_stored_jobs_run_every_interval_from_first_to_last_arrival(
    spark, tmp_path, slices
):
    hours = 3600
    stored_jobs(
        tmp_path,
        12 * hours,
        counting="SELECT count(*) AS v FROM source",
        oldest="SELECT age AS v FROM source WHERE age = (SELECT max(age) FROM source)",
        unfit="SELECT score AS v FROM source",
    )
    records = [
        (0, score("a", 7)),
        (1, score("b", 9)),
        (25 * hours, score("c", 5)),
        (49 * hours, None),
    ]
    expected = [
        ("counting", interval, value) for interval, value in enumerate([2, 0, 1, 0, 0])
    ]
    expected += [("oldest", 0, 9), ("oldest", 2, 5)]
    assert_rows(
        configured.stored_jobs_live(spark, tables(tmp_path, SCORES, *records), slices),
        [
            (job, "out", at((12 * n - 2) * hours), f'{{"v":{value}}}')
            for job, n, value in expected
        ],
    )


def test_stored_job_keyed_by_batch_start_runs_as_single_plan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("millrace.plans.intervals._one_by_one")
    hours = 3600
    max_age_sql = """
        SELECT batch_start, coalesce(age, 0) AS v FROM intervals LEFT JOIN (
            SELECT * FROM source
            WHERE (batch_start, age) IN (SELECT batch_start, max(age) FROM source GROUP BY 1)
        ) USING (batch_start)
    """
    specs_path = stored_jobs(
        tmp_path, 12 * hours, keyed=max_age_sql, plain="SELECT age AS v FROM source"
    )
    pd.read_parquet(specs_path).assign(by_batch_start=[True, None]).to_parquet(
        specs_path
    )
    records = [(0, score("a", 7)), (1, score("b", 9)), (25 * hours, score("c", 5))]
    data_dir = tables(tmp_path, SCORES, *records)
    expected = [("keyed", 0, 9), ("keyed", 1, 0), ("keyed", 2, 5)]
    expected += [("plain", 0, 7), ("plain", 0, 9), ("plain", 2, 5)]
    assert_rows(
        configured.stored_jobs_live(spark, data_dir),
        [
            (job, "out", at((12 * n - 2) * hours), f'{{"v":{value}}}')
            for job, n, value in expected
        ],
    )
    single_batch_df = configured.configured_jobs_run(spark, data_dir)
    assert_rows(
        single_batch_df.where("job_name = 'keyed'"), [("keyed", "out", '{"v":9}')]
    )


def test_validates_sample_job_specs(spark, data_root):
    jobs_by_error = {
        None: "maso meti raku reme risi sive tika tosi",
        "interval": "kono nino",
        "topic": "roma teni",
        "schema": "kaka kuri nove seno tane",
        "function": "kevi kise mile neka",
        "statement": "momu musu nula rusu same soka suto",
        "sink": "nane",
    }
    expected = [
        (f"{name}_feed", not error, error)
        for error in jobs_by_error
        for name in jobs_by_error[error].split()
    ]
    assert_rows(configured.job_spec_check(spark, str(data_root / "sf0.001")), expected)
