"""Tests for how each ``on_invalid`` policy handles invalid payloads."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from millrace.plans.batch import BatchProcessor, run_batch
from millrace.plans.job import compile_job
from millrace.plans.screening import (
    BATCH_REPORT_SCHEMA,
    QUARANTINE_SCHEMA,
    InvalidPayloadError,
    SideOutputs,
)
from millrace.sinks.folders import JsonFolder
from millrace.sources.files import QuarantineSource
from millrace.storage import get_shared_folder, stored
from millrace.streaming.runner import run_stream
from tests.compare import assert_rows, get_physical_plan
from tests.topics import at, message, score, spec, topic, written

# The invalid payloads are synthetic test data.
MESSAGES = [
    message(1, score("ann"), 0),
    message(2, score("bo"), 1),
    message(3, {"name": "cy", "age": "old"}, 1.5),
    message(4, '{"name": "cut', 2),
    message(5, None, 2),
]
REJECTED = [(3, "wrong_type", "age"), (4, "malformed", None), (5, "empty", None)]


@pytest.fixture
def sink(folder):
    return JsonFolder(folder / "output")


@pytest.fixture
def run(spark, tmp_path, folder, sink):
    def run_with_policy(policy: str, runner=run_batch, **overrides) -> None:
        job = compile_job(spark, spec(on_invalid=policy, **overrides))
        runner(job, topic(tmp_path, MESSAGES), sink, folder)

    return run_with_policy


def _quarantine(folder):
    return (
        SideOutputs(folder)
        .quarantine.read(QUARANTINE_SCHEMA)
        .select("message_id", "reason", "field")
    )


@pytest.mark.parametrize("scope", ["batch", "interval", "stream"])
def test_quarantine_policy_stores_invalid_payloads_with_reason(
    run, sink, folder, scope
):
    run("quarantine", run_stream, scope=scope)
    assert written(sink) == [score("ann"), score("bo")]
    assert_rows(_quarantine(folder), REJECTED)


def test_fields_excluded_from_source_fields_are_still_validated(run, sink, folder):
    run("quarantine", source_fields=["name"], sink_schema={"name": "string"})
    assert written(sink) == [{"name": "ann"}, {"name": "bo"}]
    assert_rows(_quarantine(folder), REJECTED)


def test_drop_policy_discards_invalid_payloads(run, sink, folder):
    run("drop")
    assert written(sink) == [score("ann"), score("bo")]
    assert_rows(_quarantine(folder), [])


def test_null_policy_preserves_valid_fields(run, sink):
    run("null")
    assert written(sink) == [score("ann"), score("bo"), {"name": "cy"}, {}, {}]


def test_fail_policy_writes_nothing_even_if_invalid_field_is_unused(run, sink):
    with pytest.raises(InvalidPayloadError, match="wrong_type"):
        run("fail", sql_text="SELECT name FROM source", sink_schema={"name": "string"})
    assert written(sink) == []


def test_skip_batch_skips_only_intervals_with_invalid_payloads(run, sink, folder):
    count_config = {
        "sql_text": "SELECT count(*) AS n FROM source",
        "sink_schema": {"n": "int"},
    }
    run("skip_batch", scope="interval", **count_config)
    assert written(sink) == [{"n": 1}]
    assert_rows(_quarantine(folder), [(2, "failed_batch", None), *REJECTED])
    reports_df = SideOutputs(folder).batch_reports.read(BATCH_REPORT_SCHEMA)
    assert_rows(reports_df, [(at(0), 1, 0, None), (at(1), 2, 1, 3), (at(2), 2, 2, 4)])


def test_skip_batch_handles_skewed_interval_without_broadcast(
    no_broadcast, tmp_path, folder, sink
):
    count_spec = spec(
        sql_text="SELECT count(*) AS n FROM source", sink_schema={"n": "int"}
    )
    job = compile_job(
        no_broadcast, replace(count_spec, on_invalid="skip_batch", scope="interval")
    )
    source = topic(tmp_path, MESSAGES + MESSAGES[:1] * 9999)
    run_batch(job, source, sink, replace(folder, spark=no_broadcast))
    assert written(sink) == [{"n": 10_000}]
    assert_rows(_quarantine(folder), [(2, "failed_batch", None), *REJECTED])


def test_skipped_micro_batch_emits_no_aggregate_row(run, sink):
    run(
        "skip_batch",
        sql_text="SELECT count(*) AS n FROM source",
        sink_schema={"n": "int"},
    )
    assert written(sink) == []


def test_skipped_micro_batch_is_quarantined_on_retry(spark, tmp_path, folder, sink):
    side_outputs = SideOutputs(folder)
    first_attempt_report_df = spark.createDataFrame(
        [(at(0), 5, 3, 3)], BATCH_REPORT_SCHEMA
    )
    side_outputs.batch_reports.write(first_attempt_report_df, 0)
    job = compile_job(spark, spec(on_invalid="skip_batch"))
    process_batch = BatchProcessor(job, sink, side_outputs)
    process_batch(topic(tmp_path, MESSAGES).read(job.session), 0)
    assert written(sink) == []
    assert _quarantine(folder).count() == len(MESSAGES)


def test_corrected_job_reprocesses_quarantined_messages(spark, run, folder):
    run("quarantine")
    lenient_schema = {"name": "string", "age": "string"}
    job = compile_job(
        spark, spec(source_schema=lenient_schema, sink_schema=lenient_schema)
    )
    replay_sink = JsonFolder(folder / "again")
    run_stream(
        job,
        QuarantineSource((folder / "quarantine").path),
        replay_sink,
        folder / "corrected",
    )
    assert written(replay_sink) == [{"name": "cy", "age": "old"}]


def test_batch_too_large_to_cache_is_staged_and_cleaned_up(
    spark, tmp_path, folder, sink
):
    job = compile_job(spark, spec())
    files_before = get_shared_folder(spark).names()
    process_batch = BatchProcessor(job, sink, SideOutputs(folder), hold=stored)
    process_batch(topic(tmp_path, MESSAGES).read(job.session), 0)
    assert written(sink) == [score("ann"), score("bo")]
    assert_rows(_quarantine(folder), REJECTED)
    assert get_shared_folder(spark).names() == files_before


class PlanCapturingSink(JsonFolder):
    def write(self, df, batch_id):
        self.plan = get_physical_plan(df)
        super().write(df, batch_id)


def test_skip_batch_reads_once_and_avoids_shuffle_when_few_batches_fail(
    spark, tmp_path, folder
):
    valid_messages = [message(n, score("di"), n) for n in range(10, 3000)]
    null_time_messages = [
        message(6, score("ed"), arrived_at=None),
        message(7, None, arrived_at=None),
    ]
    source = topic(tmp_path, MESSAGES * 2 + valid_messages + null_time_messages)
    # The full batch report exceeds this threshold, but the failed batches' rows fit within it.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    strict_spec = spec(on_invalid="skip_batch", scope="interval", settings=settings)
    job = compile_job(
        spark, replace(strict_spec, sql_text="SELECT name, age, score FROM source")
    )
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda message_id: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    sink = PlanCapturingSink(folder / "output")
    files_before = get_shared_folder(spark).names()
    messages_df = source.read(job.session).filter(count_reads("message_id"))
    BatchProcessor(job, sink, SideOutputs(folder))(messages_df, 0)
    assert written(sink) == [score("ann")] * 2 + [score("di")] * len(valid_messages)
    assert_rows(_quarantine(folder), [(2, "failed_batch", None), *REJECTED] * 2)
    assert read_count.value == len(MESSAGES * 2 + valid_messages + null_time_messages)
    assert "hashpartitioning" not in sink.plan
    assert get_shared_folder(spark).names() == files_before
