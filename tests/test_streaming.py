"""Test streaming jobs: micro-batches, restarts, replays, state and live runs."""

import time
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.screening import QUARANTINE_SCHEMA, SideOutputs
from millrace.sinks.base import Sink
from millrace.sinks.folders import (
    JsonFolder,
    JsonSnapshotSink,
    OutputInUseError,
    ParquetSink,
)
from millrace.sinks.keyed_table import UpsertTableSink
from millrace.sources import base
from millrace.sources.files import JsonLinesTopics, StoredTopics
from millrace.streaming.lateness import LateRecordSplitter
from millrace.streaming.new_highs import NewMaxDetector
from millrace.streaming.runner import (
    create_replay_source,
    run_archive,
    run_stream,
    start_live,
)
from tests.compare import assert_rows
from tests.topics import at, message, score, spec, topic, written

COUNT_SPEC = spec(sql_text="SELECT count(*) AS n FROM source", sink_schema={"n": "int"})
WINDOWED_SPEC = spec(
    source_schema={"time": "timestamp"},
    sink_schema={"minute": "int", "n": "int"},
    sql_text="""SELECT minute(window.start) AS minute, count(*) AS n
                FROM source GROUP BY window(time, '1 minute')""",
    scope="stream",
    event_time="time",
    tolerance_seconds=10,
)


class FailingSink(Sink):
    def __init__(self, delegate: Sink | None):
        self._sink = delegate

    def write(self, df, batch_id):
        if self._sink:
            self._sink.write(df, batch_id)
        raise OSError("a failure made up for the test")


@pytest.fixture
def sink(folder):
    return JsonFolder(folder / "output")


def wait_for(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_each_run_is_stateless_and_reads_only_new_files(spark, tmp_path, folder, sink):
    for names in ("ab", "cde"):
        source = topic(tmp_path, [message(ord(name), score(name)) for name in names])
        run_stream(compile_job(spark, COUNT_SPEC), source, sink, folder)
    run_stream(compile_job(spark, COUNT_SPEC), source, sink, folder)
    assert written(sink) == [{"n": 2}, {"n": 3}]


def test_each_batch_preserves_sort_order_and_generates_new_random_digits(
    spark, tmp_path, folder, sink
):
    udf_config = {
        "funcName": "f",
        "mainClass": "fn.Widen",
        "inParams": "string",
        "returnType": "string",
    }
    sql_text = "SELECT f(name) AS name, age, score FROM source ORDER BY age DESC"
    job = compile_job(spark, spec(sql_text=sql_text, function_info=[udf_config]))
    for _ in range(2):
        source = topic(tmp_path, [message(age, score("a", age)) for age in range(30)])
        run_stream(job, source, sink, folder)
    first_batch, second_batch = (
        sink.read(job.sink_schema, batch_id).collect() for batch_id in range(2)
    )
    assert (
        [row.age for row in first_batch]
        == [row.age for row in second_batch]
        == [*range(29, -1, -1)]
    )
    assert first_batch != second_batch


@pytest.mark.parametrize("written_first", [False, True])
def test_failed_batch_is_written_exactly_once_after_restart(
    spark, tmp_path, folder, sink, written_first
):
    source = topic(tmp_path, [message(1, score("ann"))] * 2 + [message(2, None)])
    job = compile_job(spark, spec())
    with pytest.raises(StreamingQueryException):
        run_stream(job, source, FailingSink(sink if written_first else None), folder)
    run_stream(job, source, sink, folder)
    assert written(sink) == [score("ann")] * 2
    assert SideOutputs(folder).quarantine.read(QUARANTINE_SCHEMA).count() == 1


def test_archive_replay_does_not_split_intervals_across_micro_batches(
    spark, tmp_path, folder, sink, monkeypatch
):
    monkeypatch.setattr(base, "batch_bytes", lambda spark: 3000)
    for file_index in range(3):
        source = topic(
            tmp_path, [message(n, score("a"), n) for n in range(file_index, 40, 3)]
        )
    job = compile_job(spark, replace(COUNT_SPEC, scope="interval", batch_seconds=5))
    run_archive(job, source, sink, folder)
    assert len(sink.batch_ids()) > 1
    # Restarting on a cluster that could fit the whole archive in one batch must not add output.
    monkeypatch.undo()
    run_archive(job, source, sink, folder)
    assert written(sink) == [{"n": 5}] * 8


def test_windows_stay_open_across_restarts_and_are_written_once(
    spark, tmp_path, folder, sink
):
    # (arrival time, event time). The third event is far in the future and must not close any window.
    times = [(1, 0), (100, 100), (101, 9999), (115, 125), (116, 106), (130, 130)]
    messages = [
        message(n, {"time": str(at(event_time))}, arrival)
        for n, (arrival, event_time) in enumerate(times)
    ]
    archive = topic(tmp_path, reversed(messages))
    output_snapshots = []
    for _ in range(3):
        job = compile_job(spark, WINDOWED_SPEC)
        # A resumed replay starts by redelivering its latest slice.
        steps = 2 if output_snapshots else 1
        run_stream(
            job,
            create_replay_source(job, archive, folder, min_slices=3),
            sink,
            folder,
            steps,
        )
        output_snapshots.append([(row["minute"], row["n"]) for row in written(sink)])
    assert output_snapshots == [[], [(0, 1)], [(0, 1), (1, 2), (2, 2)]]
    quarantine_df = SideOutputs(folder).quarantine.read(QUARANTINE_SCHEMA)
    assert_rows(quarantine_df.select("message_id", "reason"), [(2, "off_time")])


def test_event_before_unix_epoch_is_quarantined(spark, tmp_path, folder, sink):
    messages = [
        message(n, {"time": str(at(event_time))}, event_time)
        for n, event_time in enumerate([-2e9, 0])
    ]
    run_archive(
        compile_job(spark, WINDOWED_SPEC), topic(tmp_path, messages), sink, folder
    )
    assert written(sink) == [{"minute": 0, "n": 1}]
    quarantine_df = SideOutputs(folder).quarantine.read(QUARANTINE_SCHEMA)
    assert_rows(quarantine_df.select("message_id", "reason"), [(0, "off_time")])


def test_late_record_updates_window_without_watermark(spark, tmp_path, folder):
    job = compile_job(
        spark, replace(WINDOWED_SPEC, event_time=None, revise_results=True)
    )
    upsert_sink = UpsertTableSink(folder / "windows", job.sink_schema, ["minute"])
    for event_times in ([0, 600], [1]):
        source = topic(
            tmp_path,
            [
                message(event_time, {"time": str(at(event_time))})
                for event_time in event_times
            ],
        )
        run_archive(job, source, upsert_sink, folder)
    assert_rows(upsert_sink.read(before=1), [(0, 1), (10, 1)])
    assert_rows(upsert_sink.read(), [(0, 2), (10, 1)])


def test_stream_static_join_splits_skewed_partition(
    no_broadcast, tmp_path, folder, sink
):
    for _ in range(8):
        source = topic(
            tmp_path, [message(n, score(str(n % 2 * n), n)) for n in range(2000)]
        )
    no_broadcast.range(2000).selectExpr("string(id) AS name").write.parquet(
        f"{tmp_path}/people"
    )
    join_spec = spec(
        sql_text="SELECT name, age, array(int(p.name)) AS score FROM source JOIN p USING (name)",
        scope="stream",
        tables={"p": {"path": f"{tmp_path}/people"}},
        # Scale down the AQE skew thresholds and advisory partition size to match this input.
        settings={
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    )
    run_stream(compile_job(no_broadcast, join_spec), source, sink, folder)
    files = tmp_path.glob("output/batch-*/part-*")
    row_counts = [len(file.read_bytes().splitlines()) for file in files]
    assert sum(row_counts) == 16_000 and max(row_counts) < 4000


def test_live_job_consumes_upstream_job_output(spark, tmp_path, folder, sink):
    upstream_sink = JsonFolder(folder / "between")
    upstream_sink.folder.create()
    source = JsonLinesTopics({"input": upstream_sink.folder.path})
    [query] = start_live(
        compile_job(spark, COUNT_SPEC), source, sink, folder / "second"
    )
    try:
        upstream_source = topic(tmp_path, [message(n, score("a")) for n in range(4)])
        run_stream(
            compile_job(spark, spec()), upstream_source, upstream_sink, folder / "first"
        )
        wait_for(lambda: written(sink))
    finally:
        query.stop()
    assert written(sink) == [{"n": 4}]


def test_live_job_can_emit_idle_intervals(spark, tmp_path, folder, sink):
    schema = {"batch_start": "timestamp", "n": "int"}
    job = compile_job(
        spark, replace(COUNT_SPEC, scope="interval", run_idle=True, sink_schema=schema)
    )
    [query] = start_live(job, topic(tmp_path, [message(1, score("a"))]), sink, folder)
    try:
        wait_for(lambda: len(written(sink)) >= 3)
    finally:
        query.stop()
    assert written(sink)[:3] == [
        {"batch_start": str(at(n)), "n": int(n == 0)} for n in range(3)
    ]


def test_live_intervals_use_arrival_time_after_restart_with_backlog(
    spark, tmp_path, folder
):
    schema = {"batch_start": "timestamp", "n": "int"}
    # The long grace period keeps the last interval open for the duration of the test.
    long_grace_spec = replace(
        COUNT_SPEC, scope="interval", sink_schema=schema, grace_seconds=500
    )
    job = compile_job(spark, long_grace_spec)
    live_sink = JsonFolder(folder / "live")
    archive_sink = JsonFolder(folder / "archived")
    for closed_count, arrivals in (
        (2, [0.1, 0.9, 1.5, 600.2]),
        (4, [600.7, 601, 601, 1200]),
    ):
        source = topic(
            tmp_path, [message(1, score("a"), arrival) for arrival in arrivals]
        )
        [query] = start_live(job, source, live_sink, folder / "job")
        try:
            wait_for(
                lambda closed_count=closed_count: len(written(live_sink))
                == closed_count
            )
        finally:
            query.stop()
    run_archive(job, source, archive_sink, folder / "other job")
    assert [record["n"] for record in written(live_sink)] == [2, 1, 2, 2]
    assert written(live_sink) == written(archive_sink)[:4]
    run_stream(job, source, live_sink, folder / "job")
    assert written(live_sink) == written(archive_sink)


def test_last_live_interval_closes_when_topic_is_idle(spark, tmp_path, folder, sink):
    source = topic(tmp_path, [message(n, score("a"), n / 2) for n in range(6)])
    [query] = start_live(
        compile_job(spark, replace(COUNT_SPEC, scope="interval")), source, sink, folder
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert written(sink) == [{"n": 2}] * 3


def test_state_partition_count_uses_configured_shuffle_partitions(
    spark, tmp_path, folder, sink
):
    job = compile_job(
        spark, replace(WINDOWED_SPEC, settings={"spark.sql.shuffle.partitions": "3"})
    )
    run_archive(job, topic(tmp_path, [message(1, {"time": str(at(0))})]), sink, folder)
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3


def test_unordered_archive_of_unknown_size_replays_one_file_per_slice(
    spark, tmp_path, folder, sink
):
    class UnknownSizeSource(StoredTopics):
        def read(self, spark):
            messages_df = super().read(spark)
            return spark.createDataFrame(messages_df.rdd, messages_df.schema)

    for file_index in range(8):
        source = topic(
            tmp_path, [message(n, score("a"), n) for n in range(file_index, 400, 8)]
        )
    run_archive(
        compile_job(spark, COUNT_SPEC),
        UnknownSizeSource(source.paths),
        sink,
        folder,
        min_slices=4,
    )
    assert [record["n"] for record in written(sink)] == pytest.approx([100] * 4, abs=2)
    assert len(list(tmp_path.glob("replay/delivered/*/part-*"))) == 4


def test_output_rejects_second_writer(spark, tmp_path, folder, sink):
    job = compile_job(spark, COUNT_SPEC)
    source = topic(tmp_path, [message(1, score("a"))])
    run_batch(job, source, JsonSnapshotSink(folder / "backfilled"), folder / "backfill")
    run_stream(job, source, sink, folder / "first")
    for sink_in_use in (sink, JsonFolder(folder / "backfilled")):
        with pytest.raises(OutputInUseError):
            run_stream(job, source, sink_in_use, folder / "second")
    with pytest.raises(OutputInUseError):
        run_batch(job, source, JsonSnapshotSink(sink.folder), folder / "third")
    assert written(sink) == [{"n": 1}]


def test_watermark_persists_across_empty_and_retried_batches(spark, folder):
    late_sink = ParquetSink(folder / "late")
    on_time_sink = ParquetSink(folder / "timely")
    # Each record is (arrival time, event time).
    batches = [
        [(0, 100), (1, 0)],
        [],
        [(60, 90), (61, 89), (62, 500), (120, 489)],
        [(180, 0)],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        rows = [
            (arrival, at(arrival), at(event_time))
            for arrival, event_time in batches[batch_id]
        ]
        batch_df = spark.createDataFrame(
            rows, "id INT, arrived_at TIMESTAMP_NTZ, time TIMESTAMP_NTZ"
        )
        LateRecordSplitter(
            late_sink, on_time_sink, folder / "state", "time", 60, 10
        ).write(batch_df, batch_id)
    schema = "id INT, watermark TIMESTAMP_NTZ"
    assert_rows(late_sink.read(schema), [(61, at(90)), (120, at(490)), (180, at(490))])
    assert_rows(
        on_time_sink.read(schema), [(0, None), (1, None), (60, at(90)), (62, at(90))]
    )


def test_new_max_detector_deduplicates_within_and_across_batches(spark, folder):
    alerts_sink = ParquetSink(folder / "alerts")
    batches = [
        [("a", 2, 4), ("a", 1, 5), ("b", 3, 1)],
        [("b", 3, 1), ("a", 4, 5)],
        [("a", 6, 6), ("a", 6, 6), ("b", 7, 2)],
    ]
    for batch_id in (0, 1, 1, 2):
        batch_df = spark.createDataFrame(
            batches[batch_id], "name STRING, id INT, best INT"
        )
        NewMaxDetector(alerts_sink, folder / "state", "name", ["id"], "best").write(
            batch_df, batch_id
        )
    alerts_df = alerts_sink.read("id INT, previous_best INT, records_before BIGINT")
    assert_rows(alerts_df, [(1, None, 0), (3, None, 0), (6, 5, 3), (7, 1, 1)])
