"""Test sinks: idempotent batch writes, snapshots, upserts, file layouts and file formats."""

from datetime import datetime
from decimal import Decimal
from itertools import groupby
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from millrace.sinks.exports import export_clustered, export_sorted
from millrace.sinks.folders import (
    JsonFolder,
    JsonSnapshotSink,
    ParquetSink,
    PartitionedTableSink,
)
from millrace.sinks.keyed_table import UpsertTableSink
from millrace.sources.tables import FileTable
from millrace.storage import materialize, releasing_intermediates, get_shared_folder
from tests.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize("kind", [JsonFolder, ParquetSink])
def test_batch_writes_are_atomic_and_idempotent(spark, folder, kind):
    sink = kind(folder)
    sink.write(spark.range(2), 0)
    sink.write(spark.range(7), 0)
    with pytest.raises(PySparkException):
        sink.write(spark.range(9).filter("assert_true(id < 8) IS NULL"), 1)
    assert_rows(sink.read("id BIGINT"), [(0,), (1,)])
    sink.write(spark.range(5, 6), 1)
    assert_rows(sink.read("id BIGINT"), [(0,), (1,), (5,)])


def test_snapshot_sink_overwrites_previous_snapshot(spark, folder):
    for row_count in (3, 1):
        JsonSnapshotSink(folder).write(spark.range(row_count), 0)
    assert_rows(JsonSnapshotSink(folder).read("id BIGINT"), [(0,)])
    assert spark.read.text(folder.path, recursiveFileLookup=True).count() == 1


def test_partitioned_sink_completes_partially_committed_batch(spark, tmp_path, folder):
    df = spark.range(4).selectExpr("id", "int(id % 2) AS day")
    sink = PartitionedTableSink(folder, "day")
    sink.write(df.filter("day = 0"), 0)
    sink.write(df, 0)
    sink.write(df.filter("id = 0"), 1)
    assert_rows(sink.read(df.schema), [(0, 0), (0, 0), (1, 1), (2, 0), (3, 1)])
    assert sorted(path.name for path in tmp_path.glob("day=*")) == ["day=0", "day=1"]


def test_upsert_keeps_latest_version_per_key(spark, folder):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key STRING, version INT, value STRING")

    sink = UpsertTableSink(
        folder, create_df().schema, ["key"], ["version"], merge_width=2
    )
    sink.create(create_df(("a", None, "initial"), ("b", None, "initial")))
    batches = [
        create_df(("a", 5, "newest"), ("a", 4, "older")),
        create_df(("c", 1, "first"), (None, 1, "no key")),
        create_df(("a", 3, "late"), ("c", 2, "second")),
    ]
    for batch_id in (0, 1, 1, 2):
        sink.write(batches[batch_id], batch_id)
    unchanged = [("a", 5, "newest"), ("b", None, "initial"), (None, 1, "no key")]
    assert_rows(sink.read(), [*unchanged, ("c", 2, "second")])
    assert_rows(sink.read(before=2), [*unchanged, ("c", 1, "first")])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, folder):
    large_df = spark.range(300_000).selectExpr("id AS key", "xxhash64(id) AS value")
    sink = UpsertTableSink(folder, large_df.schema, ["key"], merge_width=3)
    file_sizes = {}
    sink.create(large_df)
    for batch_id in range(24):
        sink.write(spark.sql(f"SELECT {batch_id}L AS key, 0L AS value"), batch_id)
        file_sizes |= {
            file: file.stat().st_size for file in tmp_path.glob("run_*/part-*")
        }
    assert sum(file_sizes.values()) < 1.1 * (folder / "run_-1_-1").size()
    assert len(list(tmp_path.glob("run_*"))) < 12
    assert_rows(
        sink.read().selectExpr("count(*)", "count_if(value = 0)"), [(300_000, 24)]
    )
    filtered_df = sink.read(among=large_df.filter("key IN (3, 4)"))
    assert_rows(filtered_df, [(3, 0), (4, 0)])
    assert "In(_bucket" in get_physical_plan(filtered_df)


def test_intermediate_tables_can_be_released(spark):
    initial_names = get_shared_folder(spark).names()
    with releasing_intermediates(spark):
        assert materialize(spark.range(3)).count() == 3
    assert get_shared_folder(spark).names() == initial_names


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 7, id % 50) AS key", "hash(id) AS time"
    )


def _read_rows_by_file(path) -> list[list[tuple]]:
    tables = map(pq.read_table, sorted(path.glob("part-*")))
    return [
        list(zip(table["key"].to_pylist(), table["time"].to_pylist()))
        for table in tables
    ]


def test_sorted_export_is_globally_ordered_and_splits_hot_key(skewed, tmp_path, folder):
    exported_df = export_sorted(skewed, ["key", "time"], folder / "out")
    expected = sorted(map(tuple, skewed.collect()))
    rows_by_file = _read_rows_by_file(tmp_path / "out")
    assert sum(rows_by_file, []) == expected
    assert max(map(len, rows_by_file)) < len(expected) / 4
    assert_rows(
        exported_df, [(*row, position) for position, row in enumerate(expected, 1)]
    )


def test_clustered_export_colocates_keys_in_sorted_buckets(skewed, tmp_path, folder):
    exported_df = export_clustered(skewed, "key", ["time"], 3, folder / "out")
    buckets = [
        sum(_read_rows_by_file(tmp_path / "out" / f"bucket={n}"), []) for n in range(3)
    ]
    assert all(rows == sorted(rows) for rows in buckets)
    assert sorted(key for key, _ in groupby(key for key, _ in sum(buckets, []))) == [
        *range(50)
    ]
    expected = [
        (*row, n, position)
        for n in range(3)
        for position, row in enumerate(buckets[n], 1)
    ]
    assert_rows(exported_df, expected)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_values_round_trip_in_every_file_format(spark, tmp_path, file_format):
    schema = "text STRING, time TIMESTAMP_NTZ, fee DECIMAL(10,2)"
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#",
        "\n",
        "a\r\nb\r",
        "😀\t",
    ]
    texts += ["null", "NULL"]
    rows = [
        (text, datetime(2025, 3, 30, 2, 30, 0, 1), Decimal("-0.10")) for text in texts
    ]
    table = FileTable(str(tmp_path / "table"), file_format, schema)
    table.write(spark.createDataFrame([*rows, (None, None, None)], schema))
    assert_rows(table.read(spark), [*rows, (None, None, None)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
