"""Tests for the broker source and sink, using a fake connector with Kafka's schema."""

import json
import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace.plans.job import compile_job
from millrace.plans.spec import SpecError
from millrace.streaming.brokers import KafkaBroker, start_on_brokers
from tests.topics import spec

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Synthetic messages: a valid record, invalid UTF-8 bytes, and a tombstone.
MESSAGE_VALUES = ['{"name":"é","age":1,"score":[]}'.encode(), b"\xff", None]


class StandIn(DataSource):
    """Fake Kafka connector that emits :data:`MESSAGE_VALUES`.

    Its options and the rows written to it are recorded in the directory set by the ``log`` option.
    """

    def schema(self):
        return """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
                  timestamp TIMESTAMP, timestampType INT"""

    def simpleStreamReader(self, schema):
        Path(self.options["log"], "consumer").write_text(json.dumps(dict(self.options)))
        return FakeKafkaReader()

    def writer(self, schema, overwrite):
        Path(self.options["log"], "producer").write_text(json.dumps(dict(self.options)))
        return FakeKafkaWriter(self.options["log"])


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        timestamp = datetime(2025, 3, 30, 2, 30, tzinfo=UTC)
        rows = [
            (b"key", value, "input", 1, offset, timestamp, 0)
            for offset, value in enumerate(MESSAGE_VALUES)
        ]
        return iter(rows[start["offset"] :]), {"offset": len(rows)}


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, log):
        self._log = log

    def write(self, rows):
        for row in rows:
            Path(self._log, f"sent-{uuid.uuid4()}").write_text(json.dumps(row.asDict()))
        return WriterCommitMessage()


def test_job_uses_consumer_group_and_publishes_keyless_json(spark, tmp_path, folder):
    job_spec = spec(
        source_topic="input, other",
        source_servers="a.invalid:9092",
        sink_servers="b.invalid:9092",
        consumer_group="readers",
        source_options={"log": str(tmp_path)},
        sink_options={"log": str(tmp_path)},
        message_columns=["arrived_at", "partition_no"],
        sink_schema={
            "name": "string",
            "arrived_at": "timestamp",
            "partition_no": "int",
        },
    )
    job = compile_job(spark, job_spec)
    job.session.dataSource.register(StandIn)
    [query] = start_on_brokers(job, folder, KafkaBroker(connector="StandIn"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    value = '{"name":"é","arrived_at":"2025-03-30 02:30:00","partition_no":1}'
    assert [json.loads(file.read_text()) for file in tmp_path.glob("sent-*")] == [
        {"value": value}
    ]
    assert json.loads((tmp_path / "consumer").read_text()) == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "kafka.group.id": "readers",
        "subscribe": "input,other",
        "startingoffsets": "latest",
        "log": str(tmp_path),
    }
    assert json.loads((tmp_path / "producer").read_text()) == {
        "kafka.bootstrap.servers": "b.invalid:9092",
        "kafka.acks": "all",
        "topic": "output",
        "log": str(tmp_path),
    }


def test_start_on_brokers_requires_bootstrap_servers(spark, folder):
    with pytest.raises(SpecError, match="servers"):
        start_on_brokers(compile_job(spark, spec()), folder)
