"""Helpers for building small test topics and job specs."""

import json
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.plans.spec import JobSpec
from millrace.plans.stored import STORED_COLUMNS
from millrace.sinks.folders import JsonFolder
from millrace.sources.base import STORED_MESSAGE_SCHEMA
from millrace.sources.files import StoredTopics

# Start of the one-hour daylight saving time (DST) gap in the tests' time zone.
START_TIME = datetime(2025, 3, 30, 2)
SCORE_SCHEMA = {"name": "string", "age": "int", "score": "array<int>"}


def spec(**overrides) -> JobSpec:
    """Return a pass-through job spec for score records, with the given overrides applied."""
    return replace(
        JobSpec("test", "input", "output", SCORE_SCHEMA, SCORE_SCHEMA, "TABLE source"),
        **overrides,
    )


def score(name: str, age: int = 20, *scores: int | None) -> dict:
    return {"name": name, "age": age, "score": list(scores)}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def message(
    sequence_number: int, payload: dict | str | None, seconds: float = 0, **overrides
) -> dict:
    """Build a stored message that arrived ``seconds`` after :data:`START_TIME`."""
    return {
        "message_id": sequence_number,
        "partition_no": 0,
        "offset_no": sequence_number,
        "arrived_at": at(seconds),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **overrides,
    }


def write_messages(path: Path, messages: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(messages), to_arrow_schema(STORED_MESSAGE_SCHEMA)),
        path,
    )


def topic(tmp_path: Path, messages: Iterable[dict]) -> StoredTopics:
    """Append a Parquet file of messages to the ``input`` topic and return a source for the topic."""
    path = tmp_path / "input"
    write_messages(path / f"{len(list(path.glob('*.parquet')))}.parquet", messages)
    return StoredTopics({"input": str(path)})


def stored_jobs(tmp_path: Path, batch_seconds: int = 1, **statements: str) -> str:
    """Write a ``job_specs`` table whose jobs read the score topic and output one int column, ``v``."""
    common_fields = {
        **dict.fromkeys(STORED_COLUMNS, ""),
        "batch_seconds": pa.scalar(batch_seconds, pa.int32()),
        "source_topic": "score_messages",
        "sink_topic": "out",
        "source_schema": json.dumps(SCORE_SCHEMA),
        "sink_schema": '{"v": "int"}',
    }
    rows = [
        common_fields | {"job_name": name, "sql_text": sql_text}
        for name, sql_text in statements.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "job_specs.parquet")
    return str(tmp_path / "job_specs.parquet")


def written(sink: JsonFolder) -> list[dict]:
    """Read the sink's published records without Spark and return them in a deterministic order."""
    files = Path(sink.folder.path).glob("batch-*/part-*")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    return [json.loads(line) for line in sorted(lines)]
