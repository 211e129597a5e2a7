"""File sinks with exactly-once batch writes.

A batch is written to a hidden staging directory and committed by rename, so readers never see a
partial batch. Committed batches are never overwritten or deleted. Batch ids come from a job's
checkpoint, so each output records its writer and rejects any other.
"""

import logging
from abc import abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.encode import (
    JSON_OPTIONS,
    encode,
    has_objects,
    json_record,
    parse_encoded,
)
from millrace.sinks.base import Sink, WriterIdentity
from millrace.sources.base import STORED_MESSAGE_SCHEMA
from millrace.storage import Folder

_BATCH_PREFIX = "batch-"

log = logging.getLogger(__name__)


class OutputInUseError(ValueError):
    """Raised when an output directory belongs to another job or run."""


def claim_folder(folder: Folder, writer: WriterIdentity) -> None:
    """Register ``writer`` as the owner of ``folder``, or raise if another writer owns it."""
    writer_dir = folder / "_writer"
    has_content = any(not name.startswith(("_", ".")) for name in folder.names())
    if not writer_dir.names() and not (has_content and writer.is_new):
        (writer_dir / writer.name).create()
    if writer_dir.names() != [writer.name]:
        raise OutputInUseError(f"{folder.path} holds the output of another job or run")


def write_once(
    df: DataFrame, parent: Folder, name: str, write_fn: Callable[[str], None]
) -> bool:
    """Write ``df`` to ``parent / name`` using ``write_fn``. Return False if it already exists."""
    if (parent / name).exists():
        log.warning("%s is already in place and is kept", (parent / name).path)
        # A stateful stream only commits its state if the DataFrame is evaluated.
        df.write.format("noop").mode("append").save()
        return False
    staging_dir = parent.fresh("_draft")
    write_fn(staging_dir.path)
    staging_dir.publish_as(parent / name)
    return True


class BatchFolderSink(Sink):
    """Writes one subdirectory per batch. Subclasses define the file format."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def claim(self, writer: WriterIdentity) -> None:
        claim_folder(self.folder, writer)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_once(
            df, self.folder, f"{_BATCH_PREFIX}{batch_id:012}", partial(self._save, df)
        )

    def batch(self, batch_id: int) -> Folder:
        """Return the subdirectory of the given batch."""
        return self.folder / f"{_BATCH_PREFIX}{batch_id:012}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = self.folder.names()
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    @abstractmethod
    def read(self, schema: StructType | str, batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_id`` if given."""

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory."""

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.option("recursiveFileLookup", True)

    def _path(self, batch_id: int | None = None) -> str:
        if batch_id is not None:
            return self.batch(batch_id).path
        self.folder.create()
        return self.folder.path


class ParquetSink(BatchFolderSink):
    """Writes each batch as Parquet."""

    def read(self, schema: StructType | str, batch_id: int | None = None) -> DataFrame:
        return self._reader().schema(schema).parquet(self._path(batch_id))

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class JsonFolder(BatchFolderSink):
    """Writes each batch as JSON Lines. Omitted fields are read back as null."""

    def read(self, schema: StructType | str, batch_id: int | None = None) -> DataFrame:
        if isinstance(schema, StructType) and has_objects(schema):
            return parse_encoded(self._reader().text(self._path(batch_id)), schema)
        reader = self._reader().schema(schema).options(mode="FAILFAST", **JSON_OPTIONS)
        return reader.json(self._path(batch_id))

    def lines(self) -> DataFrame:
        """Read all committed records as raw JSON strings in the ``value`` column."""
        return self._reader().text(self._path())

    def _save(self, df: DataFrame, path: str) -> None:
        encode(df).write.text(path)


class JsonSnapshotSink(JsonFolder):
    """Writes JSON snapshots, each replacing the previous one.

    Each snapshot goes to the next numbered subdirectory. The previous one is moved to
    ``_superseded``, which readers skip, only after the new one is fully written, so a failed
    rebuild leaves the previous snapshot active.
    """

    def claim(self, writer: WriterIdentity | None = None) -> None:
        """Claim the output for snapshots. They assign their own ids, so any run may add one.

        Streams are blocked from adding batches.
        """
        claim_folder(self.folder, WriterIdentity("snapshots", is_new=True))

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.claim()
        staging_dir = self.folder.fresh("_draft")
        superseded_sink = JsonFolder(self.folder / "_superseded")
        self._save(df, staging_dir.path)
        for snapshot_id in self.batch_ids():
            self.batch(snapshot_id).publish_as(superseded_sink.batch(snapshot_id))
        staging_dir.publish_as(
            self.batch(max(superseded_sink.batch_ids(), default=-1) + 1)
        )

    def current(self) -> Folder:
        """Return the subdirectory of the active snapshot."""
        return self.batch(max(self.batch_ids(), default=0))


class StoredTopicSink(ParquetSink):
    """Writes rows to a stored topic as JSON messages without keys.

    A message's ``arrived_at`` is the start of the interval that produced it, or the write time
    if the job is not interval-scoped.
    """

    interval_column = "_interval_start"

    def messages(self) -> DataFrame:
        return self.read(STORED_MESSAGE_SCHEMA)

    def _save(self, df: DataFrame, path: str) -> None:
        now = F.expr("convert_timezone('UTC', current_timestamp())")
        arrived_at = (
            F.col(self.interval_column) if self.interval_column in df.columns else now
        )
        payload = json_record(df.drop(self.interval_column).schema)
        df.select(
            arrived_at.alias("arrived_at"), payload.alias("payload")
        ).write.parquet(path)


class PartitionedTableSink(Sink):
    """Appends batches to a Parquet table partitioned by ``partition_col``.

    Each batch adds a subdirectory to the partitions it affects and leaves existing rows
    unchanged. A replayed batch only commits the partitions that it had not yet committed.
    """

    def __init__(self, folder: Folder, partition_col: str):
        self.folder = folder
        self._column = partition_col

    def claim(self, writer: WriterIdentity) -> None:
        claim_folder(self.folder, writer)

    def write(self, df: DataFrame, batch_id: int) -> None:
        staging_dir = (self.folder / "_drafts").fresh("batch")
        # Rebalancing coalesces each small partition into one file and splits skewed partitions.
        df.hint("rebalance", self._column).write.partitionBy(self._column).parquet(
            staging_dir.path
        )
        for name in staging_dir.names():
            target_dir = self.folder / name / f"batch_id={batch_id}"
            if "=" in name and not target_dir.exists():
                (staging_dir / name).publish_as(target_dir)

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed rows. Filtering on the partition column enables partition pruning."""
        self.folder.create()
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.folder.path)
            .select(schema.names)
        )
