"""Base sink interface and writer identity."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.storage import Folder


@dataclass(frozen=True)
class WriterIdentity:
    """Identifies the writer that assigns batch ids. Batch ids are only unique per writer."""

    name: str
    is_new: bool

    @classmethod
    def of(cls, checkpoint_dir: Folder) -> WriterIdentity:
        """Load the writer identity from a checkpoint directory, generating a name on first use."""
        writer_dir = checkpoint_dir / "_writer"
        is_new = not checkpoint_dir.exists()
        if not writer_dir.names():
            (writer_dir / uuid.uuid4().hex).create()
        return cls(writer_dir.names()[0], is_new)


class Sink(ABC):
    """Writes a job's output one batch at a time."""

    # If set, an interval-scoped job adds each row's batch_start as a column with this name.
    interval_column: str | None = None

    def claim(self, writer: WriterIdentity) -> None:
        """Register the writer before a run. Sinks that skip replayed batches must reject others."""

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. The latest batch may be replayed after a failure."""
