"""Share input between jobs that start on the same files, so it is read and decoded only once."""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.base import Source


def list_input_files(spark: SparkSession, source: Source) -> frozenset[str]:
    """Return the source's current input files, or an empty set for a message broker."""
    return frozenset(source.read(spark).inputFiles())


class SharedInput:
    """Reference-counted cache of the decoded ``files`` of ``source``.

    ``jobs`` is the number of new jobs sharing it, all of which must decode the files the same way.
    Each job still has its own stream and checkpoint, so it can be resumed independently.
    """

    def __init__(self, source: Source, files: frozenset[str], jobs: int):
        self._source = source
        self._files = files
        self._jobs = jobs
        self._lock, self._holding = Lock(), ExitStack()
        self._held: dict[Callable, object] = {}

    def is_current(self, spark: SparkSession) -> bool:
        """Return False if the file listing has changed, as jobs may have seen different input."""
        return list_input_files(spark, self._source) == self._files

    def once[T](
        self, persist: Callable[[DataFrame], AbstractContextManager[T]], df: DataFrame
    ) -> T:
        """Persist the first caller's ``df`` and reuse it for later calls with the same strategy."""
        with self._lock:
            if persist not in self._held:
                self._held[persist] = self._holding.enter_context(persist(df))
            return self._held[persist]

    def leave(self) -> None:
        """Release a finished job's reference. The last release frees the persisted data."""
        with self._lock:
            self._jobs -= 1
            if not self._jobs:
                self._held.clear()
                self._holding.close()
