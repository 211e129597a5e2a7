"""Folders on the cluster's shared file system.

Checkpoints, outputs and intermediate tables must survive executor loss, so they are all stored
under the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Thread-local Spark property, inherited by child threads.
_INTERMEDIATES = "millrace.intermediates"


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can access; it need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a unique child path."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def named(self, prefix: str, name: str) -> Folder:
        """Return the child path for ``name``, URL-encoded so that any character is allowed."""
        return self / f"{prefix}-{quote(name, safe='')}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return (
            self.exists() and self._file_system.getFileStatus(self._location).isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._location)
        return sorted(child.getPath().getName() for child in children)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def write(self, text: str) -> None:
        """Write a short string to a new file at this path."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def read(self) -> str:
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in this run."""
        self._file_system.delete(self._location, True)

    def publish_as(self, target: Folder) -> None:
        """Rename a fully written folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's shared folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_run_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder for one run's checkpoints and outputs."""
    return get_shared_folder(spark).fresh(prefix)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a temporary folder and delete it when the ``with`` block exits."""
    folder = get_shared_folder(spark).fresh("scratch")
    folder.create()
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that operators created in the ``with`` block.

    Results are evaluated lazily from these tables, so write or collect them inside the block.
    """
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_INTERMEDIATES)
    with scratch_folder(spark) as scratch:
        sc.setLocalProperty(_INTERMEDIATES, scratch.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_INTERMEDIATES, previous_path)


def materialize(rows: DataFrame, parent: Folder | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read them back.

    This truncates lineage in a way that survives executor loss, enables column pruning in later
    passes, and gives the planner accurate size statistics. Without a ``parent``, the table is
    kept until :func:`releasing_intermediates` deletes it.
    """
    spark = rows.sparkSession
    if not parent and (
        scratch_path := spark.sparkContext.getLocalProperty(_INTERMEDIATES)
    ):
        parent = Folder(spark, scratch_path)
    table_dir = (parent or get_shared_folder(spark)).fresh("table")
    rows.write.parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary table for the ``with`` block. Suits any data volume."""
    with scratch_folder(rows.sparkSession) as scratch:
        yield materialize(rows, scratch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch on the executors for the ``with`` block. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
