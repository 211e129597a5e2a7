"""Helpers for streaming binary files between Spark tasks and a shared file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.sizing import get_shuffle_partitions


def open_file(location: str) -> pa.NativeFile:
    """Open a path or URI for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    file_system, path = _resolve_filesystem(location)
    folder, name = posixpath.split(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def get_num_file_partitions(files: DataFrame) -> int:
    """Return the number of partitions for processing a DataFrame that lists files.

    By default, Spark would partition by the size of the listing rather than the work per file.
    """
    return max(1, min(files.count(), get_target_parallelism(files.sparkSession)))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local URIs with one or three slashes, and doesn't escape them.
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
