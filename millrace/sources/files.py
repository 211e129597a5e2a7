"""File-based message sources: Parquet tables, JSON Lines directories and quarantine output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.base import (
    MESSAGE_SCHEMA,
    STORED_MESSAGE_SCHEMA,
    Source,
    create_file_stream_reader,
)
from millrace.storage import Folder


@dataclass(frozen=True)
class StoredTopics(Source):
    """Reads archived topics. ``paths`` maps each topic name to its Parquet file or directory."""

    paths: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        return _union_topics(
            self.paths, spark.read.schema(STORED_MESSAGE_SCHEMA).parquet
        )

    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        reader = create_file_stream_reader(spark, undivided).schema(
            STORED_MESSAGE_SCHEMA
        )
        return _union_topics(
            self.paths, lambda path: reader.parquet(_to_stream_path(spark, path))
        )


@dataclass(frozen=True)
class JsonLinesTopics(Source):
    """Reads directories of text files with one payload per line, such as another job's output.

    ``paths`` maps each topic name to its directory. Messages have no id, key or offset, and
    ``arrived_at`` is the file's modification time.
    """

    paths: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        return _union_topics(
            self.paths, lambda path: _lines_to_messages(reader.text(path))
        )

    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        reader = create_file_stream_reader(spark, undivided).option(
            "recursiveFileLookup", True
        )
        return _union_topics(
            self.paths, lambda path: _lines_to_messages(reader.text(path))
        )


@dataclass(frozen=True)
class QuarantineSource(Source):
    """Reads a job's quarantined messages so that a corrected job can reprocess them.

    ``path`` is the ``quarantine`` subdirectory of the original job's directory.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        reader = create_file_stream_reader(spark, undivided).schema(MESSAGE_SCHEMA)
        return reader.option("recursiveFileLookup", True).parquet(self.path)


def _union_topics(
    paths: Mapping[str, str], read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    topic_dfs = (
        read_fn(path).select(F.lit(topic).alias("topic"), "*")
        for topic, path in paths.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "bigint(NULL) AS message_id",
        "int(NULL) AS partition_no",
        "bigint(NULL) AS offset_no",
        "convert_timezone('UTC', _metadata.file_modification_time) AS arrived_at",
        "string(NULL) AS msg_key",
        "value AS payload",
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if not Folder(spark, path).is_file():
        return path
    parent, sep, filename = path.rpartition("/")
    return f"{parent}{sep}{{{filename}}}"
