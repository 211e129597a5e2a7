"""Base source interface, message schemas and micro-batch sizing."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader

from millrace.operators.sizing import estimate_size_bytes

# Schema of a stored topic table. Rows with the same message_id are duplicates of one message.
STORED_MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("partition_no", IntegerType()),
        StructField("offset_no", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
    ]
)
# Output schema of every source.
MESSAGE_SCHEMA = StructType(
    [StructField("topic", StringType()), *STORED_MESSAGE_SCHEMA]
)

_BATCH_BYTES_PER_CORE = 256 * 1024**2
# An estimate this large means the planner has no statistics (e.g. for Kafka), so payload
# sizes are summed instead.
_UNKNOWN_SIZE = 2**56


class Source(ABC):
    """A batch or streaming source of messages that conform to :data:`MESSAGE_SCHEMA`."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages."""

    @abstractmethod
    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        """Read messages as a stream. With ``undivided``, the backlog is read as one micro-batch."""

    def deliveries(self) -> Iterator[bool]:
        """Expose more input to the stream at each step, yielding whether it is the last step."""
        yield True


def batch_bytes(spark: SparkSession) -> int:
    """Return the input bytes per micro-batch, sized for a few waves of tasks on this cluster."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def estimate_batch_count(spark: SparkSession, source: Source) -> int:
    """Estimate the number of micro-batches this cluster needs to process all of ``source``."""
    messages_df = source.read(spark)
    if (size_bytes := estimate_size_bytes(messages_df)) >= _UNKNOWN_SIZE:
        size_bytes = messages_df.selectExpr(
            "coalesce(sum(octet_length(payload)), 0)"
        ).first()[0]
    return max(1, math.ceil(size_bytes / batch_bytes(spark)))


def create_file_stream_reader(spark: SparkSession, undivided: bool) -> DataStreamReader:
    """Create a file stream reader that includes old files, which Spark skips by default."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader if undivided else reader.option("maxBytesPerTrigger", batch_bytes(spark))
    )
