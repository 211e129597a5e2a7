"""Kafka source built on Spark's connector (the ``spark-sql-kafka-0-10`` package)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.base import Source

# A message id packs the offset into this many low bits and the partition number into the rest.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaSource(Source):
    """Reads messages from Kafka topics.

    A new stream starts at the latest offsets; a restarted one resumes from its checkpoint.
    ``options`` are additional connector options, such as credentials or ``maxOffsetsPerTrigger``.
    """

    servers: str
    topics: Sequence[str]
    consumer_group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.connector)
        return _kafka_records_to_messages(
            reader.load(**self._options(starting_offsets="earliest"))
        )

    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        options = self._options(starting_offsets="latest")
        if undivided:
            options.pop("maxOffsetsPerTrigger", None)
        return _kafka_records_to_messages(
            spark.readStream.format(self.connector).load(**options)
        )

    def _options(self, starting_offsets: str) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": starting_offsets,
        }
        if self.consumer_group:
            options["kafka.group.id"] = self.consumer_group
        return {**options, **self.options}


def _kafka_records_to_messages(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "topic",
        f"shiftleft(bigint(`partition`), {_OFFSET_BITS}) + `offset` AS message_id",
        "`partition` AS partition_no",
        "`offset` AS offset_no",
        "convert_timezone('UTC', `timestamp`) AS arrived_at",
        "string(key) AS msg_key",
        "string(value) AS payload",
    )
