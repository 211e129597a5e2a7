"""Kafka sink built on Spark's connector (the ``spark-sql-kafka-0-10`` package)."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.operators.encode import encode
from millrace.sinks.base import Sink


@dataclass(frozen=True)
class KafkaSink(Sink):
    """Publishes each row as a JSON record without a key, with at-least-once delivery.

    ``options`` are additional connector options, such as credentials or compression.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def write(self, df: DataFrame, batch_id: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.topic,
            **self.options,
        }
        encode(df).write.format(self.connector).mode("append").save(**options)
