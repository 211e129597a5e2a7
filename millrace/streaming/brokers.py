"""Run jobs between their configured source and sink topics, using a pluggable broker."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from millrace.plans.job import Job
from millrace.plans.spec import JobSpec, SpecError
from millrace.sinks.base import Sink
from millrace.sinks.folders import StoredTopicSink
from millrace.sinks.kafka import KafkaSink
from millrace.sources.base import Source
from millrace.sources.files import StoredTopics
from millrace.sources.kafka import KafkaSource
from millrace.storage import Folder
from millrace.streaming.runner import start_live


class Broker(ABC):
    """Provides access to a job's source and sink topics."""

    @abstractmethod
    def source(self, spec: JobSpec) -> Source:
        """Create a source that reads the job's source topics."""

    @abstractmethod
    def sink(self, spec: JobSpec) -> Sink:
        """Create a sink that writes to the job's sink topic."""


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """Connects to Kafka using each job's configured servers and consumer group."""

    connector: str = "kafka"

    def source(self, spec: JobSpec) -> KafkaSource:
        servers = _require_servers(spec.source_servers)
        group = spec.consumer_group
        return KafkaSource(
            servers, spec.source_topics, group, spec.source_options, self.connector
        )

    def sink(self, spec: JobSpec) -> KafkaSink:
        servers = _require_servers(spec.sink_servers)
        return KafkaSink(servers, spec.sink_topic, spec.sink_options, self.connector)


@dataclass(frozen=True)
class FileBroker(Broker):
    """Parquet-backed broker. Jobs read ``topics`` by name and write under ``output``."""

    topics: Mapping[str, str]
    output: Folder

    def source(self, spec: JobSpec) -> StoredTopics:
        return StoredTopics({name: self.topics[name] for name in spec.source_topics})

    def sink(self, spec: JobSpec) -> StoredTopicSink:
        return StoredTopicSink(
            self.output.named("topic", spec.sink_topic).named("job", spec.job_name)
        )


def get_consumer_group_folder(parent: Folder, spec: JobSpec) -> Folder:
    """Return the job's folder. A new version with the same name and group resumes from it."""
    return parent.named("group", spec.consumer_group or "").named("job", spec.job_name)


def start_on_brokers(
    job: Job, folder: Folder, broker: Broker = KafkaBroker()
) -> list[StreamingQuery]:
    """Consume the job's source topics and publish to its sink topic, until stopped."""
    return start_live(job, broker.source(job.spec), broker.sink(job.spec), folder)


def _require_servers(servers: str | None) -> str:
    if not servers:
        raise SpecError("option", "a live run needs source_servers and sink_servers")
    return servers
