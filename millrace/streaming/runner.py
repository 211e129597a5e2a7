"""Entry points for running a compiled job with Structured Streaming.

Each takes a job-specific ``folder`` on the shared file system, which stores checkpoints and side
outputs. Rerunning a job with the same folder resumes it from its checkpoint.
"""

import math
from contextlib import nullcontext
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.operators.decode import is_decoded
from millrace.operators.timestamps import SECONDS_PER_DAY
from millrace.plans.batch import BatchProcessor, deliver
from millrace.plans.job import Job
from millrace.plans.screening import QUARANTINE_SCHEMA, PersistStrategy, SideOutputs
from millrace.plans.spec import OnInvalid, Scope
from millrace.sinks.base import Sink, WriterIdentity
from millrace.sources.base import Source, estimate_batch_count
from millrace.sources.replay import ReplaySource
from millrace.storage import Folder, cached, stored
from millrace.streaming.drain import BatchHandler, create_batch_writer, drain
from millrace.streaming.event_time import (
    flag_out_of_tolerance,
    restore_event_times,
    with_watermark,
)
from millrace.streaming.open_intervals import IntervalBuffer
from millrace.streaming.shared_input import SharedInput

_CHECKPOINT_DIR = "progress"
_REPLAY_DIR = "replay"
_OPEN_INTERVALS_DIR = "open_intervals"


def start_live(
    job: Job, source: Source, sink: Sink, folder: Folder
) -> list[StreamingQuery]:
    """Start and return queries that process a micro-batch every ``batch_seconds`` until stopped.

    In interval scope, each interval is processed once it has closed.
    """
    spec = job.spec
    sink.claim(WriterIdentity.of(folder / _CHECKPOINT_DIR))
    messages = source.stream(job.session, undivided=spec.scope == Scope.INTERVAL)
    # Decode in the streaming plan so that it is analysed once rather than for every micro-batch.
    if spec.scope == Scope.INTERVAL:
        buffer = _create_interval_buffer(job, sink, folder)
        buffer.wake()
        writers = [
            _writer(
                job,
                buffer.with_alarms(_decode_required_columns(job, messages)),
                buffer,
                folder,
            )
        ]
    else:
        input_df = _with_heartbeat_source(messages) if spec.run_idle else messages
        writers = _create_writers(
            job, _decode_required_columns(job, input_df), sink, folder
        )
    trigger_interval = f"{spec.batch_seconds} seconds"
    return [
        writer.trigger(processingTime=trigger_interval).start() for writer in writers
    ]


def run_stream(
    job: Job,
    source: Source,
    sink: Sink,
    folder: Folder,
    max_deliveries: int | None = None,
    as_live: bool = False,
    shared: SharedInput | None = None,
) -> None:
    """Process all data currently available from ``source`` in micro-batches, then return.

    With ``max_deliveries``, the run stops gracefully after that many replay slices, and the next
    run resumes from there.

    In interval scope, each delivery must contain complete intervals. With ``as_live``, or if the
    job has run live before, partial intervals are allowed, and every empty interval between the
    first and last arrival counts as idle. In that mode, a new job reads its first micro-batch
    from ``shared``, if given.
    """
    sink.claim(writer_identity := WriterIdentity.of(folder / _CHECKPOINT_DIR))
    is_interval_scope = job.spec.scope == Scope.INTERVAL
    buffer = _create_interval_buffer(job, sink, folder, shared)
    messages = source.stream(job.session, undivided=is_interval_scope)
    deliveries = islice(source.deliveries(), max_deliveries)
    if is_interval_scope and (as_live or buffer.has_run()):
        decoded_df = (
            messages
            if is_decoded(messages)
            else _decode_required_columns(job, messages)
        )
        writers = [_writer(job, buffer.with_alarms(decoded_df), buffer, folder)]
        deliveries = buffer.following(deliveries, resuming=not writer_identity.is_new)
    else:
        # A live run can only resume from the checkpoint of a query that has the same sources.
        messages = buffer.with_alarms(messages) if is_interval_scope else messages
        # Decoded replay slices are cheaper to scan twice than to cache.
        persist = nullcontext if is_decoded(messages) else cached
        writers = _create_writers(job, messages, sink, folder, persist)
    drain(job.session, deliveries, writers)


def run_archive(
    job: Job,
    archive: Source,
    sink: Sink,
    folder: Folder,
    min_slices: int = 1,
    as_live: bool = False,
    shared: SharedInput | None = None,
) -> None:
    """Stream an archive through the job, regardless of file order.

    The archive is replayed if the result depends on arrival order, if the job needs complete
    intervals and the archive is too large for one micro-batch, or if ``min_slices`` exceeds 1.
    ``shared`` lets a new job reuse data that another job has decoded from the same archive.
    """
    spec = job.spec
    if has_checkpoint(folder):
        # A resumed run keeps its original source, even if the cluster has been resized.
        use_replay = (folder / _REPLAY_DIR).exists()
    else:
        too_large = (
            spec.scope == Scope.INTERVAL
            and estimate_batch_count(job.session, archive) > 1
        )
        use_replay = spec.event_time or too_large or min_slices > 1
    if use_replay:
        replay_source = create_replay_source(job, archive, folder, min_slices, shared)
        run_stream(job, replay_source, sink, folder, as_live=as_live)
    else:
        run_stream(job, archive, sink, folder, as_live=as_live, shared=shared)


def has_checkpoint(folder: Folder) -> bool:
    """Return whether ``folder`` contains a checkpoint to resume from."""
    return (folder / _CHECKPOINT_DIR).exists()


def create_replay_source(
    job: Job,
    archive: Source,
    folder: Folder,
    min_slices: int = 1,
    shared: SharedInput | None = None,
) -> ReplaySource:
    """Create a replay of the decoded archive in arrival order, sliced at interval boundaries."""

    def decode_messages(messages: DataFrame) -> DataFrame:
        decoded_df = _decode_required_columns(job, messages)
        if shared and shared.is_current(job.session):
            return shared.once(stored, decoded_df)
        return decoded_df

    spec = job.spec
    # Idle intervals are filled one date at a time, so with run_idle a slice must not split a date.
    alignment_seconds = math.lcm(
        spec.batch_seconds, SECONDS_PER_DAY if spec.run_idle else 1
    )
    replay_dir = Folder(job.session, folder.path) / _REPLAY_DIR
    return ReplaySource(
        archive,
        replay_dir,
        min_slices,
        alignment_seconds,
        bool(spec.event_time),
        decode_messages,
    )


def _decode_required_columns(job: Job, messages: DataFrame) -> DataFrame:
    """Decode messages, pruning quarantine-only columns if invalid records are dropped or nulled."""
    decoded_df = job.decode(messages)
    if job.spec.on_invalid not in (OnInvalid.DROP, OnInvalid.NULL):
        return decoded_df
    message_columns = dict.fromkeys(["arrived_at", *job.spec.message_columns])
    return decoded_df.select(*message_columns, "record", "reason")


def _create_interval_buffer(
    job: Job, sink: Sink, folder: Folder, shared: SharedInput | None = None
) -> IntervalBuffer:
    # The buffer already persists the decoded messages, so the processor does not need to.
    processor = BatchProcessor(job, sink, SideOutputs(folder), nullcontext)
    return IntervalBuffer(job.spec, processor, folder / _OPEN_INTERVALS_DIR, shared)


def _writer(
    job: Job, df: DataFrame, handler: BatchHandler, folder: Folder
) -> DataStreamWriter:
    return create_batch_writer(df, handler, folder / _CHECKPOINT_DIR).queryName(
        f"job {job.spec.job_name}"
    )


def _create_writers(
    job: Job,
    messages: DataFrame,
    sink: Sink,
    folder: Folder,
    persist: PersistStrategy = cached,
) -> list[DataStreamWriter]:
    side_outputs = SideOutputs(folder)
    if job.spec.scope == Scope.STREAM:
        return _create_unbounded_writers(job, messages, sink, side_outputs, folder)
    return [
        _writer(job, messages, BatchProcessor(job, sink, side_outputs, persist), folder)
    ]


def _create_unbounded_writers(
    job: Job, messages: DataFrame, sink: Sink, side_outputs: SideOutputs, folder: Folder
) -> list[DataStreamWriter]:
    """Create a stream writer for the job's statement, plus a quarantine writer if enabled."""
    spec = job.spec
    decoded_df = messages if is_decoded(messages) else job.decode(messages)
    if spec.on_invalid == OnInvalid.NULL:
        decoded_df = decoded_df.withColumn("reason", F.expr("string(NULL)"))
    event_time_args = spec.event_time, spec.tolerance_seconds, spec.early_events
    if spec.event_time:
        decoded_df = flag_out_of_tolerance(decoded_df, *event_time_args)
    valid_df = decoded_df.filter("reason IS NULL").select(
        *spec.message_columns, "record.*"
    )
    if spec.event_time:
        valid_df = with_watermark(valid_df, *event_time_args)
    result_df = job.statement.apply(valid_df)
    output_df = job.sink_rows(
        restore_event_times(result_df) if spec.early_events else result_df
    )

    result_writer = _writer(
        job, output_df, partial(deliver, sink=sink, echo=spec.echo), folder
    )
    writers = [result_writer.outputMode("update" if spec.revise_results else "append")]
    if spec.on_invalid == OnInvalid.QUARANTINE:
        invalid_df = decoded_df.filter("reason IS NOT NULL").select(
            QUARANTINE_SCHEMA.names
        )
        checkpoint_dir = folder / "quarantine_progress"
        writers.append(
            create_batch_writer(
                invalid_df, side_outputs.quarantine.write, checkpoint_dir
            )
        )
    return writers


def _with_heartbeat_source(messages: DataFrame) -> DataFrame:
    """Add a rate source that always has new data, because Spark skips triggers that have none."""
    heartbeat_df = messages.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return messages.unionByName(
        heartbeat_df.filter("value < 0").select(), allowMissingColumns=True
    )
