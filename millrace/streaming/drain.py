"""Run streaming queries until their input is exhausted or they are stopped."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.storage import Folder

BatchHandler = Callable[[DataFrame, int], None]

# Mounted file systems have atomic renames, and Hadoop already checksums their files. Spark's
# safeguards for other stores would only add several shell commands per checkpoint or state file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def create_batch_writer(
    df: DataFrame, handler: BatchHandler, checkpoint: Folder
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` on each micro-batch and then checkpoints progress."""
    if checkpoint.uri.startswith("file:"):
        conf = df.sparkSession.conf
        for key, value in _MOUNTED_CHECKPOINT_CONF.items():
            conf.set(key, conf.get(key, value))
    return df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint.path
    )


def drain(
    spark: SparkSession, deliveries: Iterable[bool], writers: Sequence[DataStreamWriter]
) -> None:
    """Run queries concurrently until they have processed all of their source's ``deliveries``.

    Each delivery is processed before the next is made. The queries keep running between
    deliveries and restart only for the last one, the only point at which an advanced watermark
    needs a no-data micro-batch to take effect.
    """
    with ExitStack() as stack:
        queries: list[StreamingQuery] = []
        for is_last in deliveries:
            if is_last or not queries:
                stack.close()
                spark.conf.set(
                    "spark.sql.streaming.noDataMicroBatches.enabled", is_last
                )
                trigger = (
                    {"availableNow": True}
                    if is_last
                    else {"processingTime": "0 seconds"}
                )
                queries = []
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            for query in queries:
                if is_last:
                    query.awaitTermination()
                else:
                    # The first call may return based on a file listing from before the delivery.
                    query.processAllAvailable()
                    query.processAllAvailable()


def await_any_termination(
    spark: SparkSession, queries: Sequence[StreamingQuery]
) -> None:
    """Block until one of a job's live queries stops or fails, and then stop the others."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
