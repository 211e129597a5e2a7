"""Replay archived topics as a stream, in arrival order.

Archive files are not necessarily ordered by arrival time, but watermarks and keyed state depend
on that order. A replay therefore partitions the messages into slices (contiguous arrival time
ranges), compacts each into a few files, and delivers one slice at a time to the stream.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import cached_property
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sizing import repartition_if_needed
from millrace.operators.timestamps import MICROS_PER_SECOND, epoch_micros
from millrace.sources.base import (
    Source,
    estimate_batch_count,
    create_file_stream_reader,
)
from millrace.storage import Folder

# Arrival time of a replay's end-of-input marker; later than any possible record timestamp.
END_OF_INPUT = "TIMESTAMP_NTZ '+20000-01-01 00:00:00'"


class ReplaySource(Source):
    """Replays ``archive`` in at least ``min_slices`` slices of roughly equal size.

    Slice boundaries are multiples of ``align_seconds``, so an interval of that length is never
    split. With ``mark_end``, the last slice also contains a marker with no payload and arrival
    time :data:`END_OF_INPUT`. A new replay on the same ``folder`` resumes where the previous one
    stopped. ``cut_at`` sets explicit slice start times instead of a slice count.

    ``prepare`` is a row-level transformation, such as decoding, applied when the slices are
    written. The stream then scans only the columns it needs, no matter how often a statement
    references its source.
    """

    def __init__(
        self,
        archive: Source,
        folder: Folder,
        min_slices: int = 1,
        align_seconds: int = 1,
        mark_end: bool = False,
        prepare: Callable[[DataFrame], DataFrame] = lambda messages: messages,
        cut_at: Sequence[datetime] = (),
    ):
        self._archive = archive
        self._folder = folder
        self._waiting = folder / "waiting"
        self._delivered = folder / "delivered"
        self._min_slices = min_slices
        self._align_seconds = align_seconds
        self._mark_end = mark_end
        self._prepare = prepare
        self._cut_at = cut_at

    def read(self, spark: SparkSession) -> DataFrame:
        return self._archive.read(spark)

    def stream(self, spark: SparkSession, undivided: bool = False) -> DataFrame:
        self._delivered.create()
        reader = create_file_stream_reader(spark, undivided=True).schema(
            self._prepared.schema
        )
        return reader.option("recursiveFileLookup", True).parquet(self._delivered.path)

    def deliveries(self) -> Iterator[bool]:
        if not self._waiting.exists():
            self._lay_out()
        pending_slices = self._waiting.names()
        if self._delivered.names():
            # The last slice delivered by a previous replay may not have been fully processed.
            yield not pending_slices
        for name in pending_slices:
            (self._waiting / name).publish_as(self._delivered / name)
            yield name == pending_slices[-1]

    @cached_property
    def _prepared(self) -> DataFrame:
        return self._prepare(
            repartition_if_needed(self._archive.read(self._folder.spark), "payload")
        )

    def _lay_out(self) -> None:
        spark = self._folder.spark
        step = F.floor(
            epoch_micros("arrived_at") / (self._align_seconds * MICROS_PER_SECOND)
        )
        start_steps = self._first_steps(
            self._archive.read(spark).select(step.alias("step"))
        )
        num_slices = len(start_steps) + 1
        # Bucketizer needs at least one finite split, so add one beyond any possible timestamp.
        splits = [-inf, *sorted(set(start_steps)), 2.0**62, inf]
        bucketizer = Bucketizer(splits=splits, inputCol="step", outputCol="slice")
        sliced = bucketizer.transform(
            self._prepared.withColumn("step", F.coalesce(step, F.lit(0)))
        )
        sliced = sliced.withColumn("slice", F.col("slice").cast("int")).drop("step")
        if self._mark_end:
            marker = spark.sql(
                f"SELECT {END_OF_INPUT} AS arrived_at, {num_slices - 1} AS slice"
            )
            sliced = sliced.unionByName(marker, allowMissingColumns=True)

        temp_dir = self._folder.fresh("draft")
        width = len(str(num_slices))
        padded = sliced.withColumn("slice", F.lpad("slice", width, "0"))
        # Rebalance to avoid small files: otherwise every task could write to every slice.
        padded.hint("rebalance", "slice").write.partitionBy("slice").parquet(
            temp_dir.path
        )
        staging_dir = self._folder.fresh("draft")
        for name in (f"slice={index:0{width}}" for index in range(num_slices)):
            if not (temp_dir / name).exists():
                self._prepared.limit(0).write.parquet((temp_dir / name).path)
            (temp_dir / name).publish_as(staging_dir / name)
        staging_dir.publish_as(self._waiting)

    def _first_steps(self, steps: DataFrame) -> list[float]:
        """Return the start of each slice after the first, in steps of ``align_seconds``."""
        if self._cut_at:
            epoch_seconds = (
                time.replace(tzinfo=UTC).timestamp() for time in self._cut_at
            )
            return [second // self._align_seconds for second in epoch_seconds]
        num_slices = max(
            self._min_slices, estimate_batch_count(steps.sparkSession, self._archive)
        )
        quantiles = [index / num_slices for index in range(1, num_slices)]
        end_steps = (
            steps.approxQuantile("step", quantiles, 0.01 / num_slices)
            if quantiles
            else []
        )
        return [step + 1 for step in end_steps] or [0.0] * len(quantiles)
