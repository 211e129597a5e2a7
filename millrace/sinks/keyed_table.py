"""A merge-on-read upsert table that keeps the latest row for each key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sinks.base import Sink, WriterIdentity
from millrace.sinks.folders import claim_folder, write_once
from millrace.storage import Folder

_NUM_BUCKETS = 4096
# Above this many buckets, nearly every row group matches and pruning no longer helps.
_MAX_PRUNING_BUCKETS = 512
_INITIAL_BATCH_ID = -1


class _Segment(NamedTuple):
    """A set of files holding the latest row per key for batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"run_{self.first}_{self.last}"


class UpsertTableSink(Sink):
    """Upserts batches by ``keys``, keeping the highest ``version``. Ties go to the latest batch.

    Each batch writes its deduplicated rows as a segment, and segments are merged on read. A segment
    is compacted with all newer ones once their combined size reaches its own and there are at least
    ``merge_width`` in total. Each row is thus rewritten a logarithmic number of times, and a large
    segment is not rewritten until as much new data has arrived. Compacted segments are sorted by a
    hash bucket of the key, so small lookups skip most row groups. Batch writes are idempotent.

    Superseded segments written by this instance are deleted one compaction later, so that
    in-flight reads can finish.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        merge_width: int = 8,
    ):
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._version = version
        self._merge_width = max(2, merge_width)
        self._written: set[_Segment] = set()
        self._superseded: set[_Segment] = set()

    def claim(self, writer: WriterIdentity) -> None:
        claim_folder(self._folder, writer)

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` (one row per key), unless it already has data."""
        if not self._runs():
            self._store(
                _Segment(_INITIAL_BATCH_ID, _INITIAL_BATCH_ID),
                self._stamped(df, _INITIAL_BATCH_ID),
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Without ``version`` columns, keys must be unique within the batch."""
        updates_df = self._stamped(df, batch_id)
        self._store(
            _Segment(batch_id, batch_id),
            self._newest(updates_df) if self._version else updates_df,
        )
        # Don't compact the latest batch, as it may be replayed against the previous table state.
        self._merge_recent(self._runs(batch_id))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` the latest or next batch.

        If ``among`` is given, only the keys it contains are merged and returned.
        """
        segments = self._runs(before)
        df = self._rows_of(segments)
        if among is not None and segments:
            keys_df = among.select(self._keys).distinct()
            buckets = (
                keys_df.select(self._bucket()).distinct().take(_MAX_PRUNING_BUCKETS + 1)
            )
            if len(buckets) <= _MAX_PRUNING_BUCKETS:
                df = df.filter(F.col("_bucket").isin([bucket for (bucket,) in buckets]))
            df = df.join(keys_df, self._keys, "semi")
        return (self._newest(df) if len(segments) > 1 else df).drop("_batch", "_bucket")

    def _runs(self, before: int | None = None) -> list[_Segment]:
        """Return the widest segments covering the batches prior to ``before``, oldest first."""
        name_parts = (
            name.split("_") for name in self._folder.names() if name.startswith("run_")
        )
        all_segments = [
            _Segment(int(first), int(last)) for _, first, last in name_parts
        ]
        segments: list[_Segment] = []
        for segment in sorted(
            all_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if (before is None or segment.first < before) and (
                not segments or segment.first > segments[-1].last
            ):
                segments.append(segment)
        if segments and before is not None and segments[-1].last >= before:
            raise ValueError(f"batch {before} has been merged with earlier ones")
        return segments

    def _merge_recent(self, segments: list[_Segment]) -> None:
        if len(segments) < self._merge_width:
            return
        sizes = [(self._folder / segment.name).size() for segment in segments]
        start_indices = range(len(segments) - self._merge_width + 1)
        to_compact = next(
            (segments[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])),
            None,
        )
        if not to_compact:
            return
        sort_cols = ["_bucket", *self._keys]
        compacted_df = self._newest(self._rows_of(to_compact)).repartitionByRange(
            *sort_cols
        )
        self._store(
            _Segment(to_compact[0].first, to_compact[-1].last),
            compacted_df.sortWithinPartitions(*sort_cols),
        )
        for segment in self._superseded:
            (self._folder / segment.name).remove()
        self._superseded = self._written.intersection(to_compact)
        self._written -= self._superseded

    def _store(self, segment: _Segment, df: DataFrame) -> None:
        if write_once(
            df, self._folder, segment.name, lambda path: df.write.parquet(path)
        ):
            self._written.add(segment)

    def _rows_of(self, segments: list[_Segment]) -> DataFrame:
        schema = (
            StructType([*self._schema]).add("_batch", "long").add("_bucket", "long")
        )
        paths = ((self._folder / segment.name).path for segment in segments)
        return self._folder.spark.read.schema(schema).parquet(*paths)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(_NUM_BUCKETS)).alias("_bucket")

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        batch_col = F.lit(batch_id).cast("long").alias("_batch")
        return df.select(*self._schema.names, batch_col, self._bucket())

    def _newest(self, df: DataFrame) -> DataFrame:
        # Spark also applies the one-row-per-key limit before the shuffle, so hot keys are safe.
        latest_first = [F.desc_nulls_last(name) for name in [*self._version, "_batch"]]
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*latest_first)
        )
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
