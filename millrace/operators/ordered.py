"""Skew-resistant window functions for groups of any size.

A standard window sends a whole group to one task. :class:`OrderedGroups` splits each hot group
into blocks of consecutive rows, evaluates the window within each block, and combines each result
with partial aggregates of the group's other blocks. There is one partial aggregate per block, so
they are tiny, and the rows are still shuffled only once. Without hot groups, this is equivalent
to a standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.operators.sizing import get_shuffle_partitions
from millrace.sqltext import evaluate_once, identifier, sql_literal

BLOCK_COLUMN = "_block"

_BLOCKS_PER_PARTITION = 2
_SAMPLED_ROWS_PER_BLOCK = 32
_BOUNDARY_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()


class WindowAggregate(ABC):
    """An aggregate of ``value`` over a window frame that can be merged from adjacent partials."""

    # If set, only this many trailing rows of a block are needed for its partial aggregate.
    depth: int | None = None

    def __init__(self, value: Column | str, span: WindowFrame = WindowFrame.THROUGH):
        self.value = F.col(value) if isinstance(value, str) else value
        self.span = span

    @abstractmethod
    def aggregate(self, values: Column) -> Column:
        """Aggregate values ordered from farthest to nearest, relative to the current row."""

    @abstractmethod
    def combine(self, farther: Column, nearer: Column) -> Column:
        """Merge two adjacent partial aggregates. An empty partial is null."""

    def over_rows(self, windows: Mapping[WindowFrame, WindowSpec]) -> Column:
        """Aggregate the part of the frame that lies within the current row's block."""
        frame_end = 0 if self.span is WindowFrame.THROUGH else -1
        frame = windows[self.span].rowsBetween(Window.unboundedPreceding, frame_end)
        return self.aggregate(self.value).over(frame)

    def summary(self, sort_key: Column) -> Column:
        """Compute the partial aggregate of a whole block, whose rows may be in any order."""
        return self.aggregate(self.value)

    def over_blocks(self, summary: Column, window: WindowSpec) -> Column:
        """Merge the partial aggregates of the blocks preceding the current one in ``window``."""
        return self.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


class Sum(WindowAggregate):
    """The sum of the non-null values; null if there are none."""

    def aggregate(self, values: Column) -> Column:
        return F.sum(values)

    def combine(self, farther: Column, nearer: Column) -> Column:
        return F.coalesce(farther + nearer, farther, nearer)


class Max(WindowAggregate):
    """The maximum non-null value."""

    def aggregate(self, values: Column) -> Column:
        return F.max(values)

    def combine(self, farther: Column, nearer: Column) -> Column:
        return F.greatest(farther, nearer)


class Nearest(WindowAggregate):
    """The nearest non-null value. For a struct that is never null, this is lag or lead."""

    def aggregate(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def combine(self, farther: Column, nearer: Column) -> Column:
        return F.coalesce(nearer, farther)

    def over_rows(self, windows: Mapping[WindowFrame, WindowSpec]) -> Column:
        if self.span is not WindowFrame.AFTER:
            return super().over_rows(windows)
        # Use lead over the ascending window to avoid a second, descending sort.
        offset = F.lit(1)
        default = F.lit(None)
        ignore_nulls = F.lit(True)
        next_value = F.call_function("lead", self.value, offset, default, ignore_nulls)
        return next_value.over(windows[WindowFrame.BEFORE])

    def summary(self, sort_key: Column) -> Column:
        agg_fn = F.min_by if self.span is WindowFrame.AFTER else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), sort_key))


class Farthest(WindowAggregate):
    """The non-null value farthest from the current row."""

    def aggregate(self, values: Column) -> Column:
        return F.first(values, ignorenulls=True)

    def combine(self, farther: Column, nearer: Column) -> Column:
        return F.coalesce(farther, nearer)

    def summary(self, sort_key: Column) -> Column:
        agg_fn = F.max_by if self.span is WindowFrame.AFTER else F.min_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), sort_key))


class TrailingValues(WindowAggregate):
    """A sliding window of up to ``window_size`` values ending at the current row, oldest first.

    Each value is wrapped in a struct with the field ``value`` so that nulls are preserved.
    """

    def __init__(self, value: Column | str, window_size: int):
        super().__init__(value)
        self.value = F.struct(self.value.alias("value"))
        self.depth = window_size

    def aggregate(self, values: Column) -> Column:
        return F.collect_list(values)

    def combine(self, farther: Column, nearer: Column) -> Column:
        merged = F.coalesce(F.concat(farther, nearer), nearer)
        return F.slice(merged, -F.least(F.size(merged), F.lit(self.depth)), self.depth)

    def over_rows(self, windows: Mapping[WindowFrame, WindowSpec]) -> Column:
        return self.aggregate(self.value).over(
            windows[self.span].rowsBetween(1 - self.depth, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sort_array(
            self.aggregate(F.struct(sort_key, self.value.alias("item")))
        )["item"]

    def over_blocks(self, summary: Column, window: WindowSpec) -> Column:
        return F.flatten(
            self.aggregate(summary).over(window.rowsBetween(-self.depth, -1))
        )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must break ties within a group wherever row order matters. The constructor
    counts and samples ``df``, so materialize it first if it is expensive to compute.

    Attributes:
        rows: the input rows plus :data:`BLOCK_COLUMN`, which increases with the sort order in
            hot groups and is null in all others.
        has_hot_groups: whether any group was split into blocks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = keys
        self._order = order_by
        range_key = f"named_struct('key', {_struct_sql(keys)}, 'position', {_struct_sql(order_by)})"
        boundaries, boundary_count = _sample_block_boundaries(df, range_key)
        self.has_hot_groups = boundary_count > 0
        if self.has_hot_groups:
            self.rows = _with_block(df, range_key, boundaries, boundary_count)
        else:
            self.rows = df.selectExpr("*", f"int(NULL) AS {BLOCK_COLUMN}")

    def fold(self, **aggregates: WindowAggregate) -> DataFrame:
        """Return the rows with a column added for each named window aggregate."""
        block_windows = self._windows([*self._keys, BLOCK_COLUMN], self._order)
        local_cols = {
            f"_local_{name}": agg.over_rows(block_windows)
            for name, agg in aggregates.items()
        }
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        df = self.rows.withColumns(local_cols)
        results = dict(zip(aggregates, map(F.col, local_cols)))
        if self.has_hot_groups:
            for depth in dict.fromkeys(agg.depth for agg in aggregates.values()):
                same_depth_aggs = {
                    name: agg for name, agg in carry_aggs.items() if agg.depth == depth
                }
                df = df.join(
                    F.broadcast(self._carries(same_depth_aggs, depth)),
                    BLOCK_COLUMN,
                    "left",
                )
            for name, carry_col in zip(aggregates, carry_aggs):
                results[name] = aggregates[name].combine(
                    F.col(carry_col), results[name]
                )
        return df.withColumns(results).drop(BLOCK_COLUMN, *local_cols, *carry_aggs)

    def _carries(
        self, aggregates: Mapping[str, WindowAggregate], depth: int | None
    ) -> DataFrame:
        """Compute each block's carry-in from its group's other blocks (at most two rows per boundary)."""
        hot_rows = self.rows.filter(F.col(BLOCK_COLUMN).isNotNull())
        if depth:
            reverse_rank = F.row_number().over(
                self._windows([BLOCK_COLUMN], self._order)[WindowFrame.AFTER]
            )
            hot_rows = hot_rows.withColumn("_from_end", reverse_rank).filter(
                F.col("_from_end") <= depth
            )
        sort_key = F.struct(*self._order)
        summaries = hot_rows.groupBy(*self._keys, BLOCK_COLUMN).agg(
            *(agg.summary(sort_key).alias(name) for name, agg in aggregates.items())
        )
        group_windows = self._windows(self._keys, [BLOCK_COLUMN])
        carry_cols = {
            name: agg.over_blocks(F.col(name), group_windows[agg.span])
            for name, agg in aggregates.items()
        }
        return summaries.withColumns(carry_cols).select(BLOCK_COLUMN, *aggregates)

    @staticmethod
    def _windows(
        keys: Sequence[str], order_by: Sequence[str]
    ) -> dict[WindowFrame, WindowSpec]:
        """Map each frame to a window ordered so that the frame's rows precede the current row."""
        ascending = Window.partitionBy(*keys).orderBy(*order_by)
        descending = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
        return {
            WindowFrame.THROUGH: ascending,
            WindowFrame.BEFORE: ascending,
            WindowFrame.AFTER: descending,
        }


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(identifier, columns))})" if columns else "0"


def _sample_block_boundaries(df: DataFrame, range_key: str) -> tuple[str, int]:
    """Return SQL for the sorted array of block boundaries, and the number of boundaries.

    Every nth sampled row of a group becomes a boundary, so small groups get none and the count
    scales with the number of shuffle partitions rather than the data size. The boundaries are
    literals in the query plan, so block assignment is deterministic across task retries.
    """
    sample_size = (
        get_shuffle_partitions(df.sparkSession)
        * _BLOCKS_PER_PARTITION
        * _SAMPLED_ROWS_PER_BLOCK
    )
    sample = df.selectExpr(f"{range_key} AS point").sample(
        sample_size / max(sample_size, df.count()), seed=0
    )
    row_number = "row_number() OVER (PARTITION BY point.key ORDER BY point.position)"
    boundaries_json, boundary_count = (
        sample.selectExpr("point", f"{row_number} AS number")
        .filter(f"number % {_SAMPLED_ROWS_PER_BLOCK} = 0")
        .selectExpr(
            f"to_json(collect_list(point), {_BOUNDARY_JSON_OPTIONS})", "count(*)"
        )
        .first()
    )
    array_type = ArrayType(sample.schema["point"].dataType).json()
    return (
        f"sort_array(from_json({sql_literal(boundaries_json)}, {sql_literal(array_type)}, {_BOUNDARY_JSON_OPTIONS}))",
        boundary_count,
    )


def _with_block(
    df: DataFrame, range_key: str, boundaries: str, boundary_count: int
) -> DataFrame:
    """Assign each row to a block by binary search, unrolled so that it stays in generated code."""
    passthrough_cols = [*map(identifier, df.columns), "_point", "_cuts"]
    search_df = df.selectExpr(
        "*", f"{range_key} AS _point", f"{boundaries} AS _cuts", "0 AS _passed"
    )
    for step in (1 << bit for bit in reversed(range(boundary_count.bit_length()))):
        next_index = (
            f"_passed + IF(get(_cuts, _passed + {step - 1}) <= _point, {step}, 0)"
        )
        search_df = search_df.selectExpr(*passthrough_cols, f"{next_index} AS _passed")
    # One hot group may end and another begin between two boundaries, so each interval has two IDs.
    block_id = """CASE _point.key WHEN get(_cuts, _passed - 1).key THEN 2 * _passed
                               WHEN get(_cuts, _passed).key THEN 2 * _passed + 1 END"""
    return search_df.selectExpr(
        *passthrough_cols[:-2], f"{evaluate_once(block_id)} AS {BLOCK_COLUMN}"
    )
