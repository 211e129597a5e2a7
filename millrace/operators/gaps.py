"""Detect gaps in integer sequences, such as log offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges are merged within progressively larger blocks of 2**bits values, then across the group.
# This caps each window partition at 2**22 ranges, however long or sparse the sequence is.
_BLOCK_BITS = (20, 42)


def measure_gaps(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return gap statistics for each group: first, last, gaps, missing and longest_gap.

    A gap is a maximal run of missing values between the group's minimum and maximum
    ``sequence_col``. Duplicate values are allowed.
    """
    ranges = _runs(df, keys, sequence_col).selectExpr(
        "*", "0L gaps", "0L missing", "0L longest_gap"
    )
    for bits in _BLOCK_BITS:
        blocks = ranges.withColumn("_block", F.shiftright("first", bits))
        ranges = _merge_ranges(blocks, [*keys, "_block"])
    return _merge_ranges(ranges, keys)


def _runs(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the bounds of runs of consecutive values, shuffling the values as 64-bit bitmaps."""
    bitmaps = df.groupBy(*keys, F.expr(f"{sequence_col} & -64L").alias("_base")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({sequence_col} & 63)))").alias("_bits")
    )

    def find_run_boundaries(shift_fn: str, position_if_full: int) -> str:
        positions = f"filter(sequence(0, 63), at -> getbit(_bits & ~{shift_fn}(_bits, 1), at) = 1)"
        return f"transform(IF(_bits = -1, array({position_if_full}), {positions}), at -> _base + at)"

    boundaries = f"{find_run_boundaries('shiftleft', 0)}, {find_run_boundaries('shiftrightunsigned', 63)}"
    return bitmaps.selectExpr(
        *keys, f"inline(arrays_zip({boundaries})) AS (first, last)"
    )


def _merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_end = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    return (
        ranges.withColumn("_gap", F.zeroifnull(F.col("first") - previous_end - 1))
        .groupBy(*keys)
        .agg(
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr("sum(gaps) + count_if(_gap > 0) AS gaps"),
            F.expr("sum(missing + _gap) AS missing"),
            F.expr("max(greatest(longest_gap, _gap)) AS longest_gap"),
        )
    )
