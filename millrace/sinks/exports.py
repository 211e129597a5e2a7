"""Sorted exports: reading the files in file name order yields the rows in sort order.

Rows are range-partitioned on the full sort key, so a skewed value in a leading column can span
tasks. Row positions are derived from the written files, which also verifies the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.sizing import get_shuffle_partitions
from millrace.storage import Folder

# Part file names use a five-digit task number; larger numbers would not sort lexicographically.
_MAX_TASKS = 100_000


def export_sorted(
    df: DataFrame, sort_cols: Sequence[Column | str], folder: Folder
) -> DataFrame:
    """Write globally sorted Parquet files and return the rows with a 1-based ``position``."""
    _range_partition_and_sort(df, sort_cols).write.parquet(folder.path)
    return _with_row_positions(_read(df, folder), [], "position")


def export_clustered(
    df: DataFrame, key: str, sort_cols: Sequence[str], num_buckets: int, folder: Folder
) -> DataFrame:
    """Write one partition per hash bucket of ``key``, sorted by ``key`` and then ``sort_cols``.

    Returns the rows with a 0-based ``bucket`` and ``slot``, the 1-based position in that bucket.
    """
    bucketed_df = df.withColumn("bucket", F.pmod(F.hash(key), F.lit(num_buckets)))
    _range_partition_and_sort(
        bucketed_df, ["bucket", key, *sort_cols]
    ).write.partitionBy("bucket").parquet(folder.path)
    return _with_row_positions(_read(bucketed_df, folder), ["bucket"], "slot")


def _range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    num_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_TASKS)
    return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _read(df: DataFrame, folder: Folder) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _with_row_positions(
    exported_df: DataFrame, partition_cols: Sequence[str], output_col: str
) -> DataFrame:
    indexed_df = exported_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    preceding_files_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: one row per file, and the file count is bounded by the tasks and buckets.
    offsets_df = (
        indexed_df.groupBy(*partition_cols, "_file")
        .count()
        .select(
            *partition_cols,
            "_file",
            F.sum("count").over(preceding_files_window).alias("_offset"),
        )
    )
    position = F.expr("coalesce(_offset, 0) + _index + 1").alias(output_col)
    return indexed_df.join(F.broadcast(offsets_df), [*partition_cols, "_file"]).select(
        *exported_df.columns, position
    )
