"""Compare each row with the rows of other owners in its group, without a self-join.

A peer count is the group's count minus the owner's count, so window functions are enough.
Skewed groups are pre-aggregated to one row per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.skew import hot_keys, lookup, sample_for_skew, with_split_counts
from millrace.storage import materialize


def compare_with_peers(
    df: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    value_col: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``peers``, ``beaten`` and ``best_peer`` to rows with a non-null integer ``value_col``.

    A row's peers have the same ``keys`` and a different ``owner_col``. ``beaten`` counts the peers
    with a lower value, and ``best_peer`` is the maximum peer value, or null if there are no peers.
    See :func:`millrace.operators.skew.lookup` for ``sample``.
    """
    hot_keys_df = hot_keys(sample_for_skew(df) if sample is None else sample, keys)
    if hot_keys_df is None:
        stats = _compute_stats_by_row(df, keys, owner_col, value_col)
    else:
        with_splits = materialize(with_split_counts(df, hot_keys_df, keys))
        unskewed_stats = _compute_stats_by_row(
            with_splits.filter("_ways = 1"), keys, owner_col, value_col
        )
        stats = unskewed_stats.unionByName(
            _compute_stats_by_value(
                with_splits.filter("_ways > 1"), keys, owner_col, value_col
            )
        )
    return stats.select(
        *df.columns,
        F.expr("_group_size - _own_size AS peers"),
        F.expr("_group_lower - _own_lower AS beaten"),
        F.expr(f"IF({owner_col} = _leader, _runner_up, _top) AS best_peer"),
    )


def _compute_stats_by_row(
    df: DataFrame, keys: Sequence[str], owner_col: str, value_col: str
) -> DataFrame:
    """Compute group and owner statistics with windows over the input rows."""
    stats = df.selectExpr(
        "*", "1L AS _n", f"{owner_col} AS _min_owner", f"{owner_col} AS _max_owner"
    )
    stats = _with_top_values(
        _with_rank_counts(stats, keys, value_col, "_group"), keys, value_col
    )
    return _with_rank_counts(stats, [*keys, owner_col], value_col, "_own").drop("_n")


def _compute_stats_by_value(
    df: DataFrame, keys: Sequence[str], owner_col: str, value_col: str
) -> DataFrame:
    """Compute group and owner statistics per distinct value and join them back to the rows."""
    row_count = F.count("*").alias("_n")
    owner_bounds = [
        F.min(owner_col).alias("_min_owner"),
        F.max(owner_col).alias("_max_owner"),
    ]
    group_stats = _with_rank_counts(
        df.groupBy(*keys, value_col).agg(row_count, *owner_bounds),
        keys,
        value_col,
        "_group",
    )
    owner_stats = _with_rank_counts(
        df.groupBy(*keys, owner_col, value_col).agg(row_count),
        [*keys, owner_col],
        value_col,
        "_own",
    )
    with_group_stats = lookup(
        df,
        _with_top_values(group_stats, keys, value_col).drop("_n"),
        [*keys, value_col],
    )
    return lookup(
        with_group_stats,
        owner_stats.drop("_n"),
        [*keys, owner_col, value_col],
        sample=sample_for_skew(df),
    )


def _with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, prefix: str
) -> DataFrame:
    """Add the group's row count and the number of its rows with a lower value."""
    window = _unbounded_window(keys, value_col)
    group_size = F.sum("_n").over(window)
    lower_count = F.sum("_n").over(window.rangeBetween(Window.unboundedPreceding, -1))
    return df.withColumns(
        {f"{prefix}_size": group_size, f"{prefix}_lower": F.zeroifnull(lower_count)}
    )


def _with_top_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's maximum value, an owner with that value, and the other owners' maximum."""
    window = _unbounded_window(keys, value_col)
    non_leader_value = F.expr(
        f"IF(_min_owner <> _leader OR _max_owner <> _leader, {value_col}, NULL)"
    )
    top_cols = {
        "_top": F.max(value_col).over(window),
        "_leader": F.max_by("_min_owner", value_col).over(window),
    }
    with_top = df.withColumns(top_cols).withColumn(
        "_runner_up", F.max(non_leader_value).over(window)
    )
    return with_top.drop("_min_owner", "_max_owner")


def _unbounded_window(keys: Sequence[str], value_col: str) -> WindowSpec:
    """Return an unbounded window, ordered like the running counts so both run in one pass."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
