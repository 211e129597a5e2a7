"""Range join implemented as a binned equi-join to avoid a nested loop join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup

# Each grid divides the integers into bins of 2**bits values. The coarsest grid has two bins.
_GRID_BITS = (4, 12, 31)
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def range_join(
    df: DataFrame, value_col: str, ranges: DataFrame, low_col: str, high_col: str
) -> DataFrame:
    """Join each row to every range with ``low_col <= value_col < high_col`` (all int columns).

    A null bound means unbounded, and a null value matches no range. Each range is exploded into
    the bins it overlaps in the finest grid whose bins are at least as wide as the range. Each
    value then probes one bin in every grid.
    """
    lower_bound = f"coalesce(bigint({low_col}), {_INT_MIN})"
    upper_bound = f"coalesce(bigint({high_col}) - 1, {_INT_MAX})"
    grid_cases = " ".join(
        f"WHEN _last - _first < {1 << bits} THEN {bits}" for bits in _GRID_BITS[:-1]
    )
    bins = "sequence(shiftright(_first, _grid), shiftright(_last, _grid))"
    binned_ranges = (
        ranges.selectExpr("*", f"{lower_bound} AS _first", f"{upper_bound} AS _last")
        .filter("_first <= _last")
        .withColumn("_grid", F.expr(f"CASE {grid_cases} ELSE {_GRID_BITS[-1]} END"))
        .withColumn("_cell", F.expr(f"explode({bins})"))
    )
    probes = df.withColumn("_grid", F.explode(F.lit(list(_GRID_BITS)))).withColumn(
        "_cell", F.expr(f"shiftright(bigint({value_col}), _grid)")
    )
    candidates = lookup(probes, binned_ranges, ["_grid", "_cell"], "inner")
    return candidates.filter(f"{value_col} BETWEEN _first AND _last").drop(
        "_grid", "_cell", "_first", "_last"
    )
