"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a small DataFrame."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sketch, which has at most ``depth * width`` rows for any input size.

    Counts are never underestimated. The probability of overestimating by more than a fraction e
    of the total count is at most ``(e * width) ** -depth``.
    """

    depth: int = 4
    width: int = 8192

    def summarize(self, df: DataFrame, key: str) -> DataFrame:
        """Build the (cell, count) sketch for the non-null values of ``key``.

        Sketches with the same dimensions can be merged by summing their counts per cell.
        """
        cell = F.explode(F.array(*self._cells(key))).alias("cell")
        return df.filter(F.col(key).isNotNull()).select(cell).groupBy("cell").count()

    def total(self, sketch: DataFrame) -> Column:
        """Return the exact number of values counted in the sketch."""
        first_layer = sketch.filter(F.col("cell") < self.width)
        return first_layer.select(F.zeroifnull(F.sum("count"))).scalar()

    def estimate(
        self, sketch: DataFrame, df: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        """Add the estimated frequency of each row's ``key`` as ``output_col``."""
        count_cols = [f"_count_{layer}" for layer in range(self.depth)]
        for cell, count_col in zip(self._cells(key), count_cols):
            layer_df = F.broadcast(sketch.toDF("_cell", count_col))
            df = df.withColumn("_cell", cell).join(layer_df, "_cell", "left")
        min_count = F.array_min(
            F.array(*(F.zeroifnull(count_col) for count_col in count_cols))
        )
        return df.withColumn(output_col, min_count).drop("_cell", *count_cols)

    def _cells(self, key: str) -> list[Column]:
        return [
            F.expr(
                f"{layer * self.width} + pmod(xxhash64({layer}, {key}), {self.width})"
            )
            for layer in range(self.depth)
        ]
