"""Logistic regression on a few numeric features, trained with Spark ML and scored in SQL."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.conversions import is_finite

_RANGE_QUANTILES = [0.001, 0.1, 0.9, 0.999]
_L2_PENALTY = 1e-4
# If the training data has only one class, the optimal intercept is infinite.
_MAX_INTERCEPT = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model with features clipped and scaled to [0, 1], plus missing-value indicators.

    ``weights`` holds the intercept, then one weight per feature, then one per indicator.
    Null and non-finite values count as missing.
    """

    ranges: Sequence[Sequence[float]]
    weights: Sequence[float]

    @classmethod
    def train(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model to the boolean ``label_col``. With no labelled rows, it always predicts 0.5.

        Training uses every labelled row, without sampling or rounding.
        """
        aliases = [f"x{index}" for index in range(len(feature_cols))]
        labelled_df = df.filter(F.col(label_col).isNotNull()).selectExpr(
            *(
                f"{_finite_or_null(column)} AS {alias}"
                for column, alias in zip(feature_cols, aliases)
            ),
            label_col,
        )
        quantiles = labelled_df.approxQuantile(aliases, _RANGE_QUANTILES, 1e-4)
        ranges = [
            _clipping_range(*col_quantiles) if col_quantiles else [0.0, 0.0]
            for col_quantiles in quantiles
        ]
        if labelled_df.isEmpty():
            return cls(ranges, [0.0] * (1 + 2 * len(feature_cols)))
        scaled_exprs = [
            f"coalesce({_min_max_scale(alias, *bounds)}, 0)"
            for alias, bounds in zip(aliases, ranges)
        ]
        features = ", ".join(
            [*scaled_exprs, *(f"double({alias} IS NULL)" for alias in aliases)]
        )
        training_df = labelled_df.select(
            array_to_vector(F.expr(f"array({features})")).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=_L2_PENALTY).fit(
            training_df
        )
        intercept = max(-_MAX_INTERCEPT, min(_MAX_INTERCEPT, model.intercept))
        return cls(ranges, [intercept, *model.coefficients.toArray().tolist()])

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as one line of JSON in a new folder."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**json.loads(spark.read.text(path).first().value))

    def sql(self, *feature_exprs: str) -> str:
        """Build SQL for the predicted probability, given a number or numeric string per feature."""
        intercept, *weights = self.weights
        terms = [
            f"coalesce({weight!r}D * {_min_max_scale(_finite_or_null(expr), *bounds)}, {missing_weight!r}D)"
            for expr, bounds, weight, missing_weight in zip(
                feature_exprs, self.ranges, weights, weights[len(self.ranges) :]
            )
        ]
        return f"1 / (1 + exp(-({intercept!r}D + {' + '.join(terms)})))"


def _clipping_range(
    lowest: float, low: float, high: float, highest: float
) -> list[float]:
    """Return clipping bounds that exclude extreme outliers, which would dominate the fit."""
    if low == high:
        return [lowest, highest]
    return [max(lowest, low - (high - low)), min(highest, high + (high - low))]


def _finite_or_null(value: str) -> str:
    number = f"try_cast({value} AS DOUBLE)"
    return f"IF({is_finite(number)}, {number}, NULL)"


def _min_max_scale(value: str, low: float, high: float) -> str:
    scaled = f"(({value} / 2 - {low / 2!r}D) / {high / 2 - low / 2 or 1.0!r}D)"
    return f"CASE WHEN {scaled} < 0 THEN 0 WHEN {scaled} > 1 THEN 1 ELSE {scaled} END"
