"""User-defined functions that the quiz service's jobs load from configuration entries."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from millrace.functions.base import SqlFunction, SqlTableFunction
from millrace.operators.logistic import LogisticModel
from millrace.sqltext import let


def entry(
    name: str, implementation: object, parameters: str, return_type: str, **extra
) -> dict:
    """Build the configuration entry that loads a Python class or function."""
    return {
        "funcName": name,
        "mainClass": f"{implementation.__module__}.{implementation.__qualname__}",
        "inParams": parameters,
        "returnType": return_type,
        **extra,
    }


class Greater(SqlFunction):
    """Return the greater of two integers."""

    def sql(self, first: str, second: str) -> str:
        return f"greatest(bigint({first}), bigint({second}))"


class Half(SqlFunction):
    """Divide a single-precision float by two."""

    def sql(self, number: str) -> str:
        return f"float({number}) / 2"


class WeightedIf(SqlFunction):
    """Return the amount times the weight if the condition is true, otherwise 0."""

    def sql(self, amount: str, weight: str, condition: str) -> str:
        return f"IF(boolean({condition}), double({amount}) * double({weight}), 0)"


class ActiveAdult(SqlFunction):
    """Return whether a person is active and at least 18 years old."""

    def sql(self, active: str, age: str) -> str:
        return f"boolean({active}) AND int({age}) >= 18"


class MonthOf(SqlFunction):
    """Truncate a date to the first day of its month."""

    def sql(self, date: str) -> str:
        return f"trunc(date({date}), 'month')"


class Withhold(SqlFunction):
    """Return null for any input."""

    def sql(self, text: str) -> str:
        return "NULL"


class PassProbability(SqlFunction):
    """Predict the probability of earning the certificate, using the model at ``model_path``."""

    def __init__(self, model_path: str):
        self._model = LogisticModel.load(SparkSession.active(), model_path)

    def sql(self, mark: str, study_hours: str, unfinished: str) -> str:
        return self._model.sql(mark, study_hours, unfinished)


class ScoreRuns(SqlTableFunction):
    """Return the start index, length and sum of each maximal run of scores >= ``threshold``."""

    argument_types = ("ARRAY<INT>",)

    def __init__(self, threshold: int):
        self._threshold = int(threshold)

    def sql(self, scores: str) -> str:
        def find_boundaries(neighbor_index: str) -> str:
            meets_threshold = f">= {self._threshold}"
            is_boundary = f"points {meets_threshold} AND (get({scores}, {neighbor_index}) {meets_threshold}) IS NOT TRUE"
            positions = (
                f"transform({scores}, (points, at) -> IF({is_boundary}, at, NULL))"
            )
            return f"filter({positions}, at -> at IS NOT NULL)"

        total = f"aggregate(slice({scores}, first + 1, size), 0L, (sum, points) -> sum + points)"
        run = let("size", "last - first + 1", f"struct(first, size, {total})")
        return f"zip_with({find_boundaries('at - 1')}, {find_boundaries('at + 1')}, (first, last) -> {run})"


def trimmed_mean(values: pa.Array, counts: pa.Array) -> float:
    """Compute the mean from distinct values and their counts, trimming 10% from each tail."""
    order = np.argsort(values)
    sorted_values = np.asarray(values)[order]
    cum_counts = np.asarray(counts)[order].cumsum()
    trim_count = cum_counts[-1] // 10
    weights = np.diff(
        cum_counts.clip(trim_count, cum_counts[-1] - trim_count), prepend=trim_count
    )
    return float(sorted_values.astype(float) @ weights / weights.sum())
