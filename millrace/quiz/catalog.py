"""Discover the quiz service's jobs and reports."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.quiz import jobs, reports


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public jobs and reports that require only ``spark`` and ``data_dir``, by name."""
    queries = {}
    for package in (jobs, reports):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries.update(inspect.getmembers(module, _needs_only_the_tables))
    return dict(sorted(queries.items()))


def _needs_only_the_tables(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
