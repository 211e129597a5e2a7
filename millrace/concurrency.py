"""Helpers for submitting independent Spark jobs concurrently so they can share the cluster.

Each thread inherits the caller's job group, so cancelling that group cancels all submitted jobs.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 8


def run_concurrently(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """Map ``work`` over ``items`` in a thread pool. Errors propagate after all calls finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, work: Callable, *arguments: object
) -> Iterator[None]:
    """Run ``work`` in a background thread. On context exit, wait for it and re-raise any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work), *arguments)
        yield
    future.result()
