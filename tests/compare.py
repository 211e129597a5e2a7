"""Helpers for comparing DataFrames as multisets of rows and inspecting plans and partitioning."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


def collect_sorted(df: DataFrame) -> list[tuple]:
    return _sort_rows(df.collect())


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual, expected = collect_sorted(df), _sort_rows(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if a != e and not _rows_approx_equal(a, e)
    ]
    assert not mismatches, f"first differences as (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that the schema and rows match DuckDB's result over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        expected = connection.sql(query).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_rows(df, (row.values() for row in expected.to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        a == e
        or isinstance(a, float)
        and e is not None
        and math.isclose(a, e, abs_tol=1e-9)
        for a, e in zip(actual, expected)
    )
