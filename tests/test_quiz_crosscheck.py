"""Compare every job and report expressible in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.quiz.catalog import catalog
from millrace.quiz.crosscheck import crosscheck_statements
from tests.compare import assert_matches_sql, get_physical_plan

STATEMENTS = crosscheck_statements()
# Physical operators that compare every pair of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def comparisons(request, spark, no_broadcast, data_root, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    scenarios = {
        "sample": (spark, data_root / "sf0.01"),
        "odd": (no_broadcast, odd_dir),
        "empty": (spark, empty_dir),
    }
    queries = catalog()

    def run_comparison(name: str, tables: str) -> None:
        session, data_dir = scenarios[tables]
        result_df = queries[name](session, str(data_dir))
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)

    selected = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        test.name: pool.submit(run_comparison, **test.callspec.params)
        for test in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_results_match_duckdb(comparisons, request, name, tables):
    comparisons[request.node.name].result()
