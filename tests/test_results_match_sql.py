"""Tests that every job expressible in SQL returns the same rows as its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.sql_cases import SQL_CASES


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_data_dir):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    data_dirs = {"sample": data_dir, "odd": odd_data_dir}

    def compare(job, sql, tables):
        assert_matches_sql(job(spark, data_dirs[tables]), sql, data_dirs[tables])

    pool = ThreadPoolExecutor(max_workers=4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"), SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES]
)
def test_matches_sql(request, comparisons, job, sql, tables):
    comparisons[request.node.name].result()
