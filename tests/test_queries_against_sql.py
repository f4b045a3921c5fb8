"""Check that each query with reference SQL exactly matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reqsync.queries import expected_sql
from reqsync.queries.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb

STATEMENTS = expected_sql()


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    columns, rows = results[name].result()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[name])
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
