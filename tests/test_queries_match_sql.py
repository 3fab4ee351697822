"""Tests that each query expressible in SQL returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_support import assert_matches_sql, get_queries_with_reference_sql

QUERIES_WITH_REFERENCE_SQL = get_queries_with_reference_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_folder, empty_folder):
    """Run the selected comparisons in a thread pool, since a small query leaves most cores idle."""
    folders = {
        "generated": data_root / "sf0.01",
        "awkward": awkward_folder,
        "empty": empty_folder,
    }

    def compare(name: str, inputs: str) -> None:
        query, sql = QUERIES_WITH_REFERENCE_SQL[name]
        assert_matches_sql(query(spark, str(folders[inputs])), folders[inputs], sql)

    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(request, comparisons, name, inputs):
    comparisons[request.node.name].result()
