"""Check every query that has a SQL equivalent against DuckDB, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartwright.plans import all_queries, sql
from tests.helpers import assert_same_table, database

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since Spark is mostly idle on small tables."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            tables = item.callspec.params["tables"]
            folder = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(_run_query, spark, name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


def _run_query(spark, name, folder):
    return QUERIES[name](spark, folder).toArrow()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = (
        database(request.getfixturevalue(tables))
        .sql(sql.build_statement(name))
        .to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_detail_rows_for_empty_tables(results, name, tables):
    rows = [tuple(row.values()) for row in results[name, tables].result().to_pylist()]
    grand_total = [(None, None, 0, 0, 0)] if name == "approx_distinct_songs" else []
    assert rows == grand_total
