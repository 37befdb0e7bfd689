"""Check that each query with a SQL equivalent matches it on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import catalog, sql
from tests.support import assert_same_table, run_sql

QUERIES = catalog()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def answers(request, spark):
    """Yield a data folder and futures for the selected queries, which run on it concurrently to save time."""
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    if request.param == "awkward_dir":
        # Disable auto-broadcast so joins use the same strategy as on large tables.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield folder, {
            name: pool.submit(
                lambda query: query(session, folder).toArrow(), QUERIES[name]
            )
            for name in sorted(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(answers, name):
    folder, futures = answers
    assert_same_table(futures[name].result(), run_sql(folder, sql.statement(name)))
