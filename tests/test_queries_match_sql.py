"""Check that every query with an exact result matches the columns, types and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fangrid.queries import all_queries
from fangrid.queries.sql import has_statement
from fangrid.settings import BROADCAST_BYTES
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, spark_conf

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if has_statement(name)
}

ALTERNATE_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Maps each test case to its dataset and session config.
CASES = {
    "supplied": ("sf0.01", {}),
    "odd": ("odd", {}),
    "awkward": ("awkward", {}),
    "empty": ("empty", {}),
    "large data plans": ("awkward", {**LARGE_DATA_CONF, **ALTERNATE_SESSION_CONF}),
    "large data plans with Bloom filters": (
        "awkward",
        {**LARGE_DATA_CONF, BROADCAST_BYTES.key: "480"},
    ),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark, datasets):
    """Compare each selected query with its reference SQL and return the futures keyed by query name.

    Comparisons run concurrently because a single query leaves most cores idle.
    """
    dataset, conf = CASES[request.param]
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    data_dir = datasets[dataset]

    def compare(name):
        assert_matches_sql(EXACT_QUERIES[name](spark, data_dir), data_dir, name)

    with spark_conf(spark, conf), ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
