"""Verify that every query with an exact expected result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drainsift.queries.catalog import QUERIES, get_sql_definition
from tests.comparison import assert_same_table, connect

# These are tested elsewhere against brute-force results or holdout data. All other queries must have a SQL definition.
WITHOUT_SQL = {
    "app_drain_attribution",
    "approx_app_devices",
    "approx_cuts_per_app",
    "approx_quantile_cuts",
    "device_usage_clusters",
    "drain_diagnosis_trees",
    "drain_quartile_classifier",
    "drain_rate_regression",
    "mine_app_rules_approx",
    "rule_cover",
    "rule_stability",
    "sampled_rule_preview",
    "supervised_cuts",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, small_dir, awkward_dir):
    """Yield futures for the selected test cases, which run concurrently because small jobs leave cores idle."""
    configs = {"supplied": (spark, small_dir), "awkward": (strained, awkward_dir)}
    connections = {
        tables: connect(data_dir) for tables, (_, data_dir) in configs.items()
    }

    def run_query_and_reference(name, tables):
        expected = (
            connections[tables].cursor().sql(get_sql_definition(name)).to_arrow_table()
        )
        return QUERIES[name](*configs[tables]).toArrow(), expected

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query_and_reference, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_query_matches_sql_definition(outcomes, name, tables):
    assert_same_table(*outcomes[name, tables].result())
