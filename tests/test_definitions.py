"""Tests for each built-in query against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.definitions import get_query_sql, has_definition
from rollbook.queries import discover_queries
from tests.building import CLUSTER_LIKE_SETTINGS
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_DEFINITION = sorted(filter(has_definition, QUERIES))
QUERIES_WITHOUT_DEFINITION = sorted(QUERIES.keys() - QUERIES_WITH_DEFINITION)


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Cases run concurrently because planning dominates small queries."""
    sessions = {
        dataset: spark.newSession()
        for dataset in ("medium_dir", "awkward_dir", "empty_dir")
    }
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        sessions["awkward_dir"].conf.set(key, value)
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in sessions}

    def run_query(dataset, name):
        return QUERIES[name](sessions[dataset], data_dirs[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
def test_query_matches_reference_sql(results, request, dataset, name):
    assert_matches_sql(
        results[dataset, name].result(),
        get_query_sql(name),
        request.getfixturevalue(dataset),
    )


@pytest.mark.parametrize("dataset", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
def test_estimates_and_models_return_no_rows_for_empty_input(results, dataset, name):
    assert results[dataset, name].result().num_rows == 0
