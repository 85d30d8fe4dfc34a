"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from faultdesk.queries.crosscheck import has_sql, load_sql
from faultdesk.queries.index import get_all_queries
from tests.compare import assert_same_rows, run_sql
from tests.overrides import session_settings, lower_hot_key_threshold

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

pytestmark = pytest.mark.parametrize("name", QUERIES)


def run_selected(request, spark, data_dir):
    """Run the selected tests' queries concurrently and return a function that checks one result."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        query_names = [test.callspec.params["name"] for test in selected_tests]
        futures = {name: pool.submit(run_query, name) for name in query_names}

    def assert_matches_reference(name):
        columns, rows = futures[name].result()
        expected_columns, expected_rows = run_sql(load_sql(name), data_dir)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)

    return assert_matches_reference


@pytest.fixture(scope="module")
def check_on_sample(request, spark, sample_dir):
    return run_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def check_on_awkward(request, spark, awkward_dir):
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), lower_hot_key_threshold():
        return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def check_on_empty(request, spark, empty_dir):
    return run_selected(request, spark, empty_dir)


def test_matches_duckdb_on_sample_tables(check_on_sample, name):
    check_on_sample(name)


def test_matches_duckdb_on_edge_cases_with_large_table_settings_and_non_utc_time_zone(
    check_on_awkward, name
):
    check_on_awkward(name)


def test_matches_duckdb_on_empty_tables(check_on_empty, name):
    check_on_empty(name)
