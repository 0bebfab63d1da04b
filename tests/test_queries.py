"""Test the catalog queries against their reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from paceline.operators.skew import HOT_KEY_SETTING
from paceline.plans import ingest, sync
from paceline.plans.catalog import all_queries, get_reference_sql
from tests.awkward import write_edge_case_tables, write_tables
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Force the large-table code paths (hot key splitting and shuffle joins) on small data.
LARGE_TABLE_CONF = {
    HOT_KEY_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def run_checks_concurrently(request, check) -> dict[str, Future]:
    """Run a check concurrently for every selected test that uses the calling fixture.

    On tables this small, Spark planning and scheduling dominate query time. The slowest
    queries are listed last, so checks are submitted in reverse order to start them first.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(check, QUERIES[name]) for name in reversed(query_names)
        }


def check_against_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.fixture(scope="module")
def sample_checks(request, spark, small_dir):
    return run_checks_concurrently(
        request, partial(check_against_sql, spark, small_dir)
    )


@pytest.fixture(scope="module")
def awkward_checks(request, spark, settings, awkward_dir):
    with settings(LARGE_TABLE_CONF):
        return run_checks_concurrently(
            request, partial(check_against_sql, spark, awkward_dir)
        )


@pytest.fixture(scope="module")
def empty_counts(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda query: query(spark, empty_dir).count()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_table_conf(
    awkward_checks, name
):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(empty_counts, name):
    assert empty_counts[name].result() == (1 if name == "period_total" else 0)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_rejects_match_reference_sql_and_include_raw_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rejects = ingest.load_rejects(spark, data_dir)
    assert_matches_sql(rejects.drop("raw_value"), ingest.REJECTED_FIELDS_SQL, data_dir)
    assert rejects.filter("raw_value IS NULL").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_failure_report_causes_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    errors = sync.sync_failure_report(spark, data_dir)
    assert_matches_sql(errors.drop("raw_value"), sync.FAILURE_CAUSES_SQL, data_dir)
    assert errors.filter("isnull(raw_value) != isnull(field)").isEmpty()
