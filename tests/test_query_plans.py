"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from paceline.plans import distance, goals, trends
from paceline.plans.catalog import all_queries

QUERIES = all_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in {distance.__name__, goals.__name__, trends.__name__}
    and query is not distance.dashboard_refresh
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", REPORTS)
def test_reports_push_down_date_filter_prune_columns_and_avoid_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert re.search(
        r"PushedFilters: .*(GreaterThanOrEqual|LessThan)\(start_date", plan
    )
    assert "ReadSchema: struct<id:" not in plan
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["decode_pages", "page_completeness", "approx_resync_redundancy"]
)
def test_json_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_leaderboard_applies_partial_rank_limit_before_shuffle(plan_of):
    assert re.search(r"rank\(.*\), 10, Partial", plan_of("weekly_leaderboard"))


@pytest.mark.parametrize("name", ["cumulative_with_goal", "personal_bests"])
def test_reports_on_daily_totals_scan_once_and_shuffle_twice(plan_of, name):
    operators = re.findall(r"^\(\d+\) (Scan|Exchange)", plan_of(name), re.MULTILINE)
    assert operators == ["Scan", "Exchange", "Exchange"]
