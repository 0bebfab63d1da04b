"""Distance report tests for calendar edge cases, with hand-calculated expected results."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from paceline.reports import distance, goals, population, trends
from paceline.reports.calendar import Calendar
from paceline.reports.home_zone import weekly_distance_by_home_zone
from paceline.schemas import ACTIVITIES_SCHEMA, ATHLETE_SETTINGS_SCHEMA
from paceline.sources.tables import read_table
from tests.builders import activity, make_df
from tests.compare import assert_rows, collect_rows

DASHBOARD = Calendar.dashboard(date(2025, 7, 1))
AD_HOC = Calendar.ad_hoc(date(2025, 7, 1))


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        activity(1, "2020-01-01 07:59:59", 4000),
        activity(2, "2020-01-01 08:00", 5000),
        activity(3, "2024-02-29 20:00", 10000),
        activity(4, "2025-01-01 07:59:59", 6000),
        activity(5, "2025-01-01 08:00", 5000.5),
        activity(6, "2025-01-05 18:00", 21097.5),
        activity(7, "2025-01-06 07:30", 3000),
        activity(8, "2025-01-06 16:00", 40000, activity_type="Ride"),
        activity(9, "2025-01-07 16:00", 7000, activity_type="run"),
        activity(10, "2025-03-10 07:30", 8000),
        activity(11, "2025-04-15 15:00", None),
        activity(12, "2025-07-01 06:59:59", 12027),
        activity(13, "2025-07-01 07:00", 9000),
        activity(14, "2025-05-01 15:00", 2000, activity_type=None),
        activity(9876543210, None, 1000),
    ]
    return make_df(spark, ACTIVITIES_SCHEMA, rows)


def test_dashboard_weeks_start_on_pacific_mondays_and_are_sorted(edges):
    assert collect_rows(distance.weekly_distance(edges, DASHBOARD, by=())) == [
        (date(2024, 12, 30), 29.098),
        (date(2025, 3, 10), 8),
        (date(2025, 4, 14), None),
        (date(2025, 6, 30), 12.027),
    ]


def test_ad_hoc_weeks_start_on_utc_sundays_and_have_no_cutoff(edges):
    assert collect_rows(distance.weekly_distance(edges, AD_HOC, by=())) == [
        (date(2024, 12, 29), 11.0005),
        (date(2025, 1, 5), 24.0975),
        (date(2025, 3, 9), 8),
        (date(2025, 4, 13), None),
        (date(2025, 6, 29), 21.027),
    ]


def test_cumulative_distance_resets_yearly_and_carries_forward_over_nulls(edges):
    curves_df = distance.cumulative_distance(edges, DASHBOARD, by=())
    expected = [
        ("2020", 1, 5),
        ("2024", 60, 10),
        ("2024", 366, 16),
        ("2025", 1, 5.0005),
        ("2025", 5, 29.098),
        ("2025", 69, 37.098),
        ("2025", 105, 37.098),
        ("2025", 181, 49.125),
        ("Target", 0, 0),
        ("Target", 365, 2000),
    ]
    assert_rows(goals.with_goal_line(curves_df, by=()), expected)


def test_calendar_gap_equals_early_plus_late_distance(edges):
    assert_rows(
        distance.calendar_gap(edges, DASHBOARD, AD_HOC), [(1, 49.125, 64.125, 6, 9)]
    )


def test_weekly_daily_and_cumulative_totals_match_year_to_date(spark, small_dir):
    activities_df = read_table(spark, small_dir, "activities")
    weekly = distance.weekly_distance(activities_df, DASHBOARD).groupBy("athlete_id")
    daily = distance.cumulative_distance(activities_df, DASHBOARD).filter("year = 2025")
    daily = daily.groupBy("athlete_id")
    ytd_totals = dict(
        collect_rows(distance.year_to_date_distance(activities_df, DASHBOARD))
    )
    for totals_df in (
        weekly.sum("weekly_distance"),
        daily.sum("total_distance"),
        daily.agg(F.max_by("cumulative_distance", "day_of_year")),
    ):
        assert dict(collect_rows(totals_df)) == pytest.approx(ytd_totals)


def test_year_to_date_filters_by_activity_type(edges):
    assert_rows(
        distance.year_to_date_distance(edges, DASHBOARD, activity_type="Ride"),
        [(1, 40)],
    )


def test_global_total_without_matches_returns_single_null_row(edges):
    assert_rows(distance.year_to_date_distance(edges, DASHBOARD, (), "Swim"), [(None,)])


def test_today_defaults_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    assert before <= Calendar.ad_hoc().today <= datetime.now(timezone.utc).date()


def test_invalid_time_zone_and_weekday_names_fall_back_to_defaults(spark):
    settings = [
        (1, "Asia/Tokyo", "SUNDAY"),
        (2, "EST", "tuesday"),
        (3, "PST", "tue"),
        (4, "UTC+9", "tuesday "),
        (5, "SystemV/EST5", None),
    ]
    runs = [activity(n, "2025-03-03 06:00", athlete_id=n) for n in range(1, 7)]
    weekly_df = weekly_distance_by_home_zone(
        make_df(spark, ACTIVITIES_SCHEMA, runs),
        make_df(spark, ATHLETE_SETTINGS_SCHEMA, settings),
        DASHBOARD,
    )
    expected_default = [(n, date(2025, 2, 24), "US/Pacific", 1) for n in range(3, 7)]
    expected_custom = [
        (1, date(2025, 3, 2), "Asia/Tokyo", 1),
        (2, date(2025, 2, 25), "EST", 1),
    ]
    assert_rows(weekly_df, expected_custom + expected_default)


def test_goal_line_comparison_uses_full_precision(spark):
    # The goal line on day 1 is 5479.452054794520... metres.
    runs = [
        activity(1, "2024-01-01 20:00", "5479.452054794", athlete_id=1),
        activity(2, "2024-01-01 20:00", "5479.452054795", athlete_id=2),
        activity(3, "2024-12-30 20:00", "1999999.999999999", athlete_id=3),
        activity(4, "2024-12-30 20:00", 2_000_000, athlete_id=4),
    ]
    standing_df = goals.goal_line_standing(
        make_df(spark, ACTIVITIES_SCHEMA, runs), DASHBOARD
    )
    assert_rows(
        standing_df.select("athlete_id", "days_ahead", "reached_on"),
        [(1, 0, None), (2, 1, None), (3, 0, None), (4, 1, date(2024, 12, 30))],
    )


def test_rolling_windows_use_calendar_days_and_look_back_before_history_start(spark):
    days = ("2019-01-01", "2019-01-02", "2019-12-25", "2019-12-26", "2020-01-01")
    runs = [activity(n, f"{day} 20:00", 1000 * 2**n) for n, day in enumerate(days)]
    rolling_df = trends.rolling_distance(
        make_df(spark, ACTIVITIES_SCHEMA, runs), DASHBOARD
    )
    assert_rows(rolling_df, [(1, date(2020, 1, 1), 24, 28, 30)])


def test_leaderboard_includes_all_ties_at_rank_cutoff(spark):
    runs = [
        activity(n, distance=d, athlete_id=n)
        for n, d in enumerate((9, 5, 5, 5, 1, None))
    ]
    leaderboard_df = population.weekly_leaderboard(
        make_df(spark, ACTIVITIES_SCHEMA, runs), DASHBOARD, places=2
    )
    expected = [(0, 1, 5), (1, 2, 5), (2, 2, 5), (3, 2, 5)]
    assert_rows(leaderboard_df.select("athlete_id", "place", "runners"), expected)
