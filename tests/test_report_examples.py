"""Report tests on small inputs with hand-calculated expected results."""

from datetime import date

from tests.builders import activity
from tests.compare import assert_rows, collect_rows


def run(day: str, km: float | None = 1, **overrides) -> dict:
    """Build a running activity that starts around midday Pacific time."""
    return activity(None, f"{day} 20:00", km and km * 1000, **overrides)


def test_totals_roll_up_by_local_month_and_year(ask):
    january_end_run = activity(
        1, "2024-02-01 07:59", 2000, moving_time=1800, elapsed_time=3600
    )
    rows = [january_end_run] * 2 + [run("2024-02-01", None, total_elevation_gain=5)]
    rows += [
        run("2025-06-30", activity_type=None),
        run("2025-07-01"),
        run("2019-12-31"),
    ]
    expected = [
        (1, "Run", "2024-01", 2, 4, 1, 2, None),
        (1, "Run", "2024-02", 1, None, None, None, 5),
        *((1, "Run", period, 3, 4, 1, 2, 5) for period in ("2024", "all")),
        *(
            (1, "(none)", period, 1, 1, None, None, None)
            for period in ("2025-06", "2025", "all")
        ),
    ]
    assert_rows(ask("activity_totals_rollup", activities=rows), expected)


def test_pace_history_counts_runs_from_next_day_and_handles_leap_year(ask):
    history_df = ask(
        "goal_pace_history", activities=[run("2024-01-04", 200), run("2024-12-31", 9)]
    )
    selected_days_df = history_df.filter(
        "as_of IN ('2024-01-04', '2024-01-05', '2024-12-30', '2024-12-31')"
    )
    expected = [
        (1, date(2024, 1, 4), 0, 0, 361, 2000 / 361),
        (1, date(2024, 1, 5), 200, 14_600, 360, 5),
        (1, date(2024, 12, 30), 200, 200, 0, None),
        (1, date(2024, 12, 31), 200, 200 * 365 / 366, -1, None),
    ]
    assert_rows(selected_days_df, expected)
    assert history_df.count() == 366


def test_personal_goal_progress_uses_latest_goal_version(ask):
    def make_goal(goal_id, year, activity_type, km, set_at="2024-01-01"):
        columns = "goal_id goal_year activity_type goal_km set_at".split()
        return dict(
            zip(columns, (goal_id, year, activity_type, km, set_at), strict=True),
            athlete_id=1,
        )

    goals = [
        make_goal(9, 2025, "Run", 500, "2023-01-01"),
        make_goal(2, 2025, "Run", 366),
    ]
    goals += [
        make_goal(1, 2025, "Run", 1),
        make_goal(3, 2024, "Run", 5),
        make_goal(4, 2025, "run", 183),
    ]
    goals += [
        make_goal(5, 2025, "Ride", 7),
        make_goal(6, 2025, "Ride", None),
        make_goal(7, 2025, "Swim", 0),
    ]
    rows = [run("2025-03-01", 183), run("2025-07-01"), run("2024-12-31", 5)]
    expected = [
        (1, 2025, "Run", 366, 183, 0.5, False, 1),
        (1, 2024, "Run", 5, 5, 1, True, None),
        (1, 2025, "run", 183, 0, 0, False, 1),
    ]
    assert_rows(
        ask("personal_goal_progress", activities=rows, annual_goals=goals), expected
    )


def test_backtest_includes_athletes_who_start_after_checkpoint(ask):
    rows = [
        run("2023-01-31", 320),
        run("2023-02-01", 2000, athlete_id=2),
        run("2025-01-05"),
    ]
    backtest_df = ask("projection_backtest", activities=rows)
    assert backtest_df.count() == 11
    # The projections are 3,650 and 0 km, giving errors of +3,330 and -2,000 km.
    february_df = backtest_df.filter("month(checkpoint) = 2")
    assert_rows(february_df, [(date(2023, 2, 1), 2, 665, 2665, 1, 1, 0)])


def test_year_over_year_compares_first_181_days_and_ties_share_rank(ask):
    rows = [
        run("2021-06-30", 5),
        run("2023-01-01", None),
        run("2024-06-29", 5),
        run("2024-06-30"),
    ]
    expected = [
        (1, 2021, 5, None, None, 1),
        (1, 2023, 0, None, None, 3),
        (1, 2024, 5, 0, 5, 1),
    ]
    assert_rows(ask("year_over_year_to_date", activities=rows), expected)


def test_streaks_span_years_and_ties_resolve_to_earliest(ask):
    days = [
        "2024-12-31",
        "2025-01-01",
        "2025-01-01",
        "2025-06-29",
        "2025-06-30",
        "2025-07-01",
    ]
    rows = [*(run(day, None) for day in days), run("2025-06-29", athlete_id=2)]
    expected = [
        (1, 4, 2, date(2024, 12, 31), 2, 178),
        (2, 1, 1, date(2025, 6, 29), 0, 0),
    ]
    assert_rows(ask("run_streaks", activities=rows), expected)


def test_personal_best_must_strictly_exceed_previous_best(ask):
    rows = [
        run("2020-01-01", 5),
        run("2020-01-06", 5),
        run("2020-01-06"),
        run("2020-02-03", None),
    ]
    first_day = date(2020, 1, 1)
    monday = date(2020, 1, 6)
    expected = [
        (1, "run", first_day, 5, None, None),
        (1, "day", first_day, 5, None, monday),
        (1, "day", monday, 6, 5, None),
        (1, "week", date(2019, 12, 30), 5, None, monday),
        (1, "week", monday, 6, 5, None),
        (1, "month", first_day, 11, None, None),
        (1, "year", first_day, 11, None, None),
    ]
    assert_rows(ask("personal_bests", activities=rows), expected)


def test_dashboard_refresh_returns_weekly_cumulative_and_pace_metrics(ask):
    rows = [
        run("2024-12-31", 7),
        run("2025-01-01", 100),
        run("2025-01-06", 70),
        run("2025-07-01"),
    ]
    curves = [("2024", 366, 7), ("2025", 1, 100), ("2025", 6, 170)]
    curves += [("Target", 0, 0), ("Target", 365, 2000)]
    pace = {
        "current": 170,
        "year_end": 170 * 365 / 182,
        "daily": 10,
        "weekly": 70,
        "monthly": 305,
    }
    pace |= {"at6": 70 / 6, "at5": 14, "at4": 17.5}
    expected = [
        (1, "weekly", "2024-12-30", 0, 100),
        (1, "weekly", "2025-01-06", 0, 70),
        *((1, "cumulative", *point) for point in curves),
        *((1, "pace", label, 0, km) for label, km in pace.items()),
    ]
    assert_rows(ask("dashboard_refresh", activities=rows), expected)


def test_status_and_rolling_totals_keep_precision_with_extreme_distance(ask):
    rows = [run("2025-01-10", 10**22), run("2025-06-10", 5.125)]
    [(local_status,)] = collect_rows(
        ask("goal_status_local", activities=rows), "status"
    )
    [(utc_status,)] = collect_rows(ask("goal_status_utc", activities=rows), "status")
    assert local_status.startswith("Total: 10000000000000000000005.12 KM\n")
    assert "Monthly need: -1666666666666666666334.19 KM" in local_status
    assert utc_status.startswith("Total: 10000000000000000000005.13KM\n")
    rolling_df = ask("rolling_distance", activities=rows).filter("month(run_date) = 6")
    assert_rows(rolling_df, [(1, date(2025, 6, 10), 5.125, 5.125, 1e25 / 1000)])
