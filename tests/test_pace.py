import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paceline.functions.distance import rounded_km
from paceline.reports import pace
from paceline.reports.calendar import Calendar
from paceline.schemas import ACTIVITIES_SCHEMA
from tests.builders import activity, make_df
from tests.compare import collect_rows

MID_YEAR = date(2025, 7, 1)


def make_single_run_df(spark, metres, year=2025):
    return make_df(
        spark, ACTIVITIES_SCHEMA, [activity(1, f"{year}-01-01 12:00", metres)]
    )


def get_dashboard_status(spark, metres, **kwargs):
    calendar = Calendar.dashboard(MID_YEAR)
    return (
        pace.dashboard_status(make_single_run_df(spark, metres), calendar, **kwargs)
        .first()
        .status
    )


def get_ad_hoc_status(spark, metres):
    return (
        pace.ad_hoc_status(make_single_run_df(spark, metres), Calendar.ad_hoc(MID_YEAR))
        .first()
        .status
    )


def test_dashboard_status_rounds_ties_to_even(spark):
    assert get_dashboard_status(spark, 49125).split("\n") == [
        "Total: 49.12 KM",
        "Year-end pace: 98.52 KM",
        "",
        "Daily need: 10.66 KM (183 days left) at 7 runs per week",
        "\t12.44 KM at 6 runs per week",
        "\t14.92 KM at 5 runs per week",
        "\t18.66 KM at 4 runs per week",
        "Weekly need: 74.62 KM (26.14 weeks left)",
        "Monthly need: 325.15 KM (6.00 months left)",
    ]


def test_ad_hoc_status_rounds_ties_away_from_zero(spark):
    assert get_ad_hoc_status(spark, 64125).split("\n") == [
        "Total: 64.13KM",
        "Year-end pace: 129.31KM",
        "",
        "Daily need: 10.52KM (184 days left)",
        "Weekly need: 73.65KM (26.29 weeks left)",
        "Monthly need: 320.89KM (6.03 months left)",
    ]


def test_status_avoids_negative_zero_and_keeps_integer_trailing_zeros(spark):
    assert "Daily need: 0.00 KM" in get_dashboard_status(spark, 2_000_001)
    status = get_ad_hoc_status(spark, 2_000_001)
    assert "Total: 2000KM" in status and "Daily need: 0KM" in status


def test_required_distance_is_negative_when_goal_is_exceeded(spark):
    assert "Weekly need: -3.83 KM" in get_dashboard_status(
        spark, 1_100_500, goal_km=1000.5
    )


def test_status_is_null_when_distance_is_null(spark):
    assert get_dashboard_status(spark, None) is None
    assert get_ad_hoc_status(spark, None) is None


@pytest.mark.parametrize(
    ("today", "expected"),
    [
        (MID_YEAR, (1000, 181, 184, 5.52, 2016.57, 5.43, 38.04, 26.29, 165.76, 6.03)),
        (
            date(2024, 7, 1),
            (1000, 182, 184, 5.49, 2010.99, 5.43, 38.04, 26.29, 165.76, 6.03),
        ),
        (date(2025, 12, 31), (1990, 364, 1, 5.47, 1995.47, 10, 70, 0.14, 305, 0.03)),
        (date(2025, 1, 1), (175, 0, 365, None, None, 5, 35, 52.14, 152.5, 11.97)),
    ],
)
def test_ad_hoc_day_counts_are_relative_to_today(spark, today, expected):
    runs = make_single_run_df(spark, expected[0] * 1000, today.year)
    [metrics] = collect_rows(pace.ad_hoc_pace(runs, Calendar.ad_hoc(today), by=()))
    assert metrics == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize(
    ("today", "left"), [(date(2025, 12, 31), 0), (date(2024, 12, 31), -1)]
)
def test_dashboard_required_distance_is_null_when_no_days_remain(spark, today, left):
    runs = make_single_run_df(spark, 5000, today.year)
    row = pace.dashboard_pace(runs, Calendar.dashboard(today)).first()
    assert (row.days_remaining, row.daily_needed_kms) == (left, None)


@pytest.mark.parametrize(
    "factor", [Fraction(1), Fraction(365, 182), Fraction(7, 183 * 6)]
)
def test_rounding_is_exact_at_and_near_ties(spark, factor):
    rng = random.Random(1)
    ties = [
        Fraction(2 * rng.randint(-(10**exponent), 10**exponent) + 1, 200)
        for exponent in range(1, 26)
    ]
    metres = [
        Decimal(f"{round(tie * 1000 / factor * 10**9) + offset}e-9")
        for tie in ties
        for offset in (-1, 0, 1)
    ]
    metres_col = F.col("metres")
    results = make_df(
        spark, "metres decimal(38,9)", [(value,) for value in metres]
    ).select(
        "metres",
        rounded_km(metres_col, factor, True),
        rounded_km(metres_col, factor, False),
    )
    for value, half_even, half_up in collect_rows(results):
        hundredths = Fraction(value) * factor / 10
        assert Fraction(half_even) * 100 == round(hundredths)
        assert abs(Fraction(half_up)) * 100 == math.floor(
            abs(hundredths) + Fraction(1, 2)
        )
