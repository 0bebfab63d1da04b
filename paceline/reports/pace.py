"""The pace required to reach a yearly distance goal, as numeric metrics and status messages.

Every metric is the completed or remaining distance multiplied by a ratio of days. Ratios are
stored as fractions, so a formatted metric is rounded only once, from its exact value. Required
distances are negative once the goal is exceeded, and a metric is null if its day count is <= 0.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.distance import (
    METRES_PER_KM,
    km,
    rounded_km,
    strip_trailing_zeros,
)
from paceline.reports.calendar import PER_ATHLETE, Calendar
from paceline.reports.distance import year_to_date_metres

GOAL_KM = 2000
WEEK_DAYS = 7
MONTH_DAYS = Fraction("30.5")
RUNS_PER_WEEK = (6, 5, 4)


class PaceMetric(NamedTuple):
    """``factor`` times the completed ``metres``, or the remaining distance if given ``goal_km``."""

    factor: Fraction | None
    goal_km: float | None = None

    def number(self) -> Column:
        """Return the unrounded metric in kilometres."""
        if self.factor is None:
            return F.lit(None).cast("double")
        base_km = km("metres") if self.goal_km is None else self.goal_km - km("metres")
        return base_km * self.factor.numerator / self.factor.denominator

    def rounded(self, half_even: bool) -> Column:
        """Return the metric in kilometres as a decimal rounded to two places."""
        if self.factor is None:
            return F.lit(None).cast("decimal")
        if self.goal_km is None:
            return rounded_km(F.col("metres"), self.factor, half_even)
        goal_metres = Decimal(str(self.goal_km)) * METRES_PER_KM
        return 0 - rounded_km(F.col("metres"), self.factor, half_even, less=goal_metres)


def build_pace_metrics(
    calendar: Calendar, goal_km: float = GOAL_KM
) -> dict[str, PaceMetric]:
    """Build the metrics for a pace report, keyed by label."""

    def safe_ratio(days: Fraction | int, total_days: int) -> Fraction | None:
        return Fraction(days, total_days) if total_days > 0 else None

    def build_required_pace(days: Fraction | int) -> PaceMetric:
        return PaceMetric(safe_ratio(days, calendar.days_remaining), goal_km)

    year_days = calendar.days_elapsed + calendar.days_remaining
    return {
        "current": PaceMetric(Fraction(1)),
        "average": PaceMetric(safe_ratio(1, calendar.days_elapsed)),
        "year_end": PaceMetric(safe_ratio(year_days, calendar.days_elapsed)),
        "daily": build_required_pace(1),
        **{
            f"at{runs}": build_required_pace(Fraction(WEEK_DAYS, runs))
            for runs in RUNS_PER_WEEK
        },
        "weekly": build_required_pace(WEEK_DAYS),
        "monthly": build_required_pace(MONTH_DAYS),
    }


def _weeks_left(calendar: Calendar) -> float:
    return calendar.days_remaining / WEEK_DAYS


def _months_left(calendar: Calendar) -> float:
    return float(calendar.days_remaining / MONTH_DAYS)


def _weekly_monthly_pace_columns(
    metrics: dict[str, PaceMetric], calendar: Calendar
) -> list[Column]:
    return [
        metrics["weekly"].number().alias("weekly_needed_km"),
        F.lit(_weeks_left(calendar)).alias("weeks_remaining"),
        metrics["monthly"].number().alias("monthly_needed_km"),
        F.lit(_months_left(calendar)).alias("months_remaining"),
    ]


def dashboard_pace(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    goal_km: float = GOAL_KM,
) -> DataFrame:
    """Return the year-end projection and the required distance per day, run, week and month."""
    metrics = build_pace_metrics(calendar, goal_km)
    per_run_labels = (f"at{runs}" for runs in RUNS_PER_WEEK)
    return year_to_date_metres(activities, calendar, by).select(
        *by,
        metrics["current"].number().alias("current_year_distance"),
        metrics["year_end"].number().alias("eoy_pace_km"),
        F.lit(calendar.days_remaining).alias("days_remaining"),
        metrics["daily"].number().alias("daily_needed_kms"),
        *(
            metrics[label].number().alias(f"daily_needed_kms_{label}")
            for label in per_run_labels
        ),
        *_weekly_monthly_pace_columns(metrics, calendar),
    )


def ad_hoc_pace(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    goal_km: float = GOAL_KM,
) -> DataFrame:
    """Return the year-to-date total, day counts, daily average, projection and required pace."""
    metrics = build_pace_metrics(calendar, goal_km)
    return year_to_date_metres(activities, calendar, by).select(
        *by,
        metrics["current"].number().alias("total_distance"),
        F.lit(calendar.days_elapsed).alias("day_of_year"),
        F.lit(calendar.days_remaining).alias("days_remaining"),
        metrics["average"].number().alias("daily_average"),
        metrics["year_end"].number().alias("end_of_year_pace"),
        metrics["daily"].number().alias("daily_needed_km"),
        *_weekly_monthly_pace_columns(metrics, calendar),
    )


def _format_template(template: str, values: Sequence[Column]) -> Column:
    """Substitute a value for each ``{}`` placeholder. The result is null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value, F.lit(suffix)]
    return F.concat(*parts)


def dashboard_status(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    goal_km: float = GOAL_KM,
) -> DataFrame:
    """Build a nine-line ``status`` message, with metrics rounded half-even to two decimals."""
    lines = {
        "current": "Total: {} KM",
        "year_end": "Year-end pace: {} KM\n",
        "daily": f"Daily need: {{}} KM ({calendar.days_remaining} days left) at 7 runs per week",
        **{f"at{runs}": f"\t{{}} KM at {runs} runs per week" for runs in RUNS_PER_WEEK},
        "weekly": f"Weekly need: {{}} KM ({round(_weeks_left(calendar), 2)} weeks left)",
        "monthly": f"Monthly need: {{}} KM ({_months_left(calendar):.2f} months left)",
    }
    metrics = build_pace_metrics(calendar, goal_km)
    values = [metrics[label].rounded(half_even=True).cast("string") for label in lines]
    status = _format_template("\n".join(lines.values()), values)
    return year_to_date_metres(activities, calendar, by).select(
        *by, status.alias("status")
    )


def ad_hoc_status(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    goal_km: float = GOAL_KM,
) -> DataFrame:
    """Build a six-line ``status``, rounding half away from zero and stripping trailing zeros."""
    lines = {
        "current": "Total: {}KM",
        "year_end": "Year-end pace: {}KM\n",
        "daily": f"Daily need: {{}}KM ({calendar.days_remaining} days left)",
        "weekly": f"Weekly need: {{}}KM ({round(_weeks_left(calendar), 2):g} weeks left)",
        "monthly": f"Monthly need: {{}}KM ({round(_months_left(calendar), 2):g} months left)",
    }
    metrics = build_pace_metrics(calendar, goal_km)
    values = [
        strip_trailing_zeros(metrics[label].rounded(half_even=False)) for label in lines
    ]
    status = _format_template("\n".join(lines.values()), values)
    return year_to_date_metres(activities, calendar, by).select(
        *by, status.alias("status")
    )
