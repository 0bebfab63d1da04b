"""Weekly, daily, total and cumulative yearly running distance.

Every report aggregates its runs first, so Spark can partially aggregate before the shuffle. Windows
operate on daily totals, so a window partition has at most 366 rows even for the busiest account.
Days and weeks without a run have no row, and a total is null only if all its distances are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import SECONDS_PER_HOUR, Period
from paceline.functions.distance import km, sum_or_zero
from paceline.reports.calendar import PER_ATHLETE, RUN, Calendar, filter_to_period

UNTYPED = "(none)"


def aggregate_daily_metres(
    activities: DataFrame,
    period: Period,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Sum the exact ``metres`` for each ``day`` with a run, adding ``year`` and ``day_of_year``."""
    return (
        filter_to_period(activities, period, activity_type)
        .groupBy(*by, "day")
        .agg(F.sum("distance").alias("metres"))
        .withColumns({"year": F.year("day"), "day_of_year": F.dayofyear("day")})
    )


def year_to_date_metres(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Sum the exact ``metres`` for the current year. With ``by=()``, always return one row."""
    runs = filter_to_period(activities, calendar.this_year, activity_type)
    return runs.groupBy(*by).agg(F.sum("distance").alias("metres"))


def year_to_date_sum(metres: Column | str, by: Sequence[str] = PER_ATHLETE) -> Column:
    """Return the cumulative sum of daily totals, resetting each ``year``."""
    ytd_window = (
        Window.partitionBy(*by, "year")
        .orderBy("day_of_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(metres).over(ytd_window)


def year_to_date_distance(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Return the current year's total kilometres as ``current_year_distance``."""
    totals = year_to_date_metres(activities, calendar, by, activity_type)
    return totals.select(*by, km("metres").alias("current_year_distance"))


def distance_by_week(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Return the total kilometres for each week of the current year.

    A week that spans the year boundary is keyed by its start date but counts only this year's runs.
    """
    return (
        filter_to_period(activities, calendar.this_year, activity_type)
        .groupBy(*by, calendar.week())
        .agg(km(F.sum("distance")).alias("weekly_distance"))
    )


def weekly_distance(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Return ``distance_by_week`` sorted by the grouping columns and week."""
    return distance_by_week(activities, calendar, by, activity_type).orderBy(
        *by, "week"
    )


def daily_distance(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Return daily kilometres over the history period. Runs are attributed to their start date."""
    daily_totals = aggregate_daily_metres(
        activities, calendar.history, by, activity_type
    )
    return daily_totals.select(
        *by, "year", "day_of_year", km("metres").alias("total_distance")
    )


def cumulative_distance(
    activities: DataFrame,
    calendar: Calendar,
    by: Sequence[str] = PER_ATHLETE,
    activity_type: str = RUN,
) -> DataFrame:
    """Return daily and year-to-date kilometres, forming one cumulative curve per year."""
    daily_totals = aggregate_daily_metres(
        activities, calendar.history, by, activity_type
    )
    # Co-locate each group's years in one partition so adding a goal line needs no extra shuffle.
    return (daily_totals.repartition(*by) if by else daily_totals).select(
        *by,
        "year",
        "day_of_year",
        km("metres").alias("total_distance"),
        km(year_to_date_sum("metres", by)).alias("cumulative_distance"),
    )


def calendar_gap(activities: DataFrame, local: Calendar, utc: Calendar) -> DataFrame:
    """Reconcile the dashboard and ad hoc totals for the current year.

    ``utc_km`` is the sum of ``local_km``, ``early_km`` (still last year in local time) and
    ``late_km`` (past the dashboard's cutoff). The local zone must not be ahead of UTC.
    """
    year = local.this_year

    def sum_km_in_period(period: Period) -> Column:
        return km(sum_or_zero(F.when(period.holds(), F.col("distance"))))

    return (
        filter_to_period(activities, utc.this_year)
        .groupBy("athlete_id")
        .agg(
            sum_km_in_period(year).alias("local_km"),
            km(sum_or_zero("distance")).alias("utc_km"),
            sum_km_in_period(Period(None, year.start, year.zone)).alias("early_km"),
            sum_km_in_period(Period(year.end, None, year.zone)).alias("late_km"),
        )
    )


def totals_rollup(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Roll up count, distance, time and elevation per athlete and type by month, year and ``all``.

    Monthly totals are aggregated and repartitioned before being exploded to the three rollup
    levels, so the exploded rows are never shuffled.
    """
    measures = ("distance", "moving_time", "elapsed_time", "total_elevation_gain")
    monthly_totals = (
        filter_to_period(activities, calendar.history, activity_type=None)
        .groupBy(
            "athlete_id",
            F.coalesce("activity_type", F.lit(UNTYPED)).alias("activity_type"),
            F.trunc("day", "month").alias("month"),
        )
        .agg(
            F.count("*").alias("activities"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .repartition("athlete_id", "activity_type")
    )
    month = F.col("month").cast("string")
    periods = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    return (
        monthly_totals.withColumn("period", F.explode(periods))
        .groupBy("athlete_id", "activity_type", "period")
        .agg(
            F.sum("activities").alias("activity_count"),
            km(F.sum("distance")).alias("distance_km"),
            (F.sum("moving_time").cast("double") / SECONDS_PER_HOUR).alias(
                "moving_hours"
            ),
            (F.sum("elapsed_time").cast("double") / SECONDS_PER_HOUR).alias(
                "elapsed_hours"
            ),
            F.sum("total_elevation_gain").cast("double").alias("climb_m"),
        )
    )
