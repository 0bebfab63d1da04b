"""Per-athlete performance trends.

Windows operate on daily or yearly totals, so their size is bounded by the date range rather than
by the athlete's activity count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.distance import km, km_between, sum_or_zero
from paceline.reports.calendar import Calendar, filter_to_period
from paceline.reports.distance import aggregate_daily_metres

ROLLING_SPANS = (7, 28, 365)


def year_over_year(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare and rank each year's kilometres over the number of days completed this year."""
    yearly_totals = (
        filter_to_period(activities, calendar.history)
        .filter(F.dayofyear("day") < calendar.today.timetuple().tm_yday)
        .groupBy("athlete_id", F.year("day").alias("year"))
        .agg(sum_or_zero("distance").alias("metres"))
    )
    athlete_window = Window.partitionBy("athlete_id")
    previous_metres = F.first("metres").over(
        athlete_window.orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_totals.withColumn("previous", previous_metres).select(
        "athlete_id",
        "year",
        km("metres").alias("km_to_date"),
        km("previous").alias("previous_km"),
        km_between(F.col("previous"), F.col("metres")).alias("change_km"),
        F.rank().over(athlete_window.orderBy(F.desc("metres"))).alias("year_rank"),
    )


def rolling_distance(
    activities: DataFrame, calendar: Calendar, spans: Sequence[int] = ROLLING_SPANS
) -> DataFrame:
    """Return ``km_<span>`` for each running day: the total over the last ``span`` calendar days."""
    lookback_start = calendar.history_start - timedelta(days=max(spans) - 1)
    date_window = Window.partitionBy("athlete_id").orderBy(F.unix_date("day"))

    def sum_metres_until(days_ago: int) -> Column:
        cumulative_window = date_window.rangeBetween(
            Window.unboundedPreceding, -days_ago
        )
        return F.coalesce(F.sum("metres").over(cumulative_window), F.lit(0))

    # An expanding frame costs one addition per row, whereas a sliding frame is recomputed per row.
    cumulative_sums = {
        f"until_{days_ago}": sum_metres_until(days_ago) for days_ago in (0, *spans)
    }
    rolling_km = (
        km_between(F.col(f"until_{n}"), F.col("until_0")).alias(f"km_{n}")
        for n in spans
    )
    return (
        aggregate_daily_metres(activities, calendar.since(lookback_start))
        .withColumns(cumulative_sums)
        .select("athlete_id", F.col("day").alias("run_date"), *rolling_km)
        .filter(F.col("run_date") >= calendar.history_start)
    )


def personal_bests(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Return every run, day, week, month and year that set a personal best for distance.

    Equalling a previous best does not count. ``beaten_in`` is null for the current best.
    """
    categories = {
        "run": (F.col("day"), "longest"),
        "day": (F.col("day"), "total"),
        "week": (calendar.week(), "total"),
        "month": (F.trunc("day", "month"), "total"),
        "year": (F.trunc("day", "year"), "total"),
    }
    periods = (
        F.struct(
            F.lit(name).alias("category"),
            start.alias("period_start"),
            F.col(measure).alias("metres"),
        )
        for name, (start, measure) in categories.items()
    )
    period_window = Window.partitionBy("athlete_id", "category").orderBy("period_start")
    previous_best = F.max("metres").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_to_period(activities.filter("distance IS NOT NULL"), calendar.history)
        .groupBy("athlete_id", "day")
        .agg(F.max("distance").alias("longest"), F.sum("distance").alias("total"))
        .repartition("athlete_id")
        .select("athlete_id", F.inline(F.array(*periods)))
        .groupBy("athlete_id", "category", "period_start")
        .agg(F.sum("metres").alias("metres"))
        .withColumn("best_before", previous_best)
        .filter("best_before IS NULL OR metres > best_before")
        .select(
            "athlete_id",
            "category",
            "period_start",
            km("metres").alias("km"),
            km("best_before").alias("previous_km"),
            F.lead("period_start").over(period_window).alias("beaten_in"),
        )
    )


def run_streaks(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the longest streak of running days, the streak as of yesterday and the longest gap."""
    date_window = Window.partitionBy("athlete_id").orderBy("day")
    streaks = (
        filter_to_period(activities, calendar.history)
        .select("athlete_id", "day")
        .distinct()
        .withColumns(
            {
                "streak": F.unix_date("day") - F.row_number().over(date_window),
                "rest": F.datediff("day", F.lag("day").over(date_window)) - 1,
            }
        )
        .groupBy("athlete_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.coalesce(F.max("rest"), F.lit(0)).alias("rest"),
        )
    )
    yesterday = F.lit(calendar.today - timedelta(days=1))
    is_current = yesterday.between(F.col("first_day"), F.col("last_day"))
    return streaks.groupBy("athlete_id").agg(
        F.sum("days").alias("run_days"),
        F.max("days").alias("longest_streak"),
        F.min_by("first_day", F.struct(-F.col("days"), "first_day")).alias(
            "longest_streak_start"
        ),
        F.max(F.when(is_current, F.col("days")).otherwise(0)).alias("current_streak"),
        F.max("rest").alias("longest_break"),
    )
