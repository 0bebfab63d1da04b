"""Progress towards yearly distance goals, over time and against the goal line."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import Period
from paceline.functions.distance import METRES_PER_KM, km, sum_or_zero
from paceline.operators.merge import get_latest_records
from paceline.reports.calendar import (
    NOMINAL_YEAR_DAYS,
    PER_ATHLETE,
    Calendar,
    filter_to_period,
)
from paceline.reports.distance import aggregate_daily_metres, year_to_date_sum
from paceline.reports.pace import GOAL_KM

GOAL_LINE_LABEL = "Target"


def _goal_line_metres(day_of_year: Column, goal_km: float) -> Column:
    """Return the goal line distance, rounded up to the stored scale for exact comparisons."""
    goal_metres = F.lit(goal_km * METRES_PER_KM).cast("decimal(22,12)")
    return F.ceil(goal_metres * day_of_year.cast("decimal(3,0)") / NOMINAL_YEAR_DAYS, 9)


def with_goal_line(
    curves: DataFrame, by: Sequence[str] = PER_ATHLETE, goal_km: float = GOAL_KM
) -> DataFrame:
    """Append the goal line's two endpoints to the cumulative curves, casting ``year`` to string."""
    endpoints = [
        F.struct(
            F.lit(GOAL_LINE_LABEL).alias("year"),
            F.lit(day).alias("day_of_year"),
            F.lit(distance).alias("cumulative_distance"),
        )
        for day, distance in ((0, 0.0), (NOMINAL_YEAR_DAYS, float(goal_km)))
    ]
    point = F.expr("struct(string(year) AS year, day_of_year, cumulative_distance)")
    if not by:
        goal_line = curves.sparkSession.range(1).select(F.inline(F.array(*endpoints)))
        return curves.select(F.inline(F.array(point))).unionByName(goal_line)
    # Attach the endpoints to each group's first row so the curves are computed only once.
    is_first = (
        F.row_number().over(Window.partitionBy(*by).orderBy("year", "day_of_year")) == 1
    )
    points = F.when(is_first, F.array(point, *endpoints)).otherwise(F.array(point))
    return curves.withColumn("points", points).select(*by, F.inline_outer("points"))


def pace_history(
    activities: DataFrame, calendar: Calendar, years: int = 2, goal_km: float = GOAL_KM
) -> DataFrame:
    """Compute the dashboard metrics as of each date in the last ``years`` years, up to today.

    Each cumulative total applies from the next day through the athlete's next running day, so it is
    exploded to just those dates, which avoids a join to a calendar table.
    """
    daily_totals = aggregate_daily_metres(
        activities, calendar.since(date(calendar.today.year - years + 1, 1, 1))
    )
    year_window = Window.partitionBy("athlete_id", "year").orderBy("day_of_year")
    year_start = F.trunc("day", "year")
    last_date = F.least(
        F.date_sub(F.add_months(year_start, 12), 1), F.lit(calendar.today)
    )
    daily_totals = daily_totals.withColumns(
        {
            "total": F.coalesce(km(year_to_date_sum("metres")), F.lit(0.0)),
            "until": F.coalesce(F.lead("day").over(year_window), last_date),
            "opens_year": F.row_number().over(year_window) == 1,
        }
    )
    first_date = F.when(F.col("opens_year"), year_start).otherwise(F.date_add("day", 1))
    dates = F.when(first_date <= F.col("until"), F.sequence(first_date, "until"))

    ytd_km = F.when(F.col("as_of") > F.col("day"), F.col("total")).otherwise(0.0)
    days_remaining = NOMINAL_YEAR_DAYS - F.dayofyear("as_of")
    return daily_totals.withColumn("as_of", F.explode(dates)).select(
        "athlete_id",
        "as_of",
        ytd_km.alias("km_so_far"),
        (ytd_km * NOMINAL_YEAR_DAYS / F.dayofyear("as_of")).alias("eoy_pace_km"),
        days_remaining.alias("days_remaining"),
        F.when(days_remaining > 0, (goal_km - ytd_km) / days_remaining).alias(
            "daily_needed_kms"
        ),
    )


def goal_line_standing(
    activities: DataFrame, calendar: Calendar, goal_km: float = GOAL_KM
) -> DataFrame:
    """Return the goal completion date and progress against the goal line per athlete and year."""
    daily_totals = aggregate_daily_metres(activities, calendar.history).withColumn(
        "so_far", F.coalesce(year_to_date_sum("metres"), F.lit(0))
    )
    ytd_metres = F.col("so_far")
    day_of_year = F.col("day_of_year")
    goal_reached = ytd_metres >= _goal_line_metres(F.lit(NOMINAL_YEAR_DAYS), goal_km)
    return daily_totals.groupBy("athlete_id", "year").agg(
        km(sum_or_zero("metres")).alias("total_km"),
        F.min(F.when(goal_reached, F.col("day"))).alias("reached_on"),
        F.count("*").alias("run_days"),
        F.count_if(ytd_metres >= _goal_line_metres(day_of_year, goal_km)).alias(
            "days_ahead"
        ),
        F.max(km(ytd_metres) - day_of_year * goal_km / NOMINAL_YEAR_DAYS).alias(
            "best_lead_km"
        ),
    )


def projection_backtest(
    activities: DataFrame, calendar: Calendar, goal_km: float = GOAL_KM
) -> DataFrame:
    """Backtest the linear projection as of the first of each month against completed years."""
    completed_years = Period(
        calendar.history_start, calendar.this_year.start, calendar.zone
    )
    monthly_totals = (
        filter_to_period(activities, completed_years)
        .groupBy(
            "athlete_id", F.year("day").alias("year"), F.month("day").alias("month")
        )
        .agg(F.sum("distance").alias("metres"))
    )
    checkpoints = [
        F.struct(
            F.make_date("year", F.lit(month), F.lit(1)).alias("checkpoint"),
            sum_or_zero(F.when(F.col("month") < month, F.col("metres"))).alias(
                "so_far"
            ),
        )
        for month in range(2, 13)
    ]
    checkpoint_totals = (
        monthly_totals.groupBy("athlete_id", "year")
        .agg(
            sum_or_zero("metres").alias("actual"),
            F.array(*checkpoints).alias("checkpoints"),
        )
        .select("actual", F.inline_outer("checkpoints"))
    )
    day_of_year = F.dayofyear("checkpoint")
    error = km("so_far") * NOMINAL_YEAR_DAYS / day_of_year - km("actual")
    is_on_track = F.col("so_far") >= _goal_line_metres(day_of_year, goal_km)
    goal_reached = F.col("actual") >= _goal_line_metres(
        F.lit(NOMINAL_YEAR_DAYS), goal_km
    )
    return checkpoint_totals.groupBy("checkpoint").agg(
        F.count("*").alias("athletes"),
        F.avg(error).alias("mean_error_km"),
        F.avg(F.abs(error)).alias("mean_abs_error_km"),
        F.count_if(is_on_track).alias("projected_to_reach"),
        F.count_if(goal_reached).alias("reached"),
        F.count_if(is_on_track & goal_reached).alias("projected_and_reached"),
    )


def personal_goal_progress(
    activities: DataFrame, annual_goals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute progress against athlete-defined goals for any year and activity type.

    The latest record for each goal applies, and one without a positive distance clears the goal.
    ``daily_needed_km`` is only computed for current-year goals.
    """
    keys = ["athlete_id", "goal_year", "activity_type"]
    goals = get_latest_records(annual_goals, keys, ["set_at", "goal_id"]).filter(
        "goal_km > 0"
    )
    yearly_totals = (
        filter_to_period(activities, calendar.since(None), activity_type=None)
        .withColumn("goal_year", F.year("day"))
        .groupBy(*keys)
        .agg(F.sum("distance").alias("metres"))
    )
    metres = F.coalesce("metres", F.lit(0))
    goal_km = F.col("goal_km").cast("double")
    days_left = F.when(
        F.col("goal_year") == calendar.today.year, max(calendar.days_remaining, 0)
    )
    return goals.join(yearly_totals, keys, "left").select(
        *keys,
        "goal_km",
        km(metres).alias("done_km"),
        (km(metres) / goal_km).alias("share_done"),
        (metres >= F.col("goal_km") * METRES_PER_KM).alias("reached"),
        F.try_divide(goal_km - km(metres), days_left).alias("daily_needed_km"),
    )
