"""Reports across all athletes.

A week or year covers a large share of the table, so neither is ever sorted in a single task:
counts and quantiles use mergeable sketches, and rankings are pruned before the shuffle.
Broadcast tables have one row per week or year in the period, regardless of data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.distance import km
from paceline.reports.calendar import Calendar, filter_to_period
from paceline.reports.pace import GOAL_KM

# HLL sketches with 2**14 buckets estimate distinct counts with a standard error of about 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (10, 50, 90, 99)
STANDING_STEPS = 200


def weekly_leaderboard(
    activities: DataFrame, calendar: Calendar, places: int = 10
) -> DataFrame:
    """Return each week's top ``places`` athletes by distance. Ties share a rank and are kept."""
    totals = (
        filter_to_period(activities, calendar.history)
        .groupBy(calendar.week(), "athlete_id")
        .agg(F.sum("distance").alias("metres"))
        .filter(F.col("metres").isNotNull())
    )
    # Spark applies the rank limit within each task before shuffling by week.
    leaders = totals.withColumn(
        "place", F.rank().over(Window.partitionBy("week").orderBy(F.desc("metres")))
    ).filter(F.col("place") <= places)
    runner_counts = totals.groupBy("week").agg(F.count("*").alias("runners"))
    return leaders.join(F.broadcast(runner_counts), "week").select(
        "week", "athlete_id", "place", km("metres").alias("weekly_distance"), "runners"
    )


def active_runners(
    activities: DataFrame, calendar: Calendar, weeks: int = 4
) -> DataFrame:
    """Count weekly runs and estimate distinct runners per week and over the trailing ``weeks``."""
    sketches = (
        filter_to_period(activities, calendar.history)
        .groupBy(calendar.week())
        .agg(
            F.count("*").alias("runs"),
            F.hll_sketch_agg("athlete_id", SKETCH_BITS).alias("who"),
        )
    )
    is_same_week = F.col("weeks_later") == 0
    return (
        sketches.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
        )
        .groupBy(F.date_add("week", F.col("weeks_later") * 7).alias("week"))
        .agg(
            F.max(F.when(is_same_week, F.col("runs"))).alias("runs"),
            F.max(F.when(is_same_week, F.hll_sketch_estimate("who"))).alias("runners"),
            F.hll_sketch_estimate(F.hll_union_agg("who")).alias(
                f"runners_{weeks}_weeks"
            ),
        )
        .filter(F.col("runs").isNotNull())
    )


def distance_quantiles(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute approximate percentiles of activity distance in metres, per year and type."""
    valid_activities = activities.filter(
        "activity_type IS NOT NULL AND distance IS NOT NULL"
    )
    quantiles = F.percentile_approx(
        F.col("distance").cast("double"),
        [p / 100 for p in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        filter_to_period(valid_activities, calendar.history, activity_type=None)
        .groupBy(F.year("day").alias("year"), "activity_type")
        .agg(
            F.count("*").alias("activity_count"),
            *(quantiles[index].alias(f"p{p}_m") for index, p in enumerate(PERCENTILES)),
        )
    )


def goal_standing(
    activities: DataFrame, calendar: Calendar, goal_km: float = GOAL_KM
) -> DataFrame:
    """Return each yearly total with the approximate share of that year's athletes at or below it.

    This percentile rank is derived from the year's quantiles and is accurate to within
    1 / ``STANDING_STEPS``, plus the approximation error of the quantiles.
    """
    totals = (
        filter_to_period(
            activities.filter(F.col("distance").isNotNull()), calendar.history
        )
        .groupBy("athlete_id", F.year("day").alias("year"))
        .agg(km(F.sum("distance")).alias("total_km"))
    )
    probabilities = [step / STANDING_STEPS for step in range(1, STANDING_STEPS + 1)]
    yearly_quantiles = totals.groupBy("year").agg(
        F.percentile_approx("total_km", probabilities, QUANTILE_ACCURACY).alias(
            "ladder"
        )
    )
    quantile_rank = F.size(
        F.filter("ladder", lambda quantile: quantile <= F.col("total_km"))
    )
    return totals.join(F.broadcast(yearly_quantiles), "year").select(
        "athlete_id",
        "year",
        "total_km",
        (F.col("total_km") / goal_km).alias("goal_share"),
        (quantile_rank / STANDING_STEPS).alias("standing"),
    )
