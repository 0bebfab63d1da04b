"""Data quality checks for stored rows that reports silently drop, double-count or misrepresent."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paceline.functions.dates import MICROS_PER_SECOND, Period
from paceline.functions.distance import km, km_between
from paceline.operators.joins import lookup
from paceline.operators.ordered import OrderedGroups, compute_median_bounds
from paceline.reports.calendar import RUN
from paceline.sources.scratch import hold

IMPLAUSIBLE_SPEED_RATIO = 1.5

# Well above the relative floating-point error of a computed speed.
_TIE_TOLERANCE = 1e-12

# Exceeds the full calendar range, but does not overflow when converted to microseconds.
_MAX_DURATION_SECONDS = 10**12


def quality_audit(activities: DataFrame, today: date) -> DataFrame:
    """Count the rows failing each data quality check per athlete. A row can fail several checks."""
    activity_type = F.col("activity_type")
    normalizes_to_run = (
        F.translate(F.trim(activity_type), RUN.upper(), RUN.lower()) == RUN.lower()
    )
    null_checks = {
        "id": "id",
        "start": "start_date",
        "distance": "distance",
        "type": "activity_type",
    }
    return activities.groupBy("athlete_id").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.isnull(column)).alias(f"null_{name}")
            for name, column in null_checks.items()
        ),
        (F.count("id") - F.count_distinct("id")).alias("surplus_id_rows"),
        F.count_if(Period(today + timedelta(days=1), None).holds()).alias(
            "future_start"
        ),
        F.count_if(F.col("distance") < 0).alias("negative_distance"),
        F.count_if(F.col("moving_time") > F.col("elapsed_time")).alias(
            "moving_over_elapsed"
        ),
        F.count_if((activity_type != RUN) & normalizes_to_run).alias("near_run_type"),
    )


def distinct_rows(activities: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and an ``id_conflict`` flag.

    ``id_conflict`` means that another distinct row has the same id. Nearly all ids are unique,
    which can be checked from the id column alone, so only the remaining rows are compared in full.
    """
    duplicate_ids = hold(activities.groupBy("id").count().filter("count > 1"))
    with_id_counts = lookup(activities, duplicate_ids, "id")
    has_unique_id = F.col("id").isNotNull() & F.col("count").isNull()
    unique_id_rows = with_id_counts.filter(has_unique_id).selectExpr(
        *activities.columns, "1L AS copies"
    )

    copies = F.count("*").alias("copies")
    deduplicated = hold(
        with_id_counts.filter(~has_unique_id).groupBy(*activities.columns).agg(copies)
    )
    conflicts = deduplicated.groupBy("id").agg((F.count("*") > 1).alias("id_conflict"))
    flagged = unique_id_rows.unionByName(
        lookup(deduplicated, conflicts, "id"), allowMissingColumns=True
    )
    return flagged.fillna({"id_conflict": False})


def overlapping_runs(activities: DataFrame) -> DataFrame:
    """Group each athlete's runs that overlap in time, e.g. one workout recorded by two devices.

    A run joins a group if it starts before the latest end of the preceding runs, which needs a
    sort but no self-join. ``excess_km`` is the group's total distance minus its longest run.
    """
    runs = activities.filter(F.col("activity_type") == RUN)
    runs = runs.filter("start_date IS NOT NULL AND elapsed_time > 0")
    start = F.unix_micros("start_date")
    elapsed = F.max("elapsed_time")
    # Start times are whole microseconds, so rounding end times up does not affect comparisons.
    end = start + F.ceil(
        F.least(elapsed, F.lit(_MAX_DURATION_SECONDS)) * MICROS_PER_SECOND
    ).cast("long")
    intervals = runs.groupBy("athlete_id", "start_date").agg(
        end.alias("end"),
        elapsed.cast("double").alias("seconds"),
        F.count("*").alias("runs"),
        F.struct(F.sum("distance").alias("sum"), F.max("distance").alias("max")).alias(
            "metres"
        ),
    )
    new_group_start = F.when(
        F.col("reach").isNull() | (start >= F.col("reach")), F.col("start_date")
    )
    grouped = (
        OrderedGroups.of(intervals, ["athlete_id"], ["start_date"], sized_by=runs)
        .with_earlier("reach", "max", F.col("end"))
        .with_earlier("earlier_start", "max", new_group_start)
        .rows.withColumn("group_start", F.coalesce(new_group_start, "earlier_start"))
    )
    offset_seconds = (start - F.unix_micros("group_start")) / MICROS_PER_SECOND
    total_metres = F.sum("metres.sum")
    max_metres = F.max("metres.max")
    return (
        grouped.groupBy("athlete_id", "group_start")
        .agg(
            F.max(offset_seconds + F.col("seconds")).alias("span_seconds"),
            F.sum("runs").alias("runs"),
            km(total_metres).alias("summed_km"),
            km(max_metres).alias("longest_km"),
            km_between(max_metres, total_metres).alias("excess_km"),
        )
        .filter("runs > 1")
    )


def implausible_runs(
    activities: DataFrame, ratio: float = IMPLAUSIBLE_SPEED_RATIO
) -> DataFrame:
    """Return runs whose speed, in metres per second, exceeds ``ratio`` times the athlete's median.

    These outliers are mostly mislabelled rides or tracking errors, and they inflate goal progress.
    Speeds are compared in floating point, except near the threshold, where exact fractions are used.
    """

    @F.udf("boolean")
    def exceeds_threshold(*runs: Row) -> bool:
        speed, low, high = (
            Fraction(run.distance) / Fraction(run.moving_time) for run in runs
        )
        return speed > Fraction(str(ratio)) * (low + high) / 2

    speed = F.col("distance").cast("double") / F.col("moving_time").cast("double")
    runs = activities.filter(
        (F.col("activity_type") == RUN)
        & (F.col("distance") > 0)
        & (F.col("moving_time") > 0)
    ).withColumn("run", F.struct(speed.alias("speed"), "distance", "moving_time"))
    relative_excess = F.col("run.speed") / F.col("median_speed") / ratio - 1
    candidates = hold(
        lookup(
            runs,
            compute_median_bounds(runs, ["athlete_id"], "run"),
            "athlete_id",
            "inner",
        )
        .select("athlete_id", "id", "start_date", "run", "low", "high")
        .withColumn("median_speed", (F.col("low.speed") + F.col("high.speed")) / 2)
        .filter(relative_excess >= -_TIE_TOLERANCE)
    )
    borderline = candidates.filter(relative_excess <= _TIE_TOLERANCE).filter(
        exceeds_threshold("run", "low", "high")
    )
    return (
        candidates.filter(relative_excess > _TIE_TOLERANCE)
        .union(borderline)
        .select(
            "athlete_id",
            "id",
            "start_date",
            "run.distance",
            "run.speed",
            "median_speed",
        )
    )
