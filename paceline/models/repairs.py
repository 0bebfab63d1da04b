"""Imputation of the two missing values that exclude a run from reports: type and distance.

Both models train on deduplicated rows that start before a UTC cutoff date. Besides rows with a
missing value, they predict the labelled rows from that date on, so that every job run also
evaluates the model on a holdout set.
"""

from datetime import date
from math import log

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import Period
from paceline.functions.distance import km
from paceline.operators.joins import lookup
from paceline.reports.calendar import RUN
from paceline.schemas import ACTIVITY_COLUMNS
from paceline.sources.scratch import Scratch, hold

ACTIVITY_CLASSES = (RUN, "Ride", "Walk", "Hike", "Swim")

# Fallback speed in metres per second, used when there are no measured runs to train on.
TYPICAL_RUNNING_SPEED = 3.0

# A run this many times faster or slower than typical gets half weight; larger outliers far less.
OUTLIER_SPEED_RATIO = 1.7

# Prior strength, in runs, for shrinking each athlete's means towards the mean across athletes.
PRIOR_RUNS = 0.5


def _type_features() -> Column:
    """Return speed, distance and elevation gain per kilometre, each binned on a log scale."""
    distance = F.col("distance").cast("double")
    elevation_gain = F.col("total_elevation_gain").cast("double")
    speed = distance / F.col("moving_time").cast("double")
    grade_bin = F.when(
        elevation_gain >= 0, F.ceil(F.log1p(elevation_gain / km(distance)) * 2)
    ).otherwise(-1)
    bins = F.array(F.floor(F.log(speed) * 20), F.floor(F.log(distance) * 5), grade_bin)
    return bins.cast("array<double>")


def infer_activity_types(activities: DataFrame, held_out_from: date) -> DataFrame:
    """Return unlabelled and holdout rows with a ``predicted_type`` from a decision tree.

    Rows with the same type and feature bins are aggregated into one weighted example, so training
    scans the table once and then iterates over a grid whose size barely grows with the input.
    """
    valid_df = activities.filter("distance > 0 AND moving_time > 0").select(
        *ACTIVITY_COLUMNS
    )
    activity_type = F.col("activity_type")
    classes = F.lit(list(ACTIVITY_CLASSES))
    is_known = activity_type.isin(*ACTIVITY_CLASSES)
    label = F.array_position(classes, activity_type) - 1
    examples_df, example_count = Scratch(activities.sparkSession).hold_counted(
        valid_df.filter(is_known & Period(None, held_out_from).holds())
        .distinct()
        .groupBy(_type_features().alias("steps"), label.alias("label"))
        .count()
    )
    scoring_df = valid_df.filter(
        activity_type.isNull() | (is_known & Period(held_out_from, None).holds())
    ).distinct()
    if not example_count:
        return scoring_df.withColumn("predicted_type", F.lit(RUN))

    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(ACTIVITY_CLASSES)}}
    model = DecisionTreeClassifier(
        maxDepth=6, maxBins=256, weightCol="count", seed=1
    ).fit(
        examples_df.select(
            array_to_vector(F.col("steps")).alias("features"),
            F.col("label").cast("double").alias("label", metadata=label_metadata),
            "count",
        )
    )
    predictions_df = model.transform(
        scoring_df.withColumn("features", array_to_vector(_type_features()))
    )
    return predictions_df.select(
        *ACTIVITY_COLUMNS,
        classes[F.col("prediction").cast("int")].alias("predicted_type"),
    )


def estimate_distances(activities: DataFrame, held_out_from: date) -> DataFrame:
    """Return null-distance and holdout runs with an ``estimated_distance`` in metres.

    Log speed is modelled with a per-athlete intercept and a shared slope on log duration, centred
    on the athlete's mean. The regression has a closed-form solution in per-athlete moments, which
    Spark partially aggregates before the shuffle.
    """
    runs_df = activities.filter(
        (F.col("activity_type") == RUN) & (F.col("moving_time") > 0)
    )
    runs_df = runs_df.select(*ACTIVITY_COLUMNS)
    has_distance = F.col("distance") > 0
    seconds = F.col("moving_time").cast("double")
    log_duration = F.log(seconds)
    log_speed = F.log(F.col("distance").cast("double") / seconds)

    train_df = hold(
        runs_df.filter(has_distance & Period(None, held_out_from).holds())
        .distinct()
        .select("athlete_id", log_speed.alias("speed"), log_duration.alias("duration"))
    )
    mean_log_speed = train_df.select(F.avg("speed")).scalar()
    weight = 1 / (
        1 + F.pow((F.col("speed") - mean_log_speed) / log(OUTLIER_SPEED_RATIO), 8)
    )

    def weighted_mean(expr: str) -> Column:
        return F.sum(F.col("weight") * F.expr(expr)) / F.sum("weight")

    def sum_cross_deviations(x: str, y: str) -> Column:
        return (
            weighted_mean(f"{x} * {y}") - weighted_mean(x) * weighted_mean(y)
        ) * F.sum("weight")

    athlete_stats_df = hold(
        train_df.withColumn("weight", weight)
        .groupBy("athlete_id")
        .agg(
            F.sum("weight").alias("runs"),
            weighted_mean("speed").alias("usual_speed"),
            weighted_mean("duration").alias("usual_duration"),
            sum_cross_deviations("speed", "duration").alias("covariation"),
            sum_cross_deviations("duration", "duration").alias("variation"),
        )
    )
    global_stats = athlete_stats_df.agg(
        F.coalesce(F.avg("usual_speed"), F.lit(log(TYPICAL_RUNNING_SPEED))).alias(
            "usual_speed"
        ),
        F.coalesce(F.avg("usual_duration"), F.lit(0.0)).alias("usual_duration"),
        # The ridge penalty of 1 keeps the slope near zero when durations hardly vary.
        F.coalesce(F.sum("covariation") / (F.sum("variation") + 1), F.lit(0.0)).alias(
            "slope"
        ),
    ).first()

    def shrink_mean(name: str) -> Column:
        athlete_weight = F.col("runs") / (F.col("runs") + PRIOR_RUNS)
        return global_stats[name] + F.coalesce(
            athlete_weight * (F.col(name) - global_stats[name]), F.lit(0.0)
        )

    predicted_log_speed = shrink_mean("usual_speed") + global_stats["slope"] * (
        log_duration - shrink_mean("usual_duration")
    )
    scoring_df = runs_df.filter(
        F.isnull("distance") | (has_distance & Period(held_out_from, None).holds())
    )
    return lookup(scoring_df.distinct(), athlete_stats_df, "athlete_id").select(
        *ACTIVITY_COLUMNS,
        (seconds * F.exp(predicted_log_speed)).alias("estimated_distance"),
    )
