"""Predictions of an athlete's full-year results as of 1 July.

Linear extrapolation of the first half ignores seasonality, earlier years and the athlete's join
date. Both models here instead use the athlete's average daily distance over the last six weeks,
year and two years, each counted only from their first run. They train on the years up to
``last_training_year`` and predict the years after it.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.distance import km, sum_or_zero
from paceline.reports.calendar import NOMINAL_YEAR_DAYS, Calendar, filter_to_period
from paceline.reports.pace import GOAL_KM
from paceline.sources.scratch import hold

MID_YEAR_DAY = 182
SECOND_HALF_DAYS = 184

# Each feature projects second-half distance from the daily rate over a trailing window.
RATE_WINDOW_DAYS = {"at_recent_rate": 42, "at_year_rate": 365, "at_two_year_rate": 730}

# Runs are averaged on an asinh scale, linear up to about this distance and logarithmic beyond, so
# every run contributes but one tracking error cannot dominate a rate.
LINEAR_RANGE_KM = 20.0

# An athlete is assumed to have joined this many days before their first run.
LEAD_IN_DAYS = 7

IRLS_ITERATIONS = 4
SMALL_ERROR_KM = 10.0


def _robust_total_km(condition: Column) -> Column:
    """Return the count of matching runs with a distance times their robust mean distance."""
    scaled = F.when(
        condition,
        F.signum("distance") * F.asinh(km(F.abs("distance")) / LINEAR_RANGE_KM),
    )
    return F.coalesce(
        F.count(scaled) * F.sinh(F.avg(scaled)) * LINEAR_RANGE_KM, F.lit(0.0)
    )


def build_mid_year_features(activities: DataFrame, calendar: Calendar) -> DataFrame:
    """Build one feature row per athlete and year with a run before July.

    ``actual_km`` is null for incomplete years. No other column depends on runs from 1 July of the
    row's year onwards.
    """
    mid_year = F.make_date("year", F.lit(7), F.lit(1))
    days_before = F.datediff(mid_year, "day")
    is_first_half = days_before > 0
    is_recent = days_before.between(1, RATE_WINDOW_DAYS["at_recent_rate"])
    yearly_df = (
        filter_to_period(activities, calendar.since(None))
        .withColumn("year", F.year("day"))
        .filter(F.col("year") >= calendar.history_start.year - 2)
        .groupBy("athlete_id", "year")
        .agg(
            F.min("day").alias("first_run"),
            km(sum_or_zero(F.when(is_first_half, F.col("distance")))).alias(
                "first_half_km"
            ),
            km(sum_or_zero("distance")).alias("year_km"),
            _robust_total_km(is_recent).alias("recent"),
            _robust_total_km(is_first_half).alias("early"),
            _robust_total_km(~is_first_half).alias("late"),
        )
    )
    year_window = Window.partitionBy("athlete_id").orderBy("year")

    def sum_trailing_km(years: int) -> Column:
        early_km = F.sum("early").over(year_window.rangeBetween(1 - years, 0))
        return early_km + F.coalesce(
            F.sum("late").over(year_window.rangeBetween(-years, -1)), F.lit(0.0)
        )

    first_run = F.min("first_run").over(year_window.rangeBetween(-2, 0))
    history_days = F.datediff(mid_year, first_run) + LEAD_IN_DAYS
    distances = (F.col("recent"), sum_trailing_km(1), sum_trailing_km(2))
    return yearly_df.select(
        "athlete_id",
        "year",
        "first_run",
        "first_half_km",
        F.when(F.col("year") < calendar.today.year, F.col("year_km")).alias(
            "actual_km"
        ),
        *(
            F.try_divide(
                distance * SECOND_HALF_DAYS, F.least(history_days, F.lit(window_days))
            ).alias(name)
            for (name, window_days), distance in zip(
                RATE_WINDOW_DAYS.items(), distances, strict=True
            )
        ),
    ).filter(
        (F.col("first_run") < mid_year) & (F.col("year") >= calendar.history_start.year)
    )


def _train_test_split(
    activities: DataFrame, calendar: Calendar, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    if last_training_year >= calendar.today.year:
        raise ValueError("Only finished years can be learned from.")
    features_df = hold(build_mid_year_features(activities, calendar))
    is_training = F.col("year") <= last_training_year
    return features_df.filter(is_training), features_df.filter(~is_training)


def _weighted_sum(values: Iterable[Column], weights: Iterable[float]) -> Column:
    return sum(value * weight for value, weight in zip(values, weights, strict=True))


def _blend_rates(weights: list[float]) -> Column:
    return _weighted_sum(map(F.col, RATE_WINDOW_DAYS), weights)


def _fit_rate_weights(train_df: DataFrame) -> list[float]:
    """Fit the rate weights by iteratively reweighted least squares (IRLS).

    This approximately minimises absolute error; squared error would let the few largest accounts
    dominate the fit. Falls back to equal weights if there are no labels or they are constant.
    """
    weights = [1 / len(RATE_WINDOW_DAYS)] * len(RATE_WINDOW_DAYS)
    examples_df = train_df.withColumns(
        {
            "features": array_to_vector(F.array(*RATE_WINDOW_DAYS)),
            "label": F.col("actual_km") - F.col("first_half_km"),
        }
    )
    if not examples_df.agg(F.var_pop("label")).first()[0]:
        return weights
    regression = LinearRegression(
        fitIntercept=False, weightCol="weight", solver="normal"
    )
    for _ in range(IRLS_ITERATIONS):
        error = F.greatest(
            F.abs(F.col("label") - _blend_rates(weights)), F.lit(SMALL_ERROR_KM)
        )
        weights = regression.fit(
            examples_df.withColumn("weight", 1 / error)
        ).coefficients.tolist()
    return weights


def forecast_year_end(
    activities: DataFrame, calendar: Calendar, last_training_year: int
) -> DataFrame:
    """Return ``forecast_km`` per test year, with the dashboard's linear baseline and the actual."""
    train_df, test_df = _train_test_split(activities, calendar, last_training_year)
    first_half_km = F.col("first_half_km")
    second_half_km = F.greatest(_blend_rates(_fit_rate_weights(train_df)), F.lit(0.0))
    return test_df.select(
        "athlete_id",
        "year",
        first_half_km,
        (first_half_km * NOMINAL_YEAR_DAYS / MID_YEAR_DAY).alias("linear_km"),
        "actual_km",
        (first_half_km + second_half_km).alias("forecast_km"),
    )


def goal_probability(
    activities: DataFrame,
    calendar: Calendar,
    last_training_year: int,
    goal_km: float = GOAL_KM,
) -> DataFrame:
    """Return the ``probability`` of reaching the goal per test year, with the actual outcome.

    Uses logistic regression on features that compare each rate with the remaining distance.
    """
    train_df, test_df = _train_test_split(activities, calendar, last_training_year)
    remaining_km = F.greatest(goal_km - F.col("first_half_km"), F.lit(1.0))
    # Scaled to (-1, 1), where 0.5 means the rate would exactly reach the goal.
    margins = [F.col(name) / (F.abs(name) + remaining_km) for name in RATE_WINDOW_DAYS]
    reached_goal = F.col("actual_km") >= goal_km

    examples_df = train_df.select(
        array_to_vector(F.array(*margins)).alias("features"),
        reached_goal.cast("double").alias("label"),
    )
    if examples_df.agg(F.var_pop("label")).first()[0]:
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
            examples_df
        )
        log_odds = model.intercept + _weighted_sum(margins, model.coefficients.tolist())
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        # With fewer than two label classes, fall back to whether the one-year rate meets the goal.
        probability = (F.col("at_year_rate") >= remaining_km).cast("double")
    return test_df.select(
        "athlete_id",
        "year",
        "first_half_km",
        reached_goal.alias("reached"),
        probability.alias("probability"),
    )
