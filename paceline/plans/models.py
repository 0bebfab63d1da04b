"""Machine learning models, each evaluated on a holdout set of the most recent data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.models.mid_year import forecast_year_end, goal_probability
from paceline.models.repairs import estimate_distances, infer_activity_types
from paceline.plans.common import DASHBOARD_CALENDAR, REPORT_DATE, read_activities

# Hold out the last completed year from training to backtest the forecasts.
LAST_TRAINING_YEAR = REPORT_DATE.year - 2
HELD_OUT_FROM = date(REPORT_DATE.year, 1, 1)


def year_end_distance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each athlete's annual distance as of mid-year, for this year and last."""
    return forecast_year_end(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR, LAST_TRAINING_YEAR
    )


def goal_attainment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at mid-year each athlete's probability of running 2,000 km, this year and last."""
    return goal_probability(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR, LAST_TRAINING_YEAR
    )


def activity_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity type for all unlabelled activities and this year's labelled ones."""
    return infer_activity_types(read_activities(spark, data_dir), HELD_OUT_FROM)


def missing_distance_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance for all runs where it is missing and for this year's measured runs."""
    return estimate_distances(read_activities(spark, data_dir), HELD_OUT_FROM)
