"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.functions.dates import Period
from paceline.models.mid_year import forecast_year_end, goal_probability
from paceline.models.repairs import (
    ACTIVITY_CLASSES,
    estimate_distances,
    infer_activity_types,
)
from paceline.plans import models
from paceline.plans.common import DASHBOARD_CALENDAR, read_activities
from paceline.plans.common_sql import ACTIVITY_COLUMNS_SQL, LOCAL_RUNS_CTE
from paceline.reports.calendar import PACIFIC
from paceline.schemas import ACTIVITIES_SCHEMA, ACTIVITY_COLUMNS
from tests.awkward import write_edge_case_tables
from tests.builders import activity, make_df
from tests.compare import assert_matches_sql, connect_duckdb, collect_rows

NEW_YEAR = "TIMESTAMPTZ '2025-01-01 00:00:00Z'"
HELD_OUT = Period(models.HELD_OUT_FROM, None)
SECOND_HALF = Period(date(2024, 7, 1), None, PACIFIC)

YEARS_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT athlete_id, CAST(year(day) AS INTEGER) AS year,
    coalesce(sum(distance) FILTER (month(day) <= 6), 0) / 1000 AS first_half_km,
    IF(year < 2025, coalesce(sum(distance), 0) / 1000, NULL) AS actual_km
FROM history GROUP BY 1, 2 HAVING min(month(day)) <= 6
"""


def test_forecast_beats_linear_baseline(spark, large_dir):
    result = models.year_end_distance_forecast(spark, large_dir)
    expected_sql = f"FROM ({YEARS_SQL}) WHERE year >= 2024"
    assert_matches_sql(result.drop("linear_km", "forecast_km"), expected_sql, large_dir)
    pdf = result.toPandas()
    assert (pdf.forecast_km >= pdf.first_half_km).all()
    assert np.allclose(pdf.linear_km, pdf.first_half_km * 365 / 182)
    mae = pdf[["forecast_km", "linear_km"]].sub(pdf.actual_km, axis=0).abs().mean()
    assert mae.forecast_km < 0.9 * mae.linear_km


def test_goal_probability_beats_training_base_rate(spark, large_dir):
    result = models.goal_attainment_probability(spark, large_dir)
    labels_sql = (
        f"SELECT * EXCLUDE (actual_km), actual_km >= 2000 AS reached FROM ({YEARS_SQL})"
    )
    assert_matches_sql(
        result.drop("probability"), f"{labels_sql} WHERE year >= 2024", large_dir
    )
    base_rate = (
        connect_duckdb(large_dir)
        .sql(f"{labels_sql} WHERE year <= 2023")
        .df()
        .reached.mean()
    )
    pdf = result.where("year = 2024").toPandas()
    baseline_brier_score = ((base_rate - pdf.reached) ** 2).mean()
    assert ((pdf.probability - pdf.reached) ** 2).mean() < 0.5 * baseline_brier_score


def test_activity_type_inference_beats_majority_class_baseline(spark, large_dir):
    result = models.activity_type_inference(spark, large_dir)
    expected_sql = f"""SELECT DISTINCT {ACTIVITY_COLUMNS_SQL} FROM activities WHERE distance > 0 AND moving_time > 0
        AND (activity_type IS NULL
            OR activity_type IN {ACTIVITY_CLASSES} AND start_date >= {NEW_YEAR})"""
    assert_matches_sql(result.select(*ACTIVITY_COLUMNS), expected_sql, large_dir)
    pdf = result.select("activity_type", "predicted_type").dropna().toPandas()
    baseline_errors = (pdf.activity_type != "Run").sum()
    assert (pdf.predicted_type != pdf.activity_type).sum() < baseline_errors / 10


def test_distance_estimates_beat_median_speed_baseline(spark, large_dir):
    result = models.missing_distance_estimate(spark, large_dir)
    runs_sql = f"""SELECT DISTINCT {ACTIVITY_COLUMNS_SQL} FROM activities
        WHERE activity_type = 'Run' AND moving_time > 0"""
    expected_sql = f"{runs_sql} AND (distance IS NULL OR distance > 0 AND start_date >= {NEW_YEAR})"
    assert_matches_sql(result.select(*ACTIVITY_COLUMNS), expected_sql, large_dir)
    train_pdf = (
        connect_duckdb(large_dir)
        .sql(f"{runs_sql} AND distance > 0 AND start_date < {NEW_YEAR}")
        .df()
    )
    median_speed = (train_pdf.distance / train_pdf.moving_time).median()
    pdf = (
        result.select("distance", "moving_time", "estimated_distance")
        .toPandas()
        .astype(float)
    )
    baseline_error = (pdf.moving_time * median_speed / pdf.distance - 1).abs().median()
    assert (
        pdf.estimated_distance / pdf.distance - 1
    ).abs().median() < 0.6 * baseline_error


def make_mid_year_predictor(model):
    return lambda activities: model(activities, DASHBOARD_CALENDAR, 2023).where(
        "year = 2024"
    )


def make_imputer(model):
    return lambda activities: model(activities, models.HELD_OUT_FROM)


# Maps each prediction column to its model and the input column and period it must not depend on.
MODELS = {
    "forecast_km": (
        make_mid_year_predictor(forecast_year_end),
        "distance",
        SECOND_HALF,
    ),
    "probability": (make_mid_year_predictor(goal_probability), "distance", SECOND_HALF),
    "predicted_type": (make_imputer(infer_activity_types), "activity_type", HELD_OUT),
    "estimated_distance": (make_imputer(estimate_distances), "distance", HELD_OUT),
}
PERTURBATION_EXPRS = {
    "distance": "IF(distance > 0, 77, distance)",
    "activity_type": f"IF(activity_type IN {ACTIVITY_CLASSES}, 'Swim', activity_type)",
}
VALIDITY_CHECKS = {
    "forecast_km": "forecast_km BETWEEN first_half_km AND 1e9",
    "probability": "probability BETWEEN 0 AND 1",
    "predicted_type": f"predicted_type IN {ACTIVITY_CLASSES}",
    "estimated_distance": "estimated_distance > 0 AND estimated_distance < 1e9",
}


@pytest.mark.parametrize("answer", MODELS)
def test_predictions_do_not_depend_on_held_out_values(spark, data_root, answer):
    model, column, held_out_period = MODELS[answer]
    activities = read_activities(spark, f"{data_root}/sf0.01")
    perturbed = F.when(
        held_out_period.holds(), F.expr(PERTURBATION_EXPRS[column])
    ).otherwise(F.col(column))
    before, after = (
        sorted(value for (value,) in collect_rows(model(df), answer))
        for df in (activities, activities.withColumn(column, perturbed))
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize("answer", MODELS)
@pytest.mark.parametrize("history", ["none", "one run", "awkward"])
def test_predictions_are_valid_with_sparse_or_edge_case_history(
    spark, tmp_path, answer, history
):
    days = [
        "2024-03-01",
        "2025-03-01",
        *(["2022-03-01"] if history == "one run" else []),
    ]
    activities = make_df(
        spark, ACTIVITIES_SCHEMA, [activity(1, day, moving_time=300) for day in days]
    )
    if history == "awkward":
        activities = read_activities(spark, write_edge_case_tables(tmp_path, seed=2))
    assert set(
        collect_rows(MODELS[answer][0](activities).selectExpr(VALIDITY_CHECKS[answer]))
    ) == {(True,)}
