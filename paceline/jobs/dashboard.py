"""Compute the three dashboard panels from one table snapshot and publish them atomically."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import midnight
from paceline.jobs.parallel import run_concurrently
from paceline.reports.calendar import RUN, Calendar
from paceline.reports.distance import (
    cumulative_distance,
    aggregate_daily_metres,
    distance_by_week,
    year_to_date_metres,
)
from paceline.reports.goals import with_goal_line
from paceline.reports.pace import GOAL_KM, build_pace_metrics
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

WEEKLY_PANEL = "weekly_panel"
CUMULATIVE_PANEL = "cumulative_panel"
PACE_PANEL = "pace_panel"


def refresh_dashboard(
    activities: DataFrame,
    calendar: Calendar,
    warehouse: Warehouse,
    goal_km: float = GOAL_KM,
) -> None:
    """Rebuild the weekly, cumulative and pace panels as of the calendar's date.

    The table is scanned once and aggregated to one running activity per athlete and day. All
    panels are derived from that aggregate.
    """
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        daily_totals = scratch.hold(
            aggregate_daily_metres(activities, calendar.history).select(
                "athlete_id",
                midnight("day", calendar.zone).alias("start_date"),
                F.col("metres").alias("distance"),
                F.lit(RUN).alias("activity_type"),
            )
        )
        panels = {
            WEEKLY_PANEL: distance_by_week(daily_totals, calendar),
            CUMULATIVE_PANEL: with_goal_line(
                cumulative_distance(daily_totals, calendar), goal_km=goal_km
            ),
            PACE_PANEL: _pace_panel(daily_totals, calendar, goal_km),
        }
        run_concurrently(
            warehouse.spark, *(partial(txn.replace, *panel) for panel in panels.items())
        )


def _pace_panel(activities: DataFrame, calendar: Calendar, goal_km: float) -> DataFrame:
    metrics = [
        F.struct(F.lit(label).alias("label"), metric.number().alias("km"))
        for label, metric in build_pace_metrics(calendar, goal_km).items()
        if label != "average"
    ]
    totals = year_to_date_metres(activities, calendar)
    return totals.select("athlete_id", F.inline(F.array(*metrics)))


def read_dashboard(warehouse: Warehouse) -> DataFrame:
    """Read the published panels in long format. ``day_of_year`` is 0 for non-cumulative panels."""
    snapshot = warehouse.snapshot()

    def read_panel(
        name: str, dataset: str, label: str, day_of_year: str, distance: str
    ) -> DataFrame:
        return snapshot.read(dataset).selectExpr(
            "athlete_id",
            f"'{name}' AS panel",
            f"string({label}) AS label",
            f"{day_of_year} AS day_of_year",
            f"{distance} AS km",
        )

    return (
        read_panel("weekly", WEEKLY_PANEL, "week", "0", "weekly_distance")
        .union(
            read_panel(
                "cumulative",
                CUMULATIVE_PANEL,
                "year",
                "day_of_year",
                "cumulative_distance",
            )
        )
        .union(read_panel("pace", PACE_PANEL, "label", "0", "km"))
    )
