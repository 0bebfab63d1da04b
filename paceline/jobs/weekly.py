"""Maintain a materialized table of weekly running distance, updated incrementally on each merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.distance import km
from paceline.jobs.table import rebuild_if_stale, mark_current, merge_into
from paceline.operators.totals import (
    apply_deltas,
    compute_deltas,
    metres_or_null,
    compute_totals,
)
from paceline.reports.calendar import Calendar, filter_to_period
from paceline.sources.partitioning import BY_WEEK_MONTH
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

WEEKLY_TOTALS = "weekly_totals"
RESTATED_WEEKS = "restated_weeks"

WEEK_KEY = ("athlete_id", "week")


def merge_and_restate(
    warehouse: Warehouse, source: DataFrame, calendar: Calendar
) -> DataFrame:
    """Merge activities with unique ids, update the weekly totals, and return the restated weeks.

    Overwritten rows are subtracted from their weeks and merged rows are added to theirs, so no
    other activities are reread.
    """

    def get_runs_with_week(activities: DataFrame) -> DataFrame:
        return filter_to_period(activities, calendar.history).withColumn(
            "week", calendar.week()
        )

    def compute_weekly_totals(activities: DataFrame) -> DataFrame:
        return compute_totals(get_runs_with_week(activities), WEEK_KEY)

    report_config = f"{calendar.history}, {calendar.first_weekday}"
    with warehouse.update() as txn:
        rebuild_if_stale(
            txn, WEEKLY_TOTALS, BY_WEEK_MONTH, report_config, compute_weekly_totals
        )

    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        result = merge_into(txn, scratch.hold(source))
        removed = get_runs_with_week(result.overwritten_rows())
        added = get_runs_with_week(result.merged_rows())
        deltas = scratch.hold(compute_deltas(removed, added, WEEK_KEY))
        affected = txn.locate(WEEKLY_TOTALS, deltas, *WEEK_KEY)
        updated_totals = scratch.hold(apply_deltas(affected.matching, deltas, WEEK_KEY))
        txn.supersede(affected, updated_totals, like=updated_totals)
        mark_current(txn, WEEKLY_TOTALS, report_config)
        return txn.replace(
            RESTATED_WEEKS, _restatements(affected.matching, updated_totals)
        )


def _restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    def nest_metres(totals: DataFrame, alias: str) -> DataFrame:
        return totals.select(
            *WEEK_KEY, F.struct(metres_or_null().alias("metres")).alias(alias)
        )

    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    return (
        nest_metres(before, "before")
        .join(nest_metres(after, "after"), list(WEEK_KEY), "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            *WEEK_KEY,
            change_type.otherwise("changed").alias("change"),
            km("before.metres").alias("km_before"),
            km("after.metres").alias("km_after"),
        )
    )
