"""Reconstruct the source's state from its change log of inserts, updates and deletes."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import Period, utc_date
from paceline.operators.joins import SizeAwareJoiner, lookup
from paceline.operators.merge import get_latest_records
from paceline.schemas import ACTIVITY_COLUMNS
from paceline.sources.scratch import hold

CHANGE_ORDER = ("changed_at", "change_id")


def last_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest change, including deletes, per id and any ``within`` grouping columns."""
    return get_latest_records(changes, ["id", *within], CHANGE_ORDER)


def _change_histories(changes: DataFrame, predicate: Column) -> DataFrame:
    """Return the change history of every id with a non-deleted version matching ``predicate``.

    Only matching versions populate ``activity``. The others are needed only to detect superseded
    versions, so their values are excluded from the shuffle.
    """
    is_match = ~F.col("is_deleted") & predicate
    matching_ids = hold(changes.filter(is_match).select("id").distinct())
    activity = F.when(is_match, F.struct(*ACTIVITY_COLUMNS)).alias("activity")
    return lookup(
        changes.select("id", *CHANGE_ORDER, activity), matching_ids, "id", "inner"
    )


def _current_activities(histories: DataFrame) -> DataFrame:
    return (
        last_changes(histories)
        .filter(F.col("activity").isNotNull())
        .select("activity.*")
    )


def activities_in_period(changes: DataFrame, period: Period) -> DataFrame:
    """Return the current source activities that start within the period."""
    return _current_activities(_change_histories(changes, period.holds()))


def activities_in_ranges(changes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return current source activities whose UTC start date is in one of their athlete's ranges.

    An athlete's ``[start_date, end_date)`` ranges must not overlap, which limits them to one per
    day. The change log is joined to the ranges once. After that, only its id and ordering columns
    are read, to detect which matching versions have been superseded.
    """
    bounds = ranges.selectExpr(
        "athlete_id", "date(start_date) AS since", "date(end_date) AS until"
    )
    activity_date = utc_date("start_date")
    in_range = (activity_date >= F.col("since")) & (activity_date < F.col("until"))
    athlete_joiner = SizeAwareJoiner(changes.filter(~F.col("is_deleted")), "athlete_id")
    matched = hold(
        athlete_joiner.lookup(hold(bounds), "inner")
        .filter(in_range)
        .select(*changes.columns)
    )
    id_joiner = SizeAwareJoiner(changes.select("id", *CHANGE_ORDER), "id")
    latest = last_changes(
        id_joiner.lookup(hold(matched.select("id").distinct()), "left_semi")
    )
    version_key = F.struct(*CHANGE_ORDER)
    return (
        last_changes(matched)
        .join(latest.select("id", version_key.alias("last_turn")), "id")
        .filter(version_key == F.col("last_turn"))
        .select(*ACTIVITY_COLUMNS)
    )


def activities_changed_since(changes: DataFrame, since: date) -> DataFrame:
    """Return the current source activities that changed on or after a UTC date."""
    recent_changes = changes.filter(Period(since, None).holds("changed_at"))
    return (
        last_changes(recent_changes)
        .filter(~F.col("is_deleted"))
        .select(*ACTIVITY_COLUMNS)
    )


def fetched_by_runs(
    changes: DataFrame, run_times: Sequence[datetime], lookback_days: int
) -> DataFrame:
    """Return the activities a default sync would fetch at each run time, tagged with ``run_at``.

    ``run_times`` must be ascending. Each run reads the source as of its run time and requests
    start dates from ``lookback_days`` before its UTC date through that date, inclusive.
    """
    first_day, last_day = (
        run_times[index].astimezone(timezone.utc).date() for index in (0, -1)
    )
    fetch_period = Period(first_day - timedelta(lookback_days), last_day + timedelta(1))
    visible_changes = changes.filter(F.col("changed_at") <= run_times[-1])

    schedule = F.lit(list(run_times))
    versions = _change_histories(visible_changes, fetch_period.holds()).withColumn(
        "first_run",
        F.size(F.filter(schedule, lambda run_time: run_time < F.col("changed_at"))),
    )
    # Deduplicate to at most one version per id and run before applying the window function.
    versions = get_latest_records(versions, ["id", "first_run"], CHANGE_ORDER)
    next_version_run = F.lead("first_run", 1, len(run_times)).over(
        Window.partitionBy("id").orderBy("first_run")
    )
    age_days = F.datediff(utc_date("run_at"), utc_date("activity.start_date"))
    return (
        versions.withColumn("runs", next_version_run - F.col("first_run"))
        .withColumn(
            "run_at",
            F.explode(F.slice(schedule, F.col("first_run") + 1, F.col("runs"))),
        )
        .filter(age_days.between(0, lookback_days))
        .select("run_at", "activity.*")
    )
