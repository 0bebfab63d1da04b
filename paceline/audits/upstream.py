"""Reconcile the table against the upstream change log to find missed changes and plan backfills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import MICROS_PER_SECOND, utc_date
from paceline.functions.distance import km, sum_or_zero
from paceline.ingest.changes import CHANGE_ORDER, last_changes, activities_in_period
from paceline.ingest.windows import non_empty_windows
from paceline.operators.components import connected_components
from paceline.operators.day_blocks import blocks_containing, blocks_covering
from paceline.operators.joins import lookup
from paceline.operators.merge import (
    differs_from_stored,
    find_existing_ids,
    summarize_stored_values,
)
from paceline.operators.ordered import OrderedGroups
from paceline.reports.calendar import Calendar, filter_to_period
from paceline.schemas import MERGED_COLUMNS
from paceline.sources.scratch import hold

DISCREPANCY_TYPES = ("missing", "stale", "deleted_upstream", "unknown_upstream")
MAX_LOOKBACK_DAYS = 30


def _find_discrepancies(activities: DataFrame, changes: DataFrame) -> DataFrame:
    """Find and classify mismatched ids. Both sides are reduced to one row per id before the join."""
    is_stored = F.col("stored_rows").isNotNull()
    is_deleted = F.col("is_deleted")
    discrepancy_type = (
        F.when(is_deleted.isNull(), "unknown_upstream")
        .when(is_deleted, F.when(is_stored, "deleted_upstream"))
        .when(~is_stored, "missing")
        .when(differs_from_stored(MERGED_COLUMNS), "stale")
    )
    return (
        last_changes(changes)
        .join(summarize_stored_values(activities, MERGED_COLUMNS), "id", "full")
        .withColumn("problem", discrepancy_type)
        .filter(F.col("problem").isNotNull())
    )


def reconcile(activities: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ids with one of the ``DISCREPANCY_TYPES``.

    Duplicate rows that match the source do not count as discrepancies.
    """
    return _find_discrepancies(activities, changes).select(
        "id",
        F.coalesce("athlete_id", "least.athlete_id").alias("athlete_id"),
        "problem",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        "changed_at",
    )


def distance_gap(
    activities: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """How far each athlete's running total of this year is from the source's, and why.

    ``table_km`` less ``source_km`` is the sum of the other columns: what the ids with each kind
    of problem add, rows without an id counting as unknown, and what repeated rows add.
    """
    year = calendar.this_year

    def select_runs(df: DataFrame, side: str) -> DataFrame:
        return filter_to_period(df, year).select(
            "id", "athlete_id", "distance", F.lit(side).alias("side")
        )

    table_runs = select_runs(activities, "table")
    source_runs = select_runs(activities_in_period(changes, year), "source")
    discrepancies = _find_discrepancies(activities, changes).select("id", "problem")
    cause = F.coalesce(
        "problem", F.when(F.isnull("id"), "unknown_upstream").otherwise("repeated")
    )
    distance = F.col("distance")
    in_table = F.col("side") == "table"
    signed_distance = F.when(in_table, distance).otherwise(-distance)
    breakdown = {
        "table": F.when(in_table, distance),
        "source": F.when(~in_table, distance),
        **{
            name: F.when(cause == name, signed_distance)
            for name in (*DISCREPANCY_TYPES, "repeated")
        },
    }
    return (
        lookup(table_runs.union(source_runs), discrepancies, "id")
        .groupBy("athlete_id")
        .agg(
            *(
                km(sum_or_zero(metres)).alias(f"{name}_km")
                for name, metres in breakdown.items()
            )
        )
    )


def backfill_requests(activities: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each athlete's days with missing or stale activities into the fewest contiguous ranges.

    ``start_date`` and the exclusive ``end_date`` are strings that can be passed as sync arguments.
    """
    backfill_types = ("missing", "stale")
    affected_days = (
        _find_discrepancies(activities, changes)
        .filter(~F.col("is_deleted") & F.col("start_date").isNotNull())
        .groupBy("athlete_id", utc_date("start_date").alias("day"))
        .agg(
            *(
                F.count_if(F.col("problem") == name).alias(name)
                for name in backfill_types
            )
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("athlete_id").orderBy("day"))
    return (
        affected_days.withColumn("range", F.unix_date("day") - row_number)
        .groupBy("athlete_id", "range")
        .agg(
            F.min("day").cast("string").alias("start_date"),
            F.date_add(F.max("day"), 1).cast("string").alias("end_date"),
            *(F.sum(name).alias(name) for name in backfill_types),
        )
        .drop("range")
    )


def sync_delays(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the first sync covering each upload or edit made since its athlete's first request.

    The match is the earliest request at or after the change whose window contains the activity's
    start; ``sync_id`` and ``delay_seconds`` are null if there is none. Changes and requests are
    bucketed into day blocks and scanned in reverse time order, so each change finds the next
    request in its block without a many-to-many join.
    """
    min_requested_at = F.min("requested_at").alias("first_request")
    first_requests = requests.groupBy("athlete_id").agg(min_requested_at)
    # Most of the change log predates all requests, and this filter is pushed down to the scan.
    is_recent = F.col("changed_at") >= requests.select(min_requested_at).scalar()
    recent_changes = changes.filter(is_recent & ~F.col("is_deleted"))
    change_events = (
        lookup(recent_changes, first_requests, "athlete_id", "inner")
        .filter(F.col("changed_at") >= F.col("first_request"))
        .select(
            "athlete_id",
            "change_id",
            "id",
            "changed_at",
            utc_date("start_date").alias("day"),
        )
        .distinct()
        .withColumn("block", F.explode(blocks_containing("day")))
        .selectExpr(
            "athlete_id", "block", "unix_micros(changed_at) AS at", "change_id", "id"
        )
        # Assign changes with a null start date to a sentinel block that no window covers.
        .fillna({"block": -1})
    )
    request_events = (
        non_empty_windows(requests)
        .withColumn("block", F.explode(blocks_covering("first_day", "end_day")))
        .selectExpr("athlete_id", "block", "unix_micros(requested_at) AS at", "sync_id")
    )
    timeline = hold(change_events.unionByName(request_events, allowMissingColumns=True))
    # Requests have a null change_id, so they sort before changes with the same timestamp.
    newest_first = OrderedGroups.of(
        timeline.withColumn("ago", -F.col("at")),
        keys=["athlete_id", "block"],
        order=["ago", "change_id", "sync_id"],
    )
    request = F.when(F.col("sync_id").isNotNull(), F.struct("at", "sync_id"))
    return (
        newest_first.with_earlier("pickup", "min", request)
        .rows.filter(F.col("change_id").isNotNull())
        .groupBy("change_id", "id", "athlete_id", "at")
        .agg(F.min("pickup").alias("pickup"))
        .selectExpr(
            "change_id",
            "id",
            "athlete_id",
            "pickup.sync_id",
            f"(pickup.at - at) DIV {MICROS_PER_SECOND} AS delay_seconds",
        )
    )


def lookback_coverage(
    changes: DataFrame, max_lookback_days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Compute the share of uploads and of edits captured by the next day's sync, per lookback."""
    age_days = F.datediff(utc_date("changed_at"), utc_date("start_date")) + 1
    # The lookback required to capture a change, or `max_lookback_days + 1` if it is out of range.
    lookback = F.when(age_days.between(0, max_lookback_days), age_days).otherwise(
        max_lookback_days + 1
    )
    required_lookback = F.when(
        ~F.col("is_deleted") & age_days.isNotNull(), lookback
    ).alias("needed")
    distinct_changes = changes.select("id", *CHANGE_ORDER, required_lookback).distinct()
    uploads = distinct_changes.groupBy("id").agg(
        F.min_by("needed", F.struct(*CHANGE_ORDER)).alias("needed")
    )

    # Count edits as all changes minus uploads to avoid sorting each id's changes.
    # A full join prevents filter pushdown, so both sides reuse the `distinct_changes` shuffle.
    histogram = (
        distinct_changes.groupBy("needed")
        .agg(F.count("needed").alias("total"))
        .join(
            uploads.groupBy("needed").agg(F.count("needed").alias("first")),
            "needed",
            "full",
        )
        .fillna(0, ["total", "first"])
        .selectExpr(
            "needed",
            "stack(2, 'upload', first, 'edit', total - first) AS (kind, count)",
        )
    )
    captured_count = F.when(
        F.col("needed") <= F.col("lookback_days"), F.col("count")
    ).otherwise(0)
    return (
        histogram.filter("count > 0")
        .withColumn(
            "lookback_days", F.explode(F.sequence(F.lit(1), F.lit(max_lookback_days)))
        )
        .groupBy("kind", "lookback_days")
        .agg(F.sum("count").alias("changes"), F.sum(captured_count).alias("caught"))
        .withColumn("caught_share", F.col("caught") / F.col("changes"))
    )


def reupload_groups(changes: DataFrame, activities: DataFrame) -> DataFrame:
    """Group the ids of each deleted and re-uploaded workout, and count how many are stored.

    Two ids match if they ever had the same athlete, start and elapsed time, and each group is a
    connected component of matching ids. Each id gets an edge only to the lowest id it matches.
    """
    match_keys = ["athlete_id", "start_date", "elapsed_time"]
    versions = changes.filter(
        "NOT is_deleted AND start_date IS NOT NULL AND elapsed_time > 0"
    )
    duplicate_keys = (
        versions.groupBy(*match_keys)
        .agg(F.min("id").alias("least_id"), F.max("id").alias("greatest_id"))
        .filter("least_id < greatest_id")
    )
    edges = lookup(
        versions.select(*match_keys, "id"), duplicate_keys, match_keys, "inner"
    )
    members = connected_components(edges, "id", "least_id").toDF("id", "group_id")

    existing_ids = find_existing_ids(activities, members).withColumn(
        "is_stored", F.lit(True)
    )
    members = hold(
        members.join(existing_ids, "id", "left").fillna({"is_stored": False})
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count_if("is_stored").alias("stored_ids")
    )
    return lookup(members, group_stats, "group_id", "inner").select(
        "id", "group_id", "group_size", "is_stored", "stored_ids"
    )
