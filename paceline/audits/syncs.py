"""Audits of sync coverage and table freshness, based on sync requests and their raw pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import utc_date
from paceline.ingest.feeds import (
    COMPLETE,
    complete_runs,
    decode_feeds,
    feed_outcomes,
    feed_records,
)
from paceline.ingest.pages import read_records
from paceline.ingest.windows import (
    LOOKBACK_DAYS,
    in_slices,
    non_empty_windows,
    resolve_windows,
)
from paceline.operators.day_blocks import max_over_covering_ranges
from paceline.operators.joins import lookup
from paceline.sources.scratch import hold


def coverage_gaps(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the date spans covered by each athlete's complete syncs and the gaps between them.

    Sync windows are pre-aggregated by first day, so the sort has at most one row per athlete and day.
    """
    windows_by_start = (
        non_empty_windows(requests)
        .join(complete_runs(pages), "sync_id")
        .groupBy("athlete_id", "first_day")
        .agg(F.max("end_day").alias("end_day"), F.count("*").alias("runs"))
    )
    by_athlete = Window.partitionBy("athlete_id")
    by_day = by_athlete.orderBy("first_day")
    max_previous_end = F.max("end_day").over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.lead("span_start").over(by_athlete.orderBy("span_start"))
    return (
        windows_by_start.withColumn("after_gap", F.col("first_day") > max_previous_end)
        .withColumn("span", F.count_if("after_gap").over(by_day))
        .groupBy("athlete_id", "span")
        .agg(
            F.min("first_day").alias("span_start"),
            F.max("end_day").alias("span_end"),
            F.sum("runs").alias("runs"),
        )
        .withColumn("gap_days", F.datediff(next_start, "span_end"))
        .drop("span")
    )


def retry_requests(run_log: DataFrame) -> DataFrame:
    """Return the date ranges to retry because the latest run that requested them is not 'ok'.

    ``run_log`` is the sync run log. ``start_date`` and the exclusive ``end_date`` can be passed as
    sync arguments. A range that exceeded the page limit is split into slices half the length of
    the overflowing window, so retries converge. The latest run can only change at a window
    boundary, so only boundary days are looked up.
    """
    half_window = F.ceil(F.datediff("end_day", "first_day") / 2).cast("int")
    run = F.struct(
        "requested_at",
        "sync_id",
        (F.col("outcome") != "ok").alias("failed"),
        F.when(F.col("outcome") == "overflow", half_window).alias("slice_days"),
    )
    runs = hold(
        run_log.withColumn("run", run)
        .filter("first_day < end_day")
        .select("athlete_id", "first_day", "end_day", "run")
    )
    boundaries = runs.selectExpr(
        "athlete_id", "explode(array(first_day, end_day)) AS day"
    ).distinct()
    by_day = Window.partitionBy("athlete_id").orderBy("day")
    is_failed = F.coalesce("run.failed", F.lit(False))
    return (
        boundaries.join(
            max_over_covering_ranges(boundaries, runs, "athlete_id", "run"),
            boundaries.columns,
            "left",
        )
        .withColumn("until", F.lead("day").over(by_day))
        .withColumn("range", F.count_if(~is_failed).over(by_day))
        .filter(is_failed)
        .groupBy("athlete_id", "range")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("end_day"),
            F.min("run.slice_days").alias("slice_days"),
            F.max("run.requested_at").alias("last_failed_at"),
        )
        .transform(
            in_slices, F.coalesce("slice_days", F.datediff("end_day", "first_day"))
        )
        .select("athlete_id", "start_date", "end_date", "last_failed_at")
    )


def window_adherence(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each run's records that start inside, before or after its window, or have no start.

    Runs with no records are omitted. The sync relies on the API to filter by window and merges
    everything returned, so this validates the API's filtering.
    """
    start = F.col("start_date")
    windows = resolve_windows(requests).filter("status != 'malformed'")
    record_starts = hold(
        read_records(pages, keys=["start_date"]).select("sync_id", start)
    )
    too_early = start < F.col("window_start")
    too_late = start >= F.col("window_end")
    return (
        lookup(record_starts, windows, "sync_id", "inner")
        .groupBy("sync_id", "athlete_id")
        .agg(
            F.count_if(~too_early & ~too_late).alias("inside"),
            F.count_if(too_early).alias("too_early"),
            F.count_if(too_late).alias("too_late"),
            F.count_if(start.isNull()).alias("undated"),
        )
    )


def freshness(
    requests: DataFrame, pages: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize each athlete's failed runs and flag gaps too long for the lookback to cover.

    The latest request across all athletes is used as the current time.
    """
    completed_runs = complete_runs(pages).withColumn("complete", F.lit(True))
    runs = hold(
        requests.join(completed_runs, "sync_id", "left").select(
            "athlete_id", "requested_at", F.isnull("complete").alias("failed")
        )
    )
    is_failed = F.col("failed")
    requested_at = F.col("requested_at")
    latest_successes = (
        runs.filter(~is_failed)
        .groupBy("athlete_id")
        .agg(F.max(requested_at).alias("last_complete_at"))
    )
    today = utc_date(requests.select(F.max(requested_at)).scalar())
    last_complete = F.col("last_complete_at")
    never_completed = last_complete.isNull()
    return (
        lookup(runs, latest_successes, "athlete_id")
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_failed).alias("failed_runs"),
            F.max(last_complete).alias("last_complete_at"),
            F.count_if(
                is_failed & (never_completed | (requested_at > last_complete))
            ).alias("failures_since"),
        )
        .withColumn(
            "needs_backfill",
            never_completed
            | (F.datediff(today, utc_date(last_complete)) > lookback_days),
        )
    )


def vanished_activities(
    activities: DataFrame, requests: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return stored activities missing from the latest complete sync that covers their date.

    The merge never deletes rows, so this is the only evidence of an upstream deletion.
    """
    decoded = hold(decode_feeds(pages, keys=["id"]))
    complete_feeds = (
        feed_outcomes(decoded)
        .filter(F.col("status") == COMPLETE)
        .select("sync_id", "stop_page")
    )
    runs = hold(
        non_empty_windows(requests)
        .join(complete_feeds, "sync_id")
        .select(
            "sync_id", "athlete_id", "requested_at", "first_day", "end_day", "stop_page"
        )
    )
    coverage_bounds = runs.groupBy("athlete_id").agg(
        F.min("first_day").alias("first_day"), F.max("end_day").alias("end_day")
    )
    key_columns = ["athlete_id", "id", "start_date"]
    stored = (
        activities.select(*key_columns)
        .dropna()
        .withColumn("day", utc_date("start_date"))
    )
    candidates = hold(
        lookup(stored, coverage_bounds, "athlete_id", "inner")
        .filter("day >= first_day AND day < end_day")
        .select(*key_columns, "day")
    )
    run_ranges = runs.withColumn("run", F.struct("requested_at", "sync_id"))
    expected = max_over_covering_ranges(candidates, run_ranges, "athlete_id", "run")
    expected = hold(expected.select(*key_columns, "run.sync_id", "run.requested_at"))
    returned = feed_records(decoded, runs.select("sync_id", "stop_page")).select(
        "sync_id", "id"
    )
    return lookup(expected, returned.distinct(), ["sync_id", "id"], "left_anti").select(
        *key_columns, "sync_id", "requested_at"
    )
