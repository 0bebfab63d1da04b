"""Build sync requests and resolve their optional dates into time windows."""

import re
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import DATE_PATTERN, UTC, local_date, midnight, parse_date

LOOKBACK_DAYS = 3


def checked_date(text: str) -> date:
    """Parse a job's date argument, using the same validation rule as for request dates."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date of the form 2025-06-01.")
    return date(*map(int, text.split("-")))


def with_dates(
    df: DataFrame, start_date: str | None, end_date: str | None
) -> DataFrame:
    """Add the optional start and end dates as literal string columns."""
    dates = {"start_date": start_date, "end_date": end_date}
    return df.withColumns(
        {name: F.lit(text).cast("string") for name, text in dates.items()}
    )


def requests_from_ranges(ranges: DataFrame, now: datetime) -> DataFrame:
    """Build sync requests from rows of ``athlete_id``, ``start_date`` and ``end_date``.

    ``sync_id`` is deterministic for a given range and time, so a restarted job repeats no runs.
    """
    date_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("start_date", "end_date")
    ]
    runs = ranges.select(
        "athlete_id", F.lit(now).alias("requested_at"), *date_cols
    ).distinct()
    return runs.select(F.xxhash64(*runs.columns).alias("sync_id"), "*")


def requests_for_athletes(
    athletes: DataFrame,
    now: datetime,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Build one request per athlete, all with the same optional dates."""
    return requests_from_ranges(with_dates(athletes, start_date, end_date), now)


def resolve_windows(
    requests: DataFrame, lookback_days: int = LOOKBACK_DAYS, zone: str = UTC
) -> DataFrame:
    """Resolve each request's window to dates, midnight timestamps and epoch seconds for the API.

    A null or empty start defaults to ``lookback_days`` before the request date, and a null or
    empty end to the day after it. The end is exclusive. ``status`` is 'ok', 'empty' if the end is
    not after the start, or 'malformed' if a date is invalid, in which case all bounds are null.
    """
    request_date = local_date("requested_at", zone)

    def parse_bound(col_name: str, default: Column) -> Column:
        text = F.col(col_name)
        return F.when(text != "", parse_date(text)).otherwise(default)

    start, end = F.col("first_day"), F.col("end_day")
    well_formed = start.isNotNull() & end.isNotNull()
    status = F.when(start < end, "ok").when(well_formed, "empty").otherwise("malformed")
    return (
        requests.withColumns(
            {
                "first_day": parse_bound(
                    "start_date", F.date_sub(request_date, lookback_days)
                ),
                "end_day": parse_bound("end_date", F.date_add(request_date, 1)),
            }
        )
        .select(
            "sync_id",
            "athlete_id",
            "requested_at",
            status.alias("status"),
            F.when(well_formed, start).alias("first_day"),
            F.when(well_formed, end).alias("end_day"),
        )
        .withColumns(
            {"window_start": midnight(start, zone), "window_end": midnight(end, zone)}
        )
        .withColumns(
            {
                "after_epoch": F.unix_seconds("window_start"),
                "before_epoch": F.unix_seconds("window_end"),
            }
        )
    )


def non_empty_windows(requests: DataFrame) -> DataFrame:
    """Return the resolved windows that span at least one day."""
    return resolve_windows(requests).filter(F.col("status") == "ok")


def in_slices(windows: DataFrame, days: Column) -> DataFrame:
    """Explode windows into slices of up to ``days`` days, with ``start_date`` and ``end_date``."""
    offsets = F.sequence(F.lit(0), F.datediff("end_day", "first_day") - 1, days)
    start = F.date_add("first_day", F.col("offset"))
    bounds = {
        "start_date": start,
        "end_date": F.least(F.date_add(start, days), "end_day"),
    }
    slices = windows.withColumn("offset", F.explode(offsets))
    return slices.withColumns(
        {name: day.cast("string") for name, day in bounds.items()}
    )


def split_requests(requests: DataFrame, days: int, now: datetime) -> DataFrame:
    """Split each request's window into new requests of at most ``days`` days.

    The slices of a long backfill are fetched in parallel, and the page limit applies per slice.
    Requests with an empty or malformed window pass through unchanged, so their runs are logged.
    """
    windows = non_empty_windows(requests)
    ranges = in_slices(windows, F.lit(days))
    return requests_from_ranges(ranges, now).unionByName(
        requests.join(windows, "sync_id", "left_anti")
    )
