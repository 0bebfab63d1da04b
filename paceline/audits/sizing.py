"""Estimate sync sizes in advance from each athlete's daily count of stored activities."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions.dates import Period, utc_date
from paceline.functions.distance import sum_or_zero
from paceline.ingest.windows import resolve_windows
from paceline.operators.joins import lookup
from paceline.sources.paging import MAX_PAGES, PAGE_SIZE

# Rows in a single page, and in the largest feed that leaves room for the terminating empty page.
ROW_LIMITS = (PAGE_SIZE, (MAX_PAGES - 1) * PAGE_SIZE)


def window_sizes(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """Count the stored rows in each request's window and the API calls needed to fetch them.

    Each count is the athlete's cumulative count at the window's end minus that at its start, so
    the cost is independent of window width and overlap.
    """
    boundaries = (
        resolve_windows(requests)
        .filter(F.col("status") != "malformed")
        .selectExpr(
            "sync_id",
            "athlete_id",
            "stack(2, first_day, -1, end_day, 1) AS (day, sign)",
        )
    )
    activity_days = activities.filter(F.col("start_date").isNotNull()).select(
        "athlete_id", utc_date("start_date").alias("day"), F.lit(True).alias("is_row")
    )
    preceding_days = (
        Window.partitionBy("athlete_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = (
        activity_days.unionByName(
            boundaries.select("athlete_id", "day", F.lit(False).alias("is_row"))
        )
        .groupBy("athlete_id", "day")
        .agg(
            F.count_if("is_row").alias("rows"),
            F.bool_or(~F.col("is_row")).alias("is_edge"),
        )
        .withColumn(
            "rows_before", F.coalesce(F.sum("rows").over(preceding_days), F.lit(0))
        )
        .filter("is_edge")
    )
    stored_rows = F.greatest(F.sum(F.col("sign") * F.col("rows_before")), F.lit(0))
    return (
        lookup(boundaries, cumulative_counts, ["athlete_id", "day"], "inner")
        .groupBy("sync_id", "athlete_id")
        .agg(stored_rows.alias("stored_rows"))
        .withColumn("page_calls", F.ceil(F.col("stored_rows") / PAGE_SIZE) + 1)
        .withColumn("over_limit", F.col("page_calls") > MAX_PAGES)
    )


def _slice_struct(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _midpoint(low: Column, high: Column) -> Column:
    return low + F.shiftright(high - low, 1)


def _enclosing_slices_by_day(spark: SparkSession, num_days: int) -> DataFrame:
    """For each day ``offset`` in a range, list the multi-day slices on its bisection path."""
    offset = F.col("offset")

    def append_enclosing_half(path: Column, _: Column) -> Column:
        low, high = (F.element_at(path, -1)[bound] for bound in ("low", "high"))
        mid = _midpoint(low, high)
        half = F.when(offset < mid, _slice_struct(low, mid)).otherwise(
            _slice_struct(mid, high)
        )
        return F.concat(path, F.array(half))

    steps = F.array_repeat(F.lit(0), num_days.bit_length())
    path = F.aggregate(
        steps, F.array(_slice_struct(F.lit(0), F.lit(num_days))), append_enclosing_half
    )
    return (
        spark.range(num_days, numPartitions=1)
        .select(F.col("id").cast("int").alias("offset"))
        .select(
            offset,
            F.filter(path, lambda bounds: bounds["high"] - bounds["low"] > 1).alias(
                "slices"
            ),
        )
    )


def plan_backfill_slices(
    activities: DataFrame,
    start: date,
    end: date,
    row_limits: Sequence[int] = ROW_LIMITS,
) -> DataFrame:
    """Bisect the UTC date range ``[start, end)`` per athlete and row limit until every slice fits.

    Split points do not depend on the data, and every ancestor of an oversized slice is also
    oversized, so all slices can be counted in one pass. The final slices are the halves of
    oversized slices that either fit or span a single day. A single day that still exceeds the
    limit is flagged as ``over_limit``.
    """
    num_days = (end - start).days
    if num_days < 1:
        raise ValueError("The range must hold at least one day.")
    in_range = Period(start, end).holds()
    daily_counts = (
        activities.filter(in_range)
        .groupBy(
            "athlete_id",
            F.datediff(utc_date("start_date"), F.lit(start)).alias("offset"),
        )
        .count()
        # Each athlete now has at most one row per day, so slices can be counted within a partition.
        .repartition("athlete_id")
    )
    low = F.col("low")
    high = F.col("high")
    row_count = F.col("row_count")
    mid = _midpoint(low, high)
    oversized_slices = (
        # The broadcast side has one row per day in the range, regardless of data volume.
        daily_counts.join(
            F.broadcast(_enclosing_slices_by_day(activities.sparkSession, num_days)),
            "offset",
        )
        .select("athlete_id", "offset", "count", F.inline_outer("slices"))
        .groupBy("athlete_id", "low", "high")
        .agg(
            F.sum("count").alias("parent_rows"),
            sum_or_zero(F.when(F.col("offset") < mid, F.col("count"))).alias(
                "first_rows"
            ),
        )
        .filter(F.col("parent_rows") > min(row_limits))
    )
    halves = F.array(
        _slice_struct(low, mid).withField("row_count", F.col("first_rows")),
        _slice_struct(mid, high).withField(
            "row_count", F.col("parent_rows") - F.col("first_rows")
        ),
    )
    root_slices = activities.groupBy("athlete_id").agg(
        F.lit(0).alias("low"),
        F.lit(num_days).alias("high"),
        F.count_if(in_range).alias("row_count"),
    )
    limit = F.col("row_limit")
    is_candidate = F.col("parent_rows").isNull() | (F.col("parent_rows") > limit)
    return (
        oversized_slices.select("athlete_id", "parent_rows", F.inline(halves))
        .unionByName(root_slices, allowMissingColumns=True)
        .withColumn("row_limit", F.explode(F.lit(list(row_limits))))
        .filter(is_candidate & ((row_count <= limit) | (high - low == 1)))
        .select(
            "athlete_id",
            limit,
            F.date_add(F.lit(start), low).alias("slice_start"),
            F.date_add(F.lit(start), high).alias("slice_end"),
            row_count,
            (row_count > limit).alias("over_limit"),
        )
    )
