"""Incrementally update the activities table and dashboard curves from a stream of raw pages.

Each page is validated independently of its sync run's outcome. There is no watermark because
pages may arrive arbitrarily late. Spark keeps every page key in state and the warehouse tracks
the latest merged record per id, so duplicates and stale late pages cannot change the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.dates import Period
from paceline.functions.distance import km
from paceline.ingest.pages import RECORD_ORDER, decode, once_each, explode_records
from paceline.jobs.parallel import run_concurrently
from paceline.jobs.table import MergeResult, rebuild_if_stale, mark_current, merge_into
from paceline.operators.merge import get_latest_records
from paceline.operators.sizes import compute_join_partition_count
from paceline.operators.totals import (
    apply_deltas,
    compute_deltas,
    metres_or_null,
    compute_totals,
)
from paceline.reports.calendar import filter_to_period
from paceline.reports.distance import year_to_date_sum
from paceline.schemas import ACTIVITY_COLUMNS, RAW_PAGES_SCHEMA
from paceline.sources.partitioning import (
    BY_FETCH_DAY,
    BY_FETCH_MONTH,
    YEAR,
    Partitioning,
)
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse
from paceline.streaming.sink import start_stream

REJECTED_PAGES = "refused_pages"
MERGED_RECORDS = "merged_records"
CURVES = "cumulative_curves"

# Both jobs (with and without curves) share a stream name, so either can resume from the other.
_STREAM_NAME = "activities"
_CURVE_KEY = ("athlete_id", "year")
_DAY_KEY = (*_CURVE_KEY, "day_of_year")
_BY_YEAR = Partitioning("curve_year", "year", YEAR)


def maintain_table(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of pages into the activities table and quarantine invalid pages."""
    return start_stream(
        _validate_pages(pages), warehouse, _STREAM_NAME, _merge_pages, every
    )


def maintain_table_and_curves(
    warehouse: Warehouse, pages: DataFrame, period: Period, every: str | None = None
) -> StreamingQuery:
    """Like ``maintain_table``, but also update the period's cumulative curves in every batch.

    Overwritten runs are subtracted from the daily totals and merged runs are added. Cumulative
    sums are recomputed only for the affected (athlete, year) pairs.
    """

    def select_runs(activities: DataFrame) -> DataFrame:
        date_columns = {"year": F.year("day"), "day_of_year": F.dayofyear("day")}
        return filter_to_period(activities, period).withColumns(date_columns)

    def build_curves(activities: DataFrame) -> DataFrame:
        return _with_cumulative_distance(
            compute_totals(select_runs(activities), _DAY_KEY)
        )

    def apply_batch(draft: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        rebuild_if_stale(draft, CURVES, _BY_YEAR, str(period), build_curves)
        result = _merge_pages(draft, batch, scratch)
        removed = select_runs(result.overwritten_rows())
        added = select_runs(result.merged_rows())
        deltas = scratch.hold(compute_deltas(removed, added, _DAY_KEY))
        affected = draft.locate(CURVES, deltas, *_CURVE_KEY)
        daily_totals = apply_deltas(
            affected.matching,
            deltas,
            _DAY_KEY,
            compute_join_partition_count(affected.rows, deltas),
        )
        draft.supersede(affected, _with_cumulative_distance(daily_totals), like=deltas)
        mark_current(draft, CURVES, str(period))

    with warehouse.update() as setup_txn:
        rebuild_if_stale(setup_txn, CURVES, _BY_YEAR, str(period), build_curves)
    return start_stream(
        _validate_pages(pages), warehouse, _STREAM_NAME, apply_batch, every
    )


def read_curves(warehouse: Warehouse) -> DataFrame:
    """Read each athlete's year-to-date kilometres for every day with a run."""
    return warehouse.read(CURVES).select(*_DAY_KEY, "cumulative_distance")


def _validate_pages(pages: DataFrame) -> DataFrame:
    """Decode and deduplicate pages. Only rejected pages get a ``reason`` and keep their body."""
    reason = F.coalesce("fault", F.when(F.col("has_mistyped"), "mistyped"))
    decoded = decode(pages).withColumn("reason", reason)
    return once_each(
        decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    )


def _merge_pages(draft: Transaction, batch: DataFrame, scratch: Scratch) -> MergeResult:
    """Upsert records newer than the last merged version of their id, and track the new versions."""
    pages = scratch.hold(batch)
    rejected = pages.filter("reason IS NOT NULL").select(
        *RAW_PAGES_SCHEMA.names, "reason"
    )
    records = explode_records(pages.filter("reason IS NULL")).select(
        *ACTIVITY_COLUMNS, *RECORD_ORDER
    )
    candidates = records.filter("id IS NOT NULL").withColumn("is_new", F.lit(True))

    version_columns = ["id", *RECORD_ORDER]
    draft.create(MERGED_RECORDS, records.select(*version_columns).schema, BY_FETCH_DAY)
    affected = draft.locate(MERGED_RECORDS, candidates, "id")
    candidates = candidates.unionByName(affected.matching, allowMissingColumns=True)
    null_id_rows = records.filter("id IS NULL").withColumn("is_new", F.lit(True))
    latest = scratch.hold(
        get_latest_records(candidates, ["id"], RECORD_ORDER).unionByName(null_id_rows)
    )
    versions = latest.filter("id IS NOT NULL").select(*version_columns)
    return run_concurrently(
        draft.spark,
        lambda: merge_into(draft, latest.filter("is_new")),
        lambda: draft.supersede(affected, versions, like=versions),
        lambda: draft.append(REJECTED_PAGES, rejected, BY_FETCH_MONTH),
    )[0]


def _with_cumulative_distance(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.withColumn(
        "cumulative_distance", km(year_to_date_sum(metres_or_null()))
    )
