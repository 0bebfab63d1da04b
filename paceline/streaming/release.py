"""Buffer streamed pages until their feed is complete, so that each sync is applied atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.ingest.feeds import (
    COMPLETE,
    MISSING_PAGE,
    feed_outcomes,
    feed_records,
    filter_to_page_limit,
)
from paceline.ingest.pages import PAGE_KEY, decode, once_each
from paceline.jobs.parallel import run_concurrently
from paceline.operators.joins import lookup
from paceline.schemas import ACTIVITY_COLUMNS
from paceline.sources.partitioning import BY_FETCH_MONTH, DAY, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse
from paceline.streaming.sink import start_stream

PENDING_PAGES = "held_pages"
RESOLVED_RUNS = "settled_runs"
RELEASED_RECORDS = "released_records"

RELEASED = "released"

_BY_COMPLETION_DAY = Partitioning("completed_on", "completed_at", DAY)


def start_feed_release_stream(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each valid run's records to ``released_records`` once all its pages have arrived.

    Feeds with a missing page are buffered indefinitely. Any other outcome is final: the run is
    recorded as released or with its failure reason, and its pages are removed from the buffer.
    """
    decoded = decode(filter_to_page_limit(pages)).drop("body")
    with warehouse.update() as setup_txn:
        setup_txn.create(PENDING_PAGES, decoded.schema, BY_FETCH_MONTH)
        resolved_runs = _get_resolved_runs(setup_txn.read(PENDING_PAGES))
        setup_txn.create(RESOLVED_RUNS, resolved_runs.schema, _BY_COMPLETION_DAY)
        released_records = _get_released_records(
            setup_txn.read(PENDING_PAGES), resolved_runs
        )
        setup_txn.create(RELEASED_RECORDS, released_records.schema, _BY_COMPLETION_DAY)
    return start_stream(decoded, warehouse, RELEASED_RECORDS, _apply_batch, every)


def read_released_runs(warehouse: Warehouse) -> DataFrame:
    """Read the sync runs whose records have been released."""
    released_runs = warehouse.read(RESOLVED_RUNS).filter(F.col("outcome") == RELEASED)
    return released_runs.selectExpr(
        "sync_id", "stop_page AS pages", "records", "completed_at"
    )


def _apply_batch(draft: Transaction, batch: DataFrame, scratch: Scratch) -> None:
    batch = scratch.hold(batch)
    buffered = draft.locate(PENDING_PAGES, batch, "sync_id")
    resolved_ids = draft.locate(RESOLVED_RUNS, batch, "sync_id").matching.select(
        "sync_id"
    )
    pages = once_each(
        buffered.matching.unionByName(
            lookup(batch, resolved_ids, "sync_id", "left_anti")
        )
    )
    pages = scratch.hold(pages)

    resolved_runs = draft.append(RESOLVED_RUNS, _get_resolved_runs(pages))
    pending_pages = pages.join(resolved_runs, "sync_id", "left_anti")
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            RELEASED_RECORDS, _get_released_records(pages, resolved_runs)
        ),
        lambda: draft.supersede(buffered, pending_pages),
    )


def _get_resolved_runs(pages: DataFrame) -> DataFrame:
    status = F.col("status")
    outcome = F.when(status != COMPLETE, status).when(F.col("has_mistyped"), "mistyped")
    return (
        feed_outcomes(pages)
        .filter(status != MISSING_PAGE)
        .select(
            "sync_id",
            F.col("closed_by").alias("athlete_id"),
            outcome.otherwise(RELEASED).alias("outcome"),
            "stop_page",
            "records",
            "completed_at",
        )
    )


def _get_released_records(pages: DataFrame, resolved_runs: DataFrame) -> DataFrame:
    released_runs = resolved_runs.filter(F.col("outcome") == RELEASED).drop(
        "outcome", "records"
    )
    records = feed_records(pages, released_runs)
    return records.select(*PAGE_KEY, "position", *ACTIVITY_COLUMNS, "completed_at")
