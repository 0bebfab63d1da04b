"""Stage fetched runs, expire old batches and quarantine rejected values."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.ingest.batches import (
    BATCH_LIFETIME,
    batch_lifetimes,
    is_live,
    with_batch_metadata,
)
from paceline.ingest.feeds import COMPLETE, decode_feeds, feed_outcomes, feed_records
from paceline.ingest.pages import read_records, rejected_values
from paceline.operators.joins import lookup
from paceline.operators.sizes import get_rows_per_task
from paceline.schemas import STAGED_ACTIVITIES_SCHEMA
from paceline.sources.partitioning import DAY, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse

STAGING = "staged_activities"
SYNC_STAGING = "sync_staging"
BACKFILL_STAGING = "backfill_staging"
STAGING_DATASETS = (STAGING, SYNC_STAGING, BACKFILL_STAGING)
REJECTED_VALUES = "rejected_values"

BY_CREATION_DAY = Partitioning("created_on", "created_at", DAY)

logger = logging.getLogger(__name__)


class StagingMismatchError(RuntimeError):
    """Raised when the row count read back from staging differs from the input row count."""


def stage(draft: Transaction, name: str, rows: DataFrame) -> tuple[DataFrame, int]:
    """Append rows to a staging dataset; return the rows read back and their verified count."""
    partition_sizes = BY_CREATION_DAY.sizes(rows)
    input_count = sum(partition_sizes.values())
    size_hint = (
        partition_sizes if input_count > get_rows_per_task(draft.spark) else None
    )
    staged = draft.append(name, rows, BY_CREATION_DAY, size_hint)
    staged_count = staged.count()
    logger.info("Sent %d rows to %s and read %d back.", input_count, name, staged_count)
    if input_count != staged_count:
        raise StagingMismatchError(
            f"{input_count} rows were sent to {name}, but it holds {staged_count} of them."
        )
    return staged, staged_count


def stage_runs(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Stage each new, complete run that has no type errors, and return all staged runs.

    A batch takes its athlete and creation time from the feed's final page. Batches are partitioned
    by day, since a directory per batch would create millions of small files.
    """
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        if STAGING in txn.names:
            staged_sync_ids = txn.read(STAGING).select("sync_id").distinct()
            pages = lookup(pages, staged_sync_ids, "sync_id", "left_anti")
        decoded_pages = scratch.hold(decode_feeds(pages))
        valid_runs = (
            feed_outcomes(decoded_pages)
            .filter((F.col("status") == COMPLETE) & ~F.col("has_mistyped"))
            .withColumnsRenamed({"closed_by": "athlete_id", "closed_at": "created_at"})
            .select("sync_id", "stop_page", "athlete_id", "created_at")
        )
        records = feed_records(decoded_pages, valid_runs).select(
            "sync_id", *STAGED_ACTIVITIES_SCHEMA.names
        )
        stage(txn, STAGING, with_batch_metadata(records))
    return (
        txn.read(STAGING)
        .groupBy("sync_id", "athlete_id", "batch_label", "expires_at")
        .agg(F.count("*").alias("row_count"))
    )


def read_batch(
    warehouse: Warehouse,
    sync_id: int,
    name: str = STAGING,
    batch_label: str | None = None,
) -> DataFrame:
    """Read one run's staged rows. Passing ``batch_label`` prunes the scan to that day's partition."""
    partitions = [int(batch_label[:8])] if batch_label else None
    return (
        warehouse.snapshot().read(name, partitions).filter(F.col("sync_id") == sync_id)
    )


def expire_staging(
    draft: Transaction, now: datetime, names: Sequence[str] = STAGING_DATASETS
) -> None:
    """Drop expired batches.

    Partitions before the cutoff are dropped without a scan; at most one per dataset is rewritten.
    """
    cutoff_day = BY_CREATION_DAY.label_of(now.astimezone(timezone.utc) - BATCH_LIFETIME)
    for name in set(names).intersection(draft.names):
        draft.drop(name, [day for day in draft.folders(name) if day < cutoff_day])
        cutoff_partition = draft.read(name, [cutoff_day])
        if not cutoff_partition.filter(~is_live(now)).isEmpty():
            unexpired = cutoff_partition.filter(is_live(now))
            draft.rewrite(name, [cutoff_day], unexpired, like=unexpired)


def apply_retention(
    warehouse: Warehouse, now: datetime, names: Sequence[str] = STAGING_DATASETS
) -> dict[str, DataFrame]:
    """Drop expired batches and return each staging dataset's batch list from before the cleanup."""
    with warehouse.update() as txn:
        staged_by_dataset = {
            name: txn.read(name) for name in names if name in txn.names
        }
        expire_staging(txn, now, names)
    return {
        name: batch_lifetimes(staged, now) for name, staged in staged_by_dataset.items()
    }


def quarantine_rejects(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite ``rejected_values`` with the values in these pages that fail type validation."""
    with warehouse.update() as txn:
        return txn.replace(REJECTED_VALUES, rejected_values(read_records(pages)))
