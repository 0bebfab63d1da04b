"""Merge batches from syncs that were interrupted after staging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.ingest.batches import (
    batch_key,
    batch_lifetimes,
    is_live,
    get_latest_batches,
)
from paceline.jobs.table import TABLE, merge_into
from paceline.operators.joins import SizeAwareJoiner, lookup
from paceline.operators.merge import (
    find_ambiguous_ids,
    find_merge_conflicts,
    collapse_batches,
)
from paceline.schemas import MERGED_COLUMNS
from paceline.sources.partitioning import MONTH, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

BATCH_LOG = "recovered_batches"
MERGE_CONFLICTS = "merge_conflicts"

BATCH_ORDER = ("created_at", "athlete_id", "sync_id")

_BY_CREATION_MONTH = Partitioning("creation_month", "created_at", MONTH)


def recover_batches(
    warehouse: Warehouse, staged: DataFrame, now: datetime
) -> DataFrame:
    """Merge unexpired batches as if applied sequentially, oldest first, and return the batch log.

    Each batch is logged as 'merged', 'failed' or 'expired', with ``sync_id`` 0 if ``staged`` lacks
    that column. The log is committed atomically with the table, and logged batches are skipped.
    """
    if "sync_id" not in staged.columns:
        staged = staged.withColumn("sync_id", F.lit(0).cast("long"))
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        if BATCH_LOG in txn.names:
            processed_batches = txn.read(BATCH_LOG).select(*BATCH_ORDER)
            staged = scratch.hold(
                lookup(staged, processed_batches, BATCH_ORDER, "left_anti")
            )
        unexpired = staged.filter(is_live(now))
        conflicts = find_merge_conflicts(
            txn.read(TABLE), unexpired, BATCH_ORDER, scratch
        )
        rejected_batches = conflicts.select(*BATCH_ORDER).distinct()
        accepted = lookup(unexpired, rejected_batches, BATCH_ORDER, "left_anti")
        merge_into(
            txn, scratch.hold(collapse_batches(accepted, BATCH_ORDER, MERGED_COLUMNS))
        )

        outcome = F.when(~F.col("is_live"), "expired").when(F.col("refused"), "failed")
        batch_log = (
            batch_lifetimes(staged, now)
            .join(
                rejected_batches.withColumn("refused", F.lit(True)),
                list(BATCH_ORDER),
                "left",
            )
            .select(
                *batch_key(staged),
                "row_count",
                outcome.otherwise("merged").alias("outcome")
            )
        )
        return txn.append(BATCH_LOG, batch_log, _BY_CREATION_MONTH)


def merge_latest_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Merge each athlete's latest batch in one step; return the table with each row's ``action``.

    A whole batch is rejected if it contains an id that exists in the table and is duplicated among
    the selected batches. The ``merge_conflicts`` dataset gets one row per such batch and id.
    """
    key_cols = batch_key(staged)
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        source = scratch.hold(get_latest_batches(staged))
        ambiguous_ids = scratch.hold(find_ambiguous_ids(txn.read(TABLE), source))
        conflicting_rows = SizeAwareJoiner(source, "id").lookup(
            ambiguous_ids, "left_semi"
        )
        conflicts = txn.replace(
            MERGE_CONFLICTS, conflicting_rows.select(*key_cols, "id").distinct()
        )
        accepted = SizeAwareJoiner(source, key_cols).lookup(
            conflicts.select(*key_cols).distinct(), "left_anti"
        )
        return merge_into(txn, scratch.hold(accepted)).table()
