"""Run a sync, then repair failed runs by refetching their missing data from the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.audits.syncs import retry_requests
from paceline.ingest.batches import with_batch_metadata
from paceline.ingest.changes import activities_in_ranges
from paceline.ingest.runs import RUN_ORDER
from paceline.jobs.staging import BACKFILL_STAGING, stage
from paceline.jobs.sync import RUN_LOG, sync_landed
from paceline.jobs.table import merge_into
from paceline.sources.partitioning import BY_REQUEST_MONTH
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Snapshot, Warehouse

REPAIRED_RUNS = "repaired_runs"


def sync_and_repair(
    warehouse: Warehouse, pages: DataFrame, requests: DataFrame, changes: DataFrame
) -> DataFrame:
    """Sync, then backfill the failed date ranges; return the table with each row's ``action``.

    The source's change log has no page limit, so ranges that exceeded it load in full. Each phase
    is committed with a record of the runs it processed, so a restart does only the remaining work.
    """
    sync_landed(warehouse, pages, requests)
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        run_log = log_after_repairs(txn)
        fetched = scratch.hold(activities_in_ranges(changes, retry_requests(run_log)))
        batch = with_batch_metadata(
            fetched.withColumn("created_at", F.current_timestamp())
        )
        merge_result = merge_into(txn, stage(txn, BACKFILL_STAGING, batch)[0])
        repaired = run_log.filter("outcome != 'ok'").select(*RUN_ORDER)
        txn.append(REPAIRED_RUNS, repaired, BY_REQUEST_MONTH)
    return merge_result.table()


def log_after_repairs(snapshot: Snapshot) -> DataFrame:
    """Return the run log with failed runs marked 'ok' if their dates have been refetched."""
    run_log = snapshot.read(RUN_LOG)
    if REPAIRED_RUNS not in snapshot.names:
        return run_log
    repaired = snapshot.read(REPAIRED_RUNS).select(
        "sync_id", F.lit("ok").alias("repair")
    )
    outcome = F.coalesce("repair", "outcome")
    return (
        run_log.join(repaired, "sync_id", "left")
        .withColumn("outcome", outcome)
        .drop("repair")
    )
