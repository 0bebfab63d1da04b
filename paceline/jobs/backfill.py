"""Sync all athletes directly from the source's change log, which has no page limit."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import Period, utc_date
from paceline.ingest.batches import with_batch_metadata
from paceline.ingest.changes import fetched_by_runs, activities_in_period
from paceline.ingest.windows import LOOKBACK_DAYS, checked_date
from paceline.jobs.staging import BACKFILL_STAGING, expire_staging, stage
from paceline.jobs.table import TABLE, merge_into
from paceline.operators.joins import lookup
from paceline.operators.merge import get_latest_records
from paceline.sources.partitioning import MONTH, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

LOOKBACK_WRITES = "lookback_writes"
LOOKBACK_RUNS = "lookback_runs"

_LAST_RUN = "lookback.last_run"
_BY_RUN_MONTH = Partitioning("run_month", "run_at", MONTH)

logger = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, changes: DataFrame, start_date: str, end_date: str
) -> int:
    """Merge activities starting in the UTC range ``[start_date, end_date)``; return their count.

    Each id is fetched once, so the backfill is idempotent and safe to rerun after an interruption.
    Raises ``ValueError`` for a malformed date.
    """
    fetched = activities_in_period(
        changes, Period(checked_date(start_date), checked_date(end_date))
    )
    batch = with_batch_metadata(fetched.withColumn("created_at", F.current_timestamp()))
    with warehouse.update() as txn:
        expire_staging(txn, datetime.now(timezone.utc), [BACKFILL_STAGING])
        staged, row_count = stage(txn, BACKFILL_STAGING, batch)
        merge_into(txn, staged)
    return row_count


def run_lookback_syncs(
    warehouse: Warehouse,
    changes: DataFrame,
    run_times: Sequence[datetime],
    lookback_days: int = LOOKBACK_DAYS,
    runs_per_merge: int = 7,
) -> None:
    """Run the default sync for each run time, so overlapping windows capture late-arriving changes.

    Up to ``runs_per_merge`` consecutive runs share one source scan and merge, and are logged in
    the same transaction. Runs already logged with at least this lookback are skipped, so a restart
    resumes at the first unfinished run. Any other run before the last logged one raises
    ``ValueError``, since it would overwrite newer values; use ``backfill`` for its dates.
    """
    if any(run_time.tzinfo is None for run_time in run_times):
        raise ValueError("Run times need a time zone.")
    pending = sorted({run_time.astimezone(timezone.utc) for run_time in run_times})
    if last_run := warehouse.snapshot().progress.get(_LAST_RUN):
        is_completed = F.col("run_at").isin(pending) & (
            F.col("lookback_days") >= lookback_days
        )
        completed = (
            warehouse.read(LOOKBACK_RUNS)
            .filter(is_completed)
            .toArrow()["run_at"]
            .to_pylist()
        )
        pending = sorted(set(pending).difference(completed))
        if pending and pending[0] < datetime.fromisoformat(last_run):
            raise ValueError(
                f"The run of {pending[0]} is not recorded, but that of {last_run} is."
            )
    for offset in range(0, len(pending), runs_per_merge):
        _merge_runs(
            warehouse, changes, pending[offset : offset + runs_per_merge], lookback_days
        )


def _merge_runs(
    warehouse: Warehouse,
    changes: DataFrame,
    run_times: list[datetime],
    lookback_days: int,
) -> None:
    spark = warehouse.spark
    with warehouse.update() as txn, Scratch(spark) as scratch:
        fetched = scratch.hold(fetched_by_runs(changes, run_times, lookback_days))
        latest_records = get_latest_records(fetched, ["id"], ["run_at"])
        merge_into(txn, txn.append(LOOKBACK_WRITES, latest_records, _BY_RUN_MONTH))
        # Add a null-id placeholder row per run so runs that fetched nothing get a count of 0.
        runs = spark.range(1).select(F.explode(F.lit(run_times)).alias("run_at"))
        rows = fetched.unionByName(runs, allowMissingColumns=True)
        agg_exprs = F.count("id").alias("row_count"), F.lit(lookback_days).alias(
            "lookback_days"
        )
        txn.append(LOOKBACK_RUNS, rows.groupBy("run_at").agg(*agg_exprs), _BY_RUN_MONTH)
        txn.progress[_LAST_RUN] = run_times[-1].isoformat()
    logger.info("Finished %d runs, up to %s.", len(run_times), run_times[-1])


def table_with_sync_dates(warehouse: Warehouse) -> DataFrame:
    """Return the table with ``last_synced_on``, the date of each row's latest lookback write."""
    snapshot = warehouse.snapshot()
    last_synced_on = utc_date(F.max("run_at")).alias("last_synced_on")
    sync_dates = snapshot.read(LOOKBACK_WRITES).groupBy("id").agg(last_synced_on)
    return lookup(snapshot.read(TABLE), sync_dates, "id")
