"""Datasets maintained from the upstream CDC stream of inserts, updates and deletes.

Each job stores the latest change per id, including deletes, and applies an incoming change only
if it is newer. Duplicate, late and out-of-order delivery therefore do not affect the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.dates import Period, local_date, week_start
from paceline.functions.distance import km
from paceline.ingest.changes import CHANGE_ORDER, last_changes
from paceline.jobs.parallel import run_concurrently
from paceline.jobs.weekly import WEEK_KEY
from paceline.operators.joins import SkewAwareJoiner
from paceline.operators.sizes import compute_join_partition_count
from paceline.operators.totals import (
    apply_deltas,
    compute_deltas,
    metres_or_null,
    compute_totals,
)
from paceline.reports.calendar import MONDAY, RUN
from paceline.schemas import ACTIVITY_COLUMNS, UPSTREAM_CHANGES_SCHEMA
from paceline.sources.partitioning import (
    BY_WEEK_MONTH,
    MONTH,
    TASK_COLUMN,
    Partitioning,
)
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse
from paceline.streaming.sink import start_stream

MIRROR = "upstream_mirror"
COUNTED_RUNS = "counted_runs"
LIVE_WEEKLY_TOTALS = "live_weekly_totals"

# Partition by change month, since recently changed activities are the most likely to change again.
_BY_CHANGE_MONTH = Partitioning("change_month", "changed_at", MONTH)


def maintain_mirror(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a replica of the source, including the late updates and deletes that syncs miss."""

    def apply_batch(txn: Transaction, batch: DataFrame, _: Scratch) -> None:
        affected = txn.locate(MIRROR, batch, "id")
        txn.rewrite(
            MIRROR, affected.partitions, _merge_latest_changes(affected.rows, batch)
        )

    with warehouse.update() as setup_txn:
        setup_txn.create(MIRROR, UPSTREAM_CHANGES_SCHEMA, _BY_CHANGE_MONTH)
    return start_stream(changes, warehouse, MIRROR, apply_batch, every)


def _merge_latest_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest existing or incoming change per id, repartitioned for writing.

    Full rows are shuffled only once, directly to their month's write tasks. Only ids and
    timestamps are shuffled by id, to emit a tombstone with the id's latest change time for each
    earlier month containing it. The tombstone supersedes the stale rows and is then filtered out.
    """
    spec = _BY_CHANGE_MONTH
    incoming = SkewAwareJoiner(batch, "id").thinned(last_changes)
    versions = existing.unionByName(incoming).filter("id IS NOT NULL")
    month = spec.label(versions)
    max_changed_at = F.max("changed_at").over(Window.partitionBy("id"))
    tombstones = (
        versions.select("id", "changed_at")
        .repartition(compute_join_partition_count(existing, batch), "id")
        .select(
            "id",
            month,
            max_changed_at.alias("changed_at"),
            F.lit(True).alias("is_notice"),
        )
        .filter(F.col(spec.name) != month)
    )
    candidates = versions.select("*", month).unionByName(
        tombstones, allowMissingColumns=True
    )
    latest = last_changes(
        spec.dealt(candidates, versions, "id"), within=[spec.name, TASK_COLUMN]
    )
    null_id_rows = existing.filter("id IS NULL").unionByName(
        last_changes(batch.filter("id IS NULL"))
    )
    current = latest.filter("is_notice IS NULL").drop("is_notice", spec.name)
    return current.unionByName(null_id_rows, allowMissingColumns=True)


def read_mirror(warehouse: Warehouse) -> DataFrame:
    """Read the non-deleted activities from the mirror, with their latest change time."""
    return (
        warehouse.read(MIRROR)
        .filter("NOT is_deleted")
        .select(*ACTIVITY_COLUMNS, "changed_at")
    )


def maintain_weekly_distance(
    warehouse: Warehouse,
    changes: DataFrame,
    period: Period,
    first_weekday: str = MONDAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a period's weekly run totals, retracting old values on update or delete."""
    is_eligible = (
        ~F.col("is_deleted") & (F.col("activity_type") == RUN) & period.holds()
    )
    week = week_start(local_date("start_date", period.zone), first_weekday)
    # Keep ineligible changes with a null week so that they still supersede older versions.
    versions = changes.select(
        "id",
        *CHANGE_ORDER,
        "athlete_id",
        F.when(is_eligible, week).alias("week"),
        F.when(is_eligible, F.col("distance")).alias("distance"),
    )
    has_week = F.col("week").isNotNull()

    def apply_batch(txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        affected_runs = txn.locate(COUNTED_RUNS, batch, "id")
        latest = scratch.hold(last_changes(affected_runs.matching.unionByName(batch)))

        def update_totals() -> None:
            removed = affected_runs.matching.filter(has_week)
            added = latest.filter(has_week)
            deltas = scratch.hold(compute_deltas(removed, added, WEEK_KEY))
            affected_weeks = txn.locate(LIVE_WEEKLY_TOTALS, deltas, *WEEK_KEY)
            txn.supersede(
                affected_weeks, apply_deltas(affected_weeks.matching, deltas, WEEK_KEY)
            )

        run_concurrently(
            txn.spark, update_totals, lambda: txn.supersede(affected_runs, latest)
        )

    config = f"{period}, {first_weekday}"
    with warehouse.update() as setup_txn:
        if (
            stored_config := setup_txn.progress.setdefault(LIVE_WEEKLY_TOTALS, config)
        ) != config:
            raise ValueError(
                f"The stored weeks were counted for {stored_config}, not for {config}."
            )
        setup_txn.create(COUNTED_RUNS, versions.schema, _BY_CHANGE_MONTH)
        setup_txn.create(
            LIVE_WEEKLY_TOTALS, compute_totals(versions, WEEK_KEY).schema, BY_WEEK_MONTH
        )
    return start_stream(versions, warehouse, LIVE_WEEKLY_TOTALS, apply_batch, every)


def read_weekly_distance(warehouse: Warehouse) -> DataFrame:
    """Read the weekly run counts and distances in kilometres."""
    weekly_distance = km(metres_or_null()).alias("weekly_distance")
    return warehouse.read(LIVE_WEEKLY_TOTALS).select(*WEEK_KEY, "runs", weekly_distance)
