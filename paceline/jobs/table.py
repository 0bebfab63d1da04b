"""Create and update the warehouse's activities table, which all sync jobs share."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.merge import upsert
from paceline.schemas import ACTIVITIES_SCHEMA, ACTIVITY_COLUMNS
from paceline.sources.partitioning import MONTH, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, AffectedPartitions, Warehouse

TABLE = "activities"
BY_START_MONTH = Partitioning("start_month", "start_date", MONTH)


def create_table(warehouse: Warehouse, activities: DataFrame | None = None) -> None:
    """Create the typed table, partitioned by UTC start month, optionally loading ``activities``."""
    with warehouse.update() as txn:
        if activities is None:
            txn.create(TABLE, ACTIVITIES_SCHEMA, BY_START_MONTH)
        elif TABLE in txn.names:
            raise ValueError(f"The warehouse already has a dataset named {TABLE}.")
        else:
            typed = activities.to(ACTIVITIES_SCHEMA)
            txn.replace(TABLE, typed, BY_START_MONTH, like=typed)


@dataclass(frozen=True)
class MergeResult:
    """The partitions affected by a merge, before (``stored``) and after (``written``) the write."""

    draft: Transaction
    stored: AffectedPartitions
    written: DataFrame

    def overwritten_rows(self) -> DataFrame:
        return self.stored.matching

    def merged_rows(self) -> DataFrame:
        return self.written.filter("action != 'kept'")

    def table(self) -> DataFrame:
        """Return the full merged table with each row's ``action``: kept, updated or inserted."""
        unaffected_partitions = (
            self.draft.folders(self.stored.name).keys() - self.stored.partitions
        )
        unchanged = self.draft.read(self.stored.name, unaffected_partitions).withColumn(
            "action", F.lit("kept")
        )
        return unchanged.unionByName(self.written)


def merge_into(
    txn: Transaction, source: DataFrame, dataset: str = TABLE
) -> MergeResult:
    """Upsert materialized source rows into the table.

    An update can move an activity between partitions, so the partitions of both the source rows
    and the matching target rows are rewritten. All other partitions are left untouched.
    """
    source = source.select(*ACTIVITY_COLUMNS)
    affected = txn.locate(dataset, source, "id")
    if not affected.partitions:
        return MergeResult(
            txn, affected, affected.rows.withColumn("action", F.lit("kept"))
        )
    merged = upsert(affected.rows, source)
    size_hint = affected.rows.select(*ACTIVITY_COLUMNS).union(source)
    written = txn.rewrite(
        dataset, affected.partitions, merged, notes=["action"], like=size_hint
    )
    return MergeResult(txn, affected, written)


def rebuild_if_stale(
    txn: Transaction,
    report_name: str,
    by: Partitioning,
    report_config: str,
    build_report: Callable[[DataFrame], DataFrame],
) -> None:
    """Rebuild a materialized report from the full table unless it is up to date.

    An incrementally maintained report becomes stale when another job changes the table, or when
    its ``report_config``, such as its date range, changes.
    """
    if txn.progress.get(report_name) != _report_version(txn, report_config):
        with Scratch(txn.spark) as scratch:
            report = scratch.hold(build_report(txn.read(TABLE)))
            txn.replace(report_name, report, by, like=report)
        mark_current(txn, report_name, report_config)


def mark_current(txn: Transaction, report_name: str, report_config: str) -> None:
    """Record that a materialized report is up to date with the current table revision."""
    txn.progress[report_name] = _report_version(txn, report_config)


def _report_version(txn: Transaction, report_config: str) -> dict:
    return {"table_revision": txn.revision(TABLE), "rules": report_config}
