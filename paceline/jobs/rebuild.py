"""Jobs that rewrite an entire dataset: archive load, deduplication and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.audits.table import distinct_rows
from paceline.ingest.pages import PAGE_KEY, RECORD_ORDER, decode, explode_records
from paceline.jobs.parallel import run_concurrently
from paceline.jobs.table import BY_START_MONTH, TABLE
from paceline.operators.merge import get_latest_records
from paceline.schemas import ACTIVITY_COLUMNS, RAW_PAGES_SCHEMA
from paceline.sources.landing import CORRUPT_RECORD_COLUMN, read_archive
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Warehouse

UNUSABLE_PAGES = "unusable_pages"
QUARANTINED_RECORDS = "set_aside_records"


def load_archive(warehouse: Warehouse, archive_path: str) -> DataFrame:
    """Overwrite the table with the latest record per id from an archive, and read it back.

    Unusable pages, and records with a mistyped value or a missing id, are quarantined in separate
    datasets, each with its ``reason``.
    """
    corrupt_record = F.col(CORRUPT_RECORD_COLUMN)
    reason = F.when(corrupt_record.isNotNull(), CORRUPT_RECORD_COLUMN).otherwise(
        F.col("fault")
    )
    pages = (
        decode(read_archive(warehouse.spark, archive_path))
        .withColumn("reason", reason)
        .withColumn(
            "body",
            F.when(F.col("reason").isNotNull(), F.coalesce(corrupt_record, "body")),
        )
        .dropDuplicates([*PAGE_KEY, CORRUPT_RECORD_COLUMN])
    )
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        pages = scratch.hold(pages)
        records = explode_records(pages.filter("reason IS NULL")).withColumn(
            "reason",
            F.when(F.col("has_mistyped"), "mistyped").when(
                F.col("id").isNull(), "no_id"
            ),
        )
        unusable_pages = pages.filter("reason IS NOT NULL").select(
            *RAW_PAGES_SCHEMA.names, "reason"
        )
        quarantined_records = records.filter("reason IS NOT NULL").drop("has_mistyped")
        valid_records = records.filter("reason IS NULL").select(
            *ACTIVITY_COLUMNS, *RECORD_ORDER
        )
        latest_records = get_latest_records(valid_records, ["id"], RECORD_ORDER).select(
            *ACTIVITY_COLUMNS
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(UNUSABLE_PAGES, unusable_pages),
            lambda: txn.replace(QUARANTINED_RECORDS, quarantined_records),
            lambda: txn.replace(TABLE, latest_records, BY_START_MONTH),
        )
    return txn.read(TABLE)


def deduplicate_table(warehouse: Warehouse) -> DataFrame:
    """Remove exact duplicates and return the remaining rows with ``copies`` and ``id_conflict``.

    Differing rows that share an id are all kept, since the table does not record which is newer.
    """
    with warehouse.update() as txn:
        deduplicated = distinct_rows(txn.read(TABLE))
        return txn.rewrite(
            TABLE, txn.folders(TABLE), deduplicated, notes=["copies", "id_conflict"]
        )


def compact(warehouse: Warehouse, dataset: str = TABLE) -> None:
    """Compact each partition into one directory of evenly sized files without changing the data."""
    with warehouse.update() as txn:
        txn.compact(dataset, txn.folders(dataset))
