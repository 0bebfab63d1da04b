"""Standalone sync steps: window resolution, pagination, decoding, quarantine and staging."""

from pyspark.sql import DataFrame, SparkSession

from paceline.ingest.batches import preview_merges
from paceline.ingest.feeds import feed_completeness
from paceline.ingest.pages import PAGE_KEY, read_records
from paceline.ingest.windows import resolve_windows
from paceline.jobs.staging import (
    BY_CREATION_DAY,
    STAGING,
    apply_retention,
    quarantine_rejects,
    stage_runs,
)
from paceline.plans.common import REPORT_TIME, create_empty_warehouse, read_activities
from paceline.plans.common_sql import (
    ACTIVITY_COLUMNS_SQL,
    FEEDS_CTE,
    RECORDS_CTE,
    VALUE_COLUMNS_SQL,
    WINDOWS_CTE,
)
from paceline.schemas import ACTIVITY_COLUMNS
from paceline.sources.feed import RecordedTransport, read_feeds
from paceline.sources.tables import read_pages, read_table


def sync_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sync request's time window and the epoch bounds sent to the API."""
    windows = resolve_windows(read_table(spark, data_dir, "sync_requests"))
    return windows.drop("requested_at", "first_day", "end_day")


_EPOCHS = """CAST(epoch(first_day) AS BIGINT) AS after_epoch,
    CAST(epoch(end_day) AS BIGINT) AS before_epoch"""

SYNC_WINDOWS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT sync_id, athlete_id,
    CASE WHEN first_day < end_day THEN 'ok' WHEN first_day >= end_day THEN 'empty'
        ELSE 'malformed' END AS status,
    to_timestamp(epoch(first_day)) AS window_start, to_timestamp(epoch(end_day)) AS window_end,
    {_EPOCHS}
FROM sync_requests LEFT JOIN windows USING (sync_id, athlete_id)
"""


def paginated_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paginated API calls for each sync request, replaying responses from raw pages."""
    windows = resolve_windows(read_table(spark, data_dir, "sync_requests"))
    transport = RecordedTransport(read_table(spark, data_dir, "raw_pages"))
    return read_feeds(windows, transport).drop("fetched_at")


PAGINATED_SOURCE_SQL = f"""
WITH {WINDOWS_CTE}, {FEEDS_CTE},
calls AS (
    SELECT windows.*,
        CAST(unnest(generate_series(1, IF(status = 'overflow', 100, coalesce(stop_page, 1))))
            AS INTEGER) AS page
    FROM windows LEFT JOIN feeds USING (sync_id)
)
SELECT sync_id, page, calls.athlete_id, {_EPOCHS}, http_status, body,
    CAST(record_count AS INTEGER) AS record_count
FROM calls LEFT JOIN landed USING (sync_id, page)
"""


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed reached its empty final page, and the failure reason if not."""
    return feed_completeness(read_pages(spark, data_dir))


PAGE_COMPLETENESS_SQL = (
    f"WITH {FEEDS_CTE} SELECT sync_id, status, stop_page, records FROM feeds"
)


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records in the raw pages into typed activity rows."""
    records = read_records(read_pages(spark, data_dir))
    return records.select(*PAGE_KEY, "position", *ACTIVITY_COLUMNS, "has_mistyped")


DECODE_PAGES_SQL = f"""
WITH {RECORDS_CTE} SELECT sync_id, page, position, {ACTIVITY_COLUMNS_SQL}, has_mistyped FROM records
"""


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the values that fail type validation."""
    return quarantine_rejects(
        create_empty_warehouse(spark), read_pages(spark, data_dir)
    )


# Omits raw_value because JSON readers serialize the same number or object differently.
REJECTED_FIELDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT sync_id, page, position, unnest(rejected_keys) AS field, athlete_id FROM records
"""


def stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each complete, well-typed sync run with a label and expiry, and return row counts."""
    return stage_runs(create_empty_warehouse(spark), read_pages(spark, data_dir))


STAGE_BATCHES_SQL = f"""
WITH {FEEDS_CTE}
SELECT sync_id, athlete_id, strftime(timezone('UTC', fetched_at), '%Y%m%d%H%M%S%f') AS batch_label,
    fetched_at + INTERVAL 72 HOURS AS expires_at, records AS row_count
FROM complete_feeds JOIN landed USING (sync_id)
WHERE page = stop_page AND records > 0 AND NOT has_mistyped
"""


def staging_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-day staging retention policy and list all batches with their expiry."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.update() as transaction:
        transaction.append(
            STAGING, read_table(spark, data_dir, "staged_activities"), BY_CREATION_DAY
        )
    return apply_retention(warehouse, REPORT_TIME)[STAGING]


STAGING_RETENTION_SQL = """
SELECT athlete_id, created_at, created_at + INTERVAL 72 HOURS AS expires_at,
    expires_at > TIMESTAMPTZ '2025-07-01 00:00:00Z' AS is_live, count(*) AS row_count
FROM staged_activities GROUP BY athlete_id, created_at
"""


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each staged batch's insert and update counts, and whether its merge would fail."""
    staged = read_table(spark, data_dir, "staged_activities")
    return preview_merges(staged, read_activities(spark, data_dir))


MERGE_PREVIEW_SQL = f"""
WITH stored AS (SELECT id, row(athlete_id, {VALUE_COLUMNS_SQL}) AS content FROM activities),
checked AS (
    SELECT athlete_id, created_at, id,
        count(*) OVER (PARTITION BY athlete_id, created_at, id) AS copies,
        EXISTS (FROM stored WHERE stored.id = staged.id) AS matches,
        EXISTS (FROM stored WHERE stored.id = staged.id
            AND stored.content IS DISTINCT FROM staged.content) AS differs
    FROM (SELECT *, row(athlete_id, {VALUE_COLUMNS_SQL}) AS content FROM staged_activities) staged
)
SELECT athlete_id, created_at, count(*) AS staged_rows, count(*) FILTER (NOT matches) AS inserts,
    count(*) FILTER (id IS NULL) AS null_ids, count(*) FILTER (differs) AS updates,
    count(*) FILTER (matches AND NOT differs) AS unchanged,
    count(DISTINCT id) FILTER (matches AND copies > 1) AS conflict_ids,
    conflict_ids > 0 AS would_fail
FROM checked GROUP BY athlete_id, created_at
"""
