"""Jobs that merge into the activities table, each run on a temporary copy of the table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from paceline.ingest.changes import activities_changed_since
from paceline.jobs.backfill import backfill, run_lookback_syncs, table_with_sync_dates
from paceline.jobs.rebuild import load_archive, deduplicate_table
from paceline.jobs.recovery import merge_latest_batches, recover_batches
from paceline.jobs.repair import sync_and_repair
from paceline.jobs.sync import (
    RUN_ERRORS,
    dry_run,
    staged_run_lifetimes,
    sync_and_compare_pace,
    sync_from_api,
    sync_landed,
)
from paceline.jobs.table import TABLE, create_table
from paceline.jobs.weekly import merge_and_restate
from paceline.jobs.widen import NewColumn, add_columns
from paceline.jobs.yearly import merge_by_year, split_by_year
from paceline.plans.common import (
    DASHBOARD_CALENDAR,
    REPORT_TIME,
    create_empty_warehouse,
    read_activities,
    create_seeded_warehouse,
)
from paceline.plans.common_sql import (
    ACTIVITY_COLUMNS_SQL,
    FAILED_DAYS_CTE,
    KM,
    LATEST_CHANGES_CTE,
    LOCAL_RUNS_CTE,
    MERGED_CTE,
    SEQUENTIAL_MERGE_CTE,
    RECORDS_CTE,
    SYNCED_CTE,
    build_local_runs_cte,
    cast_number_sql,
)
from paceline.sources.feed import RecordedTransport, Transport
from paceline.sources.landing import write_archive
from paceline.sources.scratch import Scratch
from paceline.sources.tables import read_pages, read_table
from paceline.sources.warehouse import Warehouse

BACKFILL_DATES = ("2023-01-01", "2023-05-01")
RECENT_CHANGES_FROM = date(2025, 6, 1)

ADDED_COLUMNS = (
    NewColumn("activity_name", "name", "string"),
    NewColumn("is_private", "private", "boolean"),
    NewColumn("mean_pulse", "mean_pulse", "number"),
    NewColumn("effort", "effort", "number"),
)

# Noon on each of the seven days ending on the report date.
LOOKBACK_RUN_TIMES = [
    REPORT_TIME + timedelta(days=day_offset, hours=12) for day_offset in range(-6, 1)
]

_RECENTLY_MERGED = f"""{LATEST_CHANGES_CTE},
source AS (
    SELECT * FROM last_changes
    WHERE NOT is_deleted AND changed_at >= TIMESTAMPTZ '2025-06-01 00:00:00Z'
),{MERGED_CTE}"""


def _create_synced_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, data_dir)
    requests = read_table(spark, data_dir, "sync_requests")
    sync_landed(warehouse, read_pages(spark, data_dir), requests)
    return warehouse


def sync_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every request from its raw pages and return the activities table."""
    return _create_synced_warehouse(spark, data_dir).read(TABLE)


SYNC_ACTIVITIES_SQL = (
    f"WITH RECURSIVE {SYNCED_CTE} SELECT {ACTIVITY_COLUMNS_SQL} FROM merged"
)


def sync_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return each run's outcome with matched and inserted record counts."""
    requests = read_table(spark, data_dir, "sync_requests")
    return dry_run(
        create_seeded_warehouse(spark, data_dir), read_pages(spark, data_dir), requests
    )


SYNC_RUN_LOG_SQL = f"""
WITH RECURSIVE {SYNCED_CTE},
additions AS (
    SELECT turn, count(*) AS added FROM accepted ANTI JOIN activities USING (id)
    WHERE is_first GROUP BY turn
),
log AS (
    SELECT sync_id, athlete_id, records AS total, coalesce(added, 0) AS added,
        coalesce(failure, IF(turn IN (FROM refused), 'merge_conflict', 'ok')) AS outcome
    FROM checked LEFT JOIN additions USING (turn)
)
SELECT sync_id, athlete_id, outcome, IF(outcome = 'ok', total, NULL) AS records,
    IF(outcome = 'ok', total - added, NULL) AS matched, IF(outcome = 'ok', added, NULL) AS inserted
FROM log
"""


def sync_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync and report the argument, page, value or ID that caused each failure."""
    return (
        _create_synced_warehouse(spark, data_dir).read(RUN_ERRORS).drop("requested_at")
    )


# The failure report without raw values, whose serialization SQL cannot reproduce.
FAILURE_CAUSES_SQL = f"""
WITH RECURSIVE {SYNCED_CTE},
failed AS (SELECT sync_id, athlete_id, failure AS reason FROM checked),
stopped AS (
    SELECT failed.*, CAST(IF(reason = 'overflow', NULL, coalesce(stop_page, 1)) AS INTEGER) AS page
    FROM failed LEFT JOIN stops USING (sync_id) WHERE reason NOT IN ('bad_dates', 'mistyped')
)
SELECT stopped.*, http_status FROM stopped LEFT JOIN landed USING (sync_id, page)
UNION ALL BY NAME
SELECT failed.*, page, position, unnest(rejected_keys) AS field
FROM failed JOIN feed_records USING (sync_id) WHERE reason = 'mistyped'
UNION ALL BY NAME
SELECT sync_id, athlete_id, 'bad_dates' AS reason, field
FROM sync_requests UNPIVOT (text FOR field IN (start_date, end_date))
WHERE text <> '' AND (TRY_CAST(text AS DATE) IS NULL OR text LIKE '0000%'
    OR NOT regexp_full_match(text, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?'))
UNION ALL BY NAME
SELECT sync_id, checked.athlete_id, 'merge_conflict' AS reason, id AS conflict_id
FROM checked JOIN batch_rows USING (turn)
WHERE id IN (SELECT id FROM activities UNION SELECT id FROM accepted a WHERE a.turn < checked.turn)
GROUP BY ALL HAVING count(*) > 1
"""


def sync_staging_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync and report when later runs purged each staged batch and how many rows remain."""
    return staged_run_lifetimes(_create_synced_warehouse(spark, data_dir))


SYNC_STAGING_EXPIRY_SQL = f"""
WITH RECURSIVE {SYNCED_CTE},
batches AS (
    SELECT sync_id, checked.athlete_id, turn NOT IN (FROM refused) AS merged, records AS row_count,
        fetched_at + INTERVAL 72 HOURS AS expires_at, greatest(expires_at, requested_at) AS due
    FROM checked JOIN sync_requests USING (sync_id) JOIN stops USING (sync_id)
    JOIN landed USING (sync_id) WHERE failure IS NULL AND records > 0 AND page = stop_page
)
SELECT batches.* EXCLUDE (due), requested_at AS dropped_at,
    IF(requested_at IS NULL, row_count, 0) AS rows_left
FROM batches ASOF LEFT JOIN sync_requests ON due <= requested_at
"""


def failed_sync_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, refetch the dates that failed runs left unloaded, and return the table."""
    requests = read_table(spark, data_dir, "sync_requests")
    changes = read_table(spark, data_dir, "upstream_changes")
    warehouse = create_seeded_warehouse(spark, data_dir)
    return sync_and_repair(warehouse, read_pages(spark, data_dir), requests, changes)


FAILED_SYNC_REPAIR_SQL = f"""
WITH RECURSIVE {FAILED_DAYS_CTE}, {LATEST_CHANGES_CTE},
fetched AS (
    SELECT * FROM (SELECT *, CAST(timezone('UTC', start_date) AS DATE) AS day FROM last_changes)
    SEMI JOIN failed_days USING (athlete_id, day) WHERE NOT is_deleted
)
SELECT {ACTIVITY_COLUMNS_SQL}, 'kept' AS action FROM merged ANTI JOIN fetched USING (id)
UNION ALL SELECT {ACTIVITY_COLUMNS_SQL}, 'updated' FROM fetched JOIN (SELECT id FROM merged) USING (id)
UNION ALL SELECT {ACTIVITY_COLUMNS_SQL}, 'inserted' FROM fetched ANTI JOIN merged USING (id)
"""


def live_api_sync(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Fetch every request through a transport, sync the responses, and return the table.

    Pass an ``HttpTransport`` to call the live API. By default, responses are replayed from the
    raw pages in the data directory.
    """
    transport = transport or RecordedTransport(read_table(spark, data_dir, "raw_pages"))
    warehouse = create_seeded_warehouse(spark, data_dir)
    sync_from_api(warehouse, read_table(spark, data_dir, "sync_requests"), transport)
    return warehouse.read(TABLE)


LIVE_API_SYNC_SQL = SYNC_ACTIVITIES_SQL


def sync_then_goal_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's year-to-date total before and after a sync, with the updated pace."""
    requests = read_table(spark, data_dir, "sync_requests")
    warehouse = create_seeded_warehouse(spark, data_dir)
    return sync_and_compare_pace(
        warehouse, read_pages(spark, data_dir), requests, DASHBOARD_CALENDAR
    )


SYNC_THEN_GOAL_PACE_SQL = f"""
WITH RECURSIVE {SYNCED_CTE}, {LOCAL_RUNS_CTE}, {build_local_runs_cte("merged", "new_")}
SELECT *, km_after * 365 / 182 AS eoy_pace_km, (2000 - km_after) / 183 AS daily_needed_kms
FROM (SELECT athlete_id, {KM} AS km_before FROM this_year GROUP BY ALL)
FULL JOIN (SELECT athlete_id, {KM} AS km_after FROM new_this_year GROUP BY ALL) USING (athlete_id)
"""


def sync_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January to April 2023 for all athletes and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    backfill(
        warehouse, read_table(spark, data_dir, "upstream_changes"), *BACKFILL_DATES
    )
    return warehouse.read(TABLE)


SYNC_BACKFILL_SQL = f"""
WITH {LATEST_CHANGES_CTE},
source AS (
    SELECT * FROM last_changes
    WHERE NOT is_deleted AND start_date >= TIMESTAMPTZ '2023-01-01 00:00:00Z'
        AND start_date < TIMESTAMPTZ '2023-05-01 00:00:00Z'
),{MERGED_CTE}
SELECT {ACTIVITY_COLUMNS_SQL} FROM merged
"""


def sync_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync daily for a week with a three-day lookback and return rows with their last sync date."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    changes = read_table(spark, data_dir, "upstream_changes")
    run_lookback_syncs(warehouse, changes, LOOKBACK_RUN_TIMES)
    return table_with_sync_dates(warehouse)


SYNC_LOOKBACK_SQL = f"""
WITH seen AS (
    SELECT * FROM (
        SELECT *, DATE '2025-06-25' + CAST(unnest(range(7)) AS INTEGER) AS run_on
        FROM upstream_changes
    )
    WHERE timezone('UTC', changed_at) <= run_on + INTERVAL 12 HOURS
    QUALIFY row_number() OVER (PARTITION BY id, run_on ORDER BY changed_at DESC, change_id DESC) = 1
),
source AS (
    SELECT * FROM seen
    WHERE NOT is_deleted AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN run_on - 3 AND run_on
    QUALIFY run_on = max(run_on) OVER (PARTITION BY id)
),{MERGED_CTE}
SELECT {ACTIVITY_COLUMNS_SQL}, run_on AS last_synced_on
FROM merged LEFT JOIN (SELECT id, run_on FROM source) USING (id)
"""


def table_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw pages as JSON files and load a new table from the archive."""
    archive_path = Scratch(spark).new_path()
    write_archive(read_pages(spark, data_dir), archive_path)
    warehouse = create_empty_warehouse(spark)
    create_table(warehouse)
    return load_archive(warehouse, archive_path)


TABLE_LOAD_FROM_FILES_SQL = f"""
WITH {RECORDS_CTE}
SELECT {ACTIVITY_COLUMNS_SQL} FROM records WHERE id IS NOT NULL AND NOT has_mistyped
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, sync_id, page, position) DESC) = 1
"""


def staging_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the unexpired staged batches in their original order and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    recover_batches(
        warehouse, read_table(spark, data_dir, "staged_activities"), REPORT_TIME
    )
    return warehouse.read(TABLE)


STAGING_RECOVERY_SQL = f"""
WITH RECURSIVE batch_rows AS (
    SELECT dense_rank() OVER (ORDER BY created_at, athlete_id) AS turn, {ACTIVITY_COLUMNS_SQL}
    FROM staged_activities WHERE created_at > TIMESTAMPTZ '2025-06-28 00:00:00Z'
),{SEQUENTIAL_MERGE_CTE}
SELECT {ACTIVITY_COLUMNS_SQL} FROM merged
"""


def upsert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each athlete's latest staged batch and return all rows with their merge action."""
    staged = read_table(spark, data_dir, "staged_activities")
    return merge_latest_batches(create_seeded_warehouse(spark, data_dir), staged)


UPSERT_ACTIVITIES_SQL = f"""
WITH newest AS (
    SELECT * FROM staged_activities
    QUALIFY created_at = max(created_at) OVER (PARTITION BY athlete_id)
),
conflicts AS (
    SELECT athlete_id FROM newest SEMI JOIN activities USING (id)
    QUALIFY count(*) OVER (PARTITION BY id) > 1
),
source AS (SELECT * FROM newest ANTI JOIN conflicts USING (athlete_id)),{MERGED_CTE}
SELECT * FROM merged
"""


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the table by year, upsert changes since June, and return per-partition stats."""
    warehouse = create_empty_warehouse(spark)
    split_by_year(warehouse, read_activities(spark, data_dir))
    changes = read_table(spark, data_dir, "upstream_changes")
    return merge_by_year(
        warehouse, activities_changed_since(changes, RECENT_CHANGES_FROM)
    )


_START_YEAR = (
    "CAST(coalesce(year(timezone('UTC', start_date)), 0) AS INTEGER) AS start_year"
)

PARTITIONED_UPSERT_SQL = f"""
WITH {_RECENTLY_MERGED},
touched_years AS (
    SELECT {_START_YEAR} FROM source
    UNION SELECT {_START_YEAR} FROM activities SEMI JOIN source USING (id)
)
SELECT start_year, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after, sum(distance) FILTER (is_after) AS distance_after,
    start_year IN (FROM touched_years) AS touched
FROM (
    SELECT {_START_YEAR}, distance, false AS is_after FROM activities
    UNION ALL SELECT {_START_YEAR}, distance, true FROM merged
)
GROUP BY start_year
"""


def weekly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes since June, refresh the stored weekly totals, and list restated weeks."""
    source = activities_changed_since(
        read_table(spark, data_dir, "upstream_changes"), RECENT_CHANGES_FROM
    )
    return merge_and_restate(
        create_seeded_warehouse(spark, data_dir), source, DASHBOARD_CALENDAR
    )


WEEKLY_INCREMENTAL_REFRESH_SQL = f"""
WITH {_RECENTLY_MERGED}, {LOCAL_RUNS_CTE}, {build_local_runs_cte("merged", "new_")},
earlier AS (SELECT athlete_id, week, sum(distance) AS metres FROM history GROUP BY ALL),
later AS (SELECT athlete_id, week, sum(distance) AS metres FROM new_history GROUP BY ALL)
SELECT athlete_id, week,
    CASE WHEN earlier.week IS NULL THEN 'added' WHEN later.week IS NULL THEN 'removed'
        WHEN earlier.metres IS DISTINCT FROM later.metres THEN 'changed' END AS change,
    CAST(earlier.metres AS DOUBLE) / 1000 AS km_before,
    CAST(later.metres AS DOUBLE) / 1000 AS km_after
FROM earlier FULL JOIN later USING (athlete_id, week) WHERE change IS NOT NULL
"""


def table_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add name, privacy, pulse and effort columns to the table, backfilled from the raw pages."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return add_columns(warehouse, read_pages(spark, data_dir), ADDED_COLUMNS)


TABLE_ADD_COLUMNS_SQL = f"""
WITH {RECORDS_CTE},
last_records AS (
    SELECT id, arg_max(element, (fetched_at, sync_id, page, position)) AS element
    FROM records GROUP BY id
)
SELECT activities.*,
    IF(json_type(element, 'name') = 'VARCHAR', element ->> 'name', NULL) AS activity_name,
    IF(json_type(element, 'private') = 'BOOLEAN', (element ->> 'private') = 'true', NULL)
        AS is_private,
    {cast_number_sql("mean_pulse")}, {cast_number_sql("effort")}
FROM activities LEFT JOIN last_records USING (id)
"""


def table_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows and flag IDs that still have conflicting values."""
    return deduplicate_table(create_seeded_warehouse(spark, data_dir))


TABLE_DEDUPLICATION_SQL = f"""
SELECT {ACTIVITY_COLUMNS_SQL}, count(*) AS copies, count(id) OVER (PARTITION BY id) > 1 AS id_conflict
FROM activities GROUP BY {ACTIVITY_COLUMNS_SQL}
"""
