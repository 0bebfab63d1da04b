"""Audit queries for the activities table, upstream source, syncs and feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from paceline.audits import payloads, sizing, syncs, table, upstream
from paceline.jobs.sync import DRY_RUN_LOG, dry_run
from paceline.plans.common import (
    DASHBOARD_CALENDAR,
    REPORT_DATE,
    read_activities,
    create_seeded_warehouse,
)
from paceline.plans.common_sql import (
    FAILED_DAYS_CTE,
    FEEDS_CTE,
    KM,
    LATEST_CHANGES_CTE,
    LOCAL_RUNS_CTE,
    RECORDS_CTE,
    VALUE_COLUMNS_SQL,
    WINDOWS_CTE,
    build_local_runs_cte,
)
from paceline.reports.calendar import HISTORY_START
from paceline.sources.tables import read_pages, read_table


def activity_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per athlete that reports silently drop, double-count or misreport."""
    return table.quality_audit(read_activities(spark, data_dir), REPORT_DATE)


ACTIVITY_QUALITY_AUDIT_SQL = """
SELECT athlete_id, count(*) AS total_rows, count(*) - count(id) AS null_id,
    count(*) - count(start_date) AS null_start, count(*) - count(distance) AS null_distance,
    count(*) - count(activity_type) AS null_type, count(id) - count(DISTINCT id) AS surplus_id_rows,
    count(*) FILTER (start_date >= TIMESTAMPTZ '2025-07-02 00:00:00Z') AS future_start,
    count(*) FILTER (distance < 0) AS negative_distance,
    count(*) FILTER (moving_time > elapsed_time) AS moving_over_elapsed,
    count(*) FILTER (activity_type <> 'Run'
        AND regexp_full_match(activity_type, ' *[Rr][Uu][Nn] *')) AS near_run_type
FROM activities GROUP BY ALL
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlap in time and the excess distance they add to the totals."""
    return table.overlapping_runs(read_activities(spark, data_dir))


OVERLAPPING_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, epoch_us(start_date) * 0.000001 AS begins, begins + elapsed_time AS ends
    FROM activities WHERE activity_type = 'Run' AND start_date IS NOT NULL AND elapsed_time > 0
),
reached AS (
    SELECT *, max(ends) OVER (PARTITION BY athlete_id ORDER BY start_date
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS reach
    FROM runs
),
grouped AS (
    SELECT *, max(start_date) FILTER (reach IS NULL OR begins >= reach)
        OVER (PARTITION BY athlete_id ORDER BY start_date) AS group_start
    FROM reached
)
SELECT athlete_id, group_start, CAST(max(ends) - min(begins) AS DOUBLE) AS span_seconds,
    count(*) AS runs, {KM} AS summed_km, CAST(max(distance) AS DOUBLE) / 1000 AS longest_km,
    CAST(sum(distance) - max(distance) AS DOUBLE) / 1000 AS excess_km
FROM grouped GROUP BY ALL HAVING count(*) > 1
"""


def implausible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs faster than 1.5 times the athlete's median speed."""
    return table.implausible_runs(read_activities(spark, data_dir))


IMPLAUSIBLE_RUNS_SQL = """
SELECT athlete_id, id, start_date, distance,
    CAST(distance AS DOUBLE) / CAST(moving_time AS DOUBLE) AS speed,
    median(speed) OVER (PARTITION BY athlete_id) AS median_speed
FROM activities WHERE activity_type = 'Run' AND distance > 0 AND moving_time > 0
QUALIFY speed > 1.5 * median_speed
"""

_PROBLEMS = f"""{LATEST_CHANGES_CTE},
stored AS (
    SELECT id, min(athlete_id) AS least_athlete, count(*) AS copies,
        list(DISTINCT row(athlete_id, {VALUE_COLUMNS_SQL})) AS contents
    FROM activities WHERE id IS NOT NULL GROUP BY id
),
problems AS (
    SELECT *, CASE
        WHEN change_id IS NULL THEN 'unknown_upstream'
        WHEN is_deleted THEN IF(copies > 0, 'deleted_upstream', NULL)
        WHEN copies IS NULL THEN 'missing'
        WHEN contents IS DISTINCT FROM [row(athlete_id, {VALUE_COLUMNS_SQL})] THEN 'stale' END AS problem
    FROM last_changes FULL JOIN stored USING (id) WHERE problem IS NOT NULL
)"""


def upstream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that are missing, stale, deleted upstream or unknown to the source."""
    changes_df = read_table(spark, data_dir, "upstream_changes")
    return upstream.reconcile(read_activities(spark, data_dir), changes_df)


UPSTREAM_RECONCILIATION_SQL = f"""
WITH {_PROBLEMS}
SELECT id, coalesce(athlete_id, least_athlete) AS athlete_id, problem,
    coalesce(copies, 0) AS stored_rows, changed_at
FROM problems
"""


def source_distance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the km difference between each athlete's dashboard and source totals by cause."""
    changes_df = read_table(spark, data_dir, "upstream_changes")
    return upstream.distance_gap(
        read_activities(spark, data_dir), changes_df, DASHBOARD_CALENDAR
    )


SOURCE_DISTANCE_GAP_SQL = f"""
WITH {_PROBLEMS}, {LOCAL_RUNS_CTE}, {build_local_runs_cte("last_changes", "source_")},
metres AS (
    SELECT signed.athlete_id, sum(excess) FILTER (is_stored) AS table_km,
        -sum(excess) FILTER (NOT is_stored) AS source_km,
        sum(excess) FILTER (problem = 'missing') AS missing_km,
        sum(excess) FILTER (problem = 'stale') AS stale_km,
        sum(excess) FILTER (problem = 'deleted_upstream') AS deleted_upstream_km,
        sum(excess) FILTER (problem = 'unknown_upstream' OR id IS NULL) AS unknown_upstream_km,
        sum(excess) FILTER (problem IS NULL AND id IS NOT NULL) AS repeated_km
    FROM (
        SELECT id, athlete_id, distance AS excess, true AS is_stored FROM this_year
        UNION ALL SELECT id, athlete_id, -distance, false FROM source_this_year WHERE NOT is_deleted
    ) signed LEFT JOIN problems USING (id) GROUP BY ALL
)
SELECT athlete_id, CAST(coalesce(COLUMNS('_km$'), 0) AS DOUBLE) / 1000 FROM metres
"""


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill per athlete to repair missing or stale activities."""
    changes_df = read_table(spark, data_dir, "upstream_changes")
    return upstream.backfill_requests(read_activities(spark, data_dir), changes_df)


BACKFILL_REQUEST_PLAN_SQL = f"""
WITH {_PROBLEMS},
needed AS (
    SELECT athlete_id, problem, CAST(timezone('UTC', start_date) AS DATE) AS day,
        day - CAST(dense_rank() OVER (PARTITION BY athlete_id ORDER BY day) AS INTEGER) AS anchor
    FROM problems WHERE problem IN ('missing', 'stale') AND start_date IS NOT NULL
)
SELECT athlete_id, CAST(min(day) AS VARCHAR) AS start_date,
    CAST(max(day) + 1 AS VARCHAR) AS end_date,
    count(*) FILTER (problem = 'missing') AS missing, count(*) FILTER (problem = 'stale') AS stale
FROM needed GROUP BY athlete_id, anchor
"""


def change_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sync request that could fetch each upload or edit, and its latency."""
    changes_df = read_table(spark, data_dir, "upstream_changes")
    return upstream.sync_delays(
        changes_df, read_table(spark, data_dir, "sync_requests")
    )


CHANGE_PICKUP_DELAY_SQL = f"""
WITH {WINDOWS_CTE}
SELECT change_id, id, c.athlete_id, sync_id,
    (epoch_us(requested_at) - epoch_us(changed_at)) // 1000000 AS delay_seconds
FROM upstream_changes c
LEFT JOIN windows w ON w.athlete_id = c.athlete_id AND requested_at >= changed_at
    AND timezone('UTC', start_date) >= first_day AND timezone('UTC', start_date) < end_day
WHERE NOT is_deleted
    AND changed_at >= (SELECT min(requested_at) FROM sync_requests WHERE athlete_id = c.athlete_id)
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY requested_at, sync_id) = 1
"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of uploads and edits a daily sync captures with a 1-30 day lookback."""
    return upstream.lookback_coverage(read_table(spark, data_dir, "upstream_changes"))


LOOKBACK_COVERAGE_SQL = """
WITH changes AS (
    SELECT *, CAST(timezone('UTC', changed_at) AS DATE) + 1
            - CAST(timezone('UTC', start_date) AS DATE) AS age,
        IF(row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1,
            'upload', 'edit') AS kind
    FROM (SELECT DISTINCT * FROM upstream_changes)
)
SELECT kind, lookback_days, count(*) AS changes,
    count(*) FILTER (age BETWEEN 0 AND lookback_days) AS caught, caught / count(*) AS caught_share
FROM (SELECT *, CAST(unnest(range(1, 31)) AS INTEGER) AS lookback_days FROM changes)
WHERE NOT is_deleted AND start_date IS NOT NULL GROUP BY kind, lookback_days
"""


def reupload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that are re-uploads of the same activity and count the stored IDs per group."""
    changes_df = read_table(spark, data_dir, "upstream_changes")
    return upstream.reupload_groups(changes_df, read_activities(spark, data_dir))


REUPLOAD_GROUPS_SQL = """
WITH RECURSIVE versions AS (
    SELECT DISTINCT id, athlete_id, start_date, elapsed_time FROM upstream_changes
    WHERE NOT is_deleted AND start_date IS NOT NULL AND elapsed_time > 0
),
matches AS (
    SELECT id, min(id) OVER (PARTITION BY athlete_id, start_date, elapsed_time) AS other
    FROM versions QUALIFY id <> other
),
links AS (SELECT id, other FROM matches UNION SELECT other, id FROM matches),
reach(id, origin) AS (
    SELECT id, id FROM links
    UNION SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other
),
members AS (
    SELECT id, min(origin) AS group_id,
        id IN (SELECT id FROM activities WHERE id IS NOT NULL) AS is_stored
    FROM reach GROUP BY id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, is_stored,
    count(*) FILTER (is_stored) OVER (PARTITION BY group_id) AS stored_ids
FROM members
"""


def sync_window_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and page requests per sync window, flagging windows over the limit."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    return sizing.window_sizes(requests_df, read_activities(spark, data_dir))


SYNC_WINDOW_SIZING_SQL = f"""
WITH {WINDOWS_CTE}
SELECT sync_id, w.athlete_id, count(start_date) AS stored_rows,
    (stored_rows + 99) // 100 + 1 AS page_calls, stored_rows > 9900 AS over_limit
FROM windows w LEFT JOIN activities a ON a.athlete_id = w.athlete_id
    AND timezone('UTC', start_date) >= first_day AND timezone('UTC', start_date) < end_day
GROUP BY sync_id, w.athlete_id
"""


def backfill_slice_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect each athlete's history until every slice fits the per-page or per-feed row limit."""
    end_date = REPORT_DATE + timedelta(days=1)
    return sizing.plan_backfill_slices(
        read_activities(spark, data_dir), HISTORY_START, end_date
    )


BACKFILL_SLICE_PLAN_SQL = """
WITH RECURSIVE slices(athlete_id, row_limit, slice_start, slice_end, days) AS (
    SELECT athlete_id, unnest([100, 9900]), DATE '2020-01-01', DATE '2025-07-02',
        list_filter(list(CAST(timezone('UTC', start_date) AS DATE)),
            lambda day: day >= '2020-01-01' AND day < '2025-07-02')
    FROM activities GROUP BY athlete_id
    UNION ALL
    SELECT athlete_id, row_limit, low, high,
        list_filter(days, lambda day: day >= low AND day < high)
    FROM (
        SELECT *, slice_start + CAST((slice_end - slice_start) // 2 AS INTEGER) AS middle,
            unnest([slice_start, middle]) AS low, unnest([middle, slice_end]) AS high
        FROM slices WHERE len(days) > row_limit AND slice_end - slice_start > 1
    )
)
SELECT * EXCLUDE (days), len(days) AS row_count, len(days) > row_limit AS over_limit
FROM slices WHERE len(days) <= row_limit OR slice_end - slice_start = 1
"""


def sync_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges covered by each athlete's complete syncs and the gaps between them."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    return syncs.coverage_gaps(requests_df, read_pages(spark, data_dir))


SYNC_COVERAGE_GAPS_SQL = f"""
WITH {WINDOWS_CTE}, {FEEDS_CTE},
covered AS (
    SELECT * FROM windows SEMI JOIN complete_feeds USING (sync_id) WHERE first_day < end_day
),
openings AS (
    SELECT DISTINCT athlete_id, first_day AS span_start FROM covered own
    WHERE NOT EXISTS (FROM covered WHERE athlete_id = own.athlete_id
        AND first_day < own.first_day AND end_day >= own.first_day)
)
SELECT c.athlete_id, span_start, max(end_day) AS span_end, count(*) AS runs,
    CAST(lead(span_start) OVER (PARTITION BY c.athlete_id ORDER BY span_start) - span_end
        AS INTEGER) AS gap_days
FROM covered c ASOF JOIN openings o ON o.athlete_id = c.athlete_id AND first_day >= span_start
GROUP BY c.athlete_id, span_start
"""


def sync_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to retry because the latest sync that requested them failed."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    warehouse = create_seeded_warehouse(spark, data_dir)
    dry_run(warehouse, read_pages(spark, data_dir), requests_df)
    return syncs.retry_requests(warehouse.read(DRY_RUN_LOG))


SYNC_RETRY_PLAN_SQL = f"""
WITH RECURSIVE {FAILED_DAYS_CTE},
ranges AS (
    SELECT *, day - CAST(rank() OVER (PARTITION BY athlete_id ORDER BY day) AS INTEGER) AS anchor
    FROM failed_days
),
slices AS (
    SELECT athlete_id, anchor, day, max(requested_at) OVER w AS last_failed_at,
        (day - min(day) OVER w)
            // min(IF(failure = 'overflow', (end_day - first_day + 1) // 2, NULL)) OVER w AS slice
    FROM ranges WINDOW w AS (PARTITION BY athlete_id, anchor)
)
SELECT athlete_id, CAST(min(day) AS VARCHAR) AS start_date,
    CAST(max(day) + 1 AS VARCHAR) AS end_date, last_failed_at
FROM slices GROUP BY athlete_id, anchor, slice, last_failed_at
"""


def feed_window_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched records per sync that start inside and outside its requested window."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    return syncs.window_adherence(requests_df, read_pages(spark, data_dir))


FEED_WINDOW_ADHERENCE_SQL = f"""
WITH {WINDOWS_CTE}, {RECORDS_CTE}
SELECT sync_id, athlete_id, count(*) FILTER (day >= first_day AND day < end_day) AS inside,
    count(*) FILTER (day < first_day) AS too_early, count(*) FILTER (day >= end_day) AS too_late,
    count(*) FILTER (day IS NULL) AS undated
FROM (SELECT sync_id, CAST(timezone('UTC', start_date) AS DATE) AS day FROM records)
JOIN windows USING (sync_id) GROUP BY ALL
"""


def sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each athlete's failed syncs and flag sync gaps that exceed the lookback window."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    return syncs.freshness(requests_df, read_pages(spark, data_dir))


SYNC_FRESHNESS_SQL = f"""
WITH {FEEDS_CTE},
runs AS (
    SELECT athlete_id, requested_at, status IS NULL AS failed,
        max(requested_at) FILTER (NOT failed) OVER (PARTITION BY athlete_id) AS last_complete_at,
        CAST(timezone('UTC', max(requested_at) OVER ()) AS DATE) AS today
    FROM sync_requests LEFT JOIN complete_feeds USING (sync_id)
)
SELECT athlete_id, count(*) AS runs, count(*) FILTER (failed) AS failed_runs, last_complete_at,
    count(*) FILTER (failed AND coalesce(requested_at > last_complete_at, true)) AS failures_since,
    coalesce(today - CAST(timezone('UTC', last_complete_at) AS DATE) > 3, true) AS needs_backfill
FROM runs GROUP BY athlete_id, last_complete_at, today
"""


def vanished_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored activities missing from the latest complete sync covering their start date."""
    requests_df = read_table(spark, data_dir, "sync_requests")
    pages_df = read_pages(spark, data_dir)
    return syncs.vanished_activities(
        read_activities(spark, data_dir), requests_df, pages_df
    )


VANISHED_ACTIVITIES_SQL = f"""
WITH {WINDOWS_CTE}, {FEEDS_CTE},
expected AS (
    SELECT athlete_id, id, start_date, sync_id, requested_at
    FROM activities JOIN windows USING (athlete_id) SEMI JOIN complete_feeds USING (sync_id)
    WHERE id IS NOT NULL
        AND timezone('UTC', start_date) >= first_day AND timezone('UTC', start_date) < end_day
    QUALIFY row_number() OVER (PARTITION BY athlete_id, id, start_date
        ORDER BY requested_at DESC, sync_id DESC) = 1
)
SELECT * FROM expected ANTI JOIN feed_records USING (sync_id, id)
"""


def activity_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every synced version of each activity with its validity interval (SCD Type 2)."""
    return payloads.version_history(read_pages(spark, data_dir))


ACTIVITY_VERSION_HISTORY_SQL = f"""
WITH {RECORDS_CTE},
sightings AS (
    SELECT *, row_number() OVER in_order AS turn,
        row({VALUE_COLUMNS_SQL}) IS DISTINCT FROM lag(row({VALUE_COLUMNS_SQL})) OVER in_order AS is_new
    FROM records WHERE id IS NOT NULL AND NOT has_mistyped
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, sync_id, page, position)
),
numbered AS (
    SELECT *, CAST(count_if(is_new) OVER (PARTITION BY id ORDER BY turn) AS INTEGER) AS version
    FROM sightings
)
SELECT id, version, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS sightings, {VALUE_COLUMNS_SQL}
FROM numbered GROUP BY id, version, {VALUE_COLUMNS_SQL}
"""


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in feed records: value types, frequency and first/last seen times."""
    return payloads.key_profile(read_pages(spark, data_dir))


PAYLOAD_KEY_PROFILE_SQL = f"""
WITH {RECORDS_CTE},
entries AS (
    SELECT fetched_at, unnest(json_keys(element)) AS key_name,
        unnest(json_type(element, '$.*')) AS json_kind
    FROM records
)
SELECT key_name,
    CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END AS value_kind,
    count(*) AS records, count(*) / (SELECT count(*) FROM records) AS record_share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    key_name IN ('id', 'start_date', 'distance', 'elapsed_time', 'moving_time',
        'total_elevation_gain', 'type') AS is_loaded
FROM entries GROUP BY key_name, value_kind
"""


def approx_resync_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fetched record counts with approximate distinct activities, daily and cumulative."""
    return payloads.resync_redundancy(read_pages(spark, data_dir))
