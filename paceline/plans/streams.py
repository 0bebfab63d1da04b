"""Streaming jobs, each run to completion on tables replayed from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from paceline.jobs.table import TABLE
from paceline.plans.common import (
    DASHBOARD_CALENDAR,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from paceline.plans.common_sql import (
    ACTIVITY_COLUMNS_SQL,
    FEEDS_CTE,
    KM,
    LATEST_CHANGES_CTE,
    MERGED_CTE,
    RECORDS_CTE,
    build_local_runs_cte,
)
from paceline.plans.distance import CURVES_SQL
from paceline.schemas import TABLE_SCHEMAS
from paceline.sources.landing import replay_as_stream
from paceline.sources.tables import table_path
from paceline.streaming import activities, changes, monitoring, release

REPLAY_BATCHES = 3


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], REPLAY_BATCHES
    )


_STREAMED = f"""{RECORDS_CTE},
accepted AS (
    SELECT *, (fetched_at, sync_id, page, position) AS turn FROM records
    QUALIFY NOT bool_or(has_mistyped) OVER (PARTITION BY sync_id, page)
),
source AS (
    SELECT * FROM accepted QUALIFY id IS NULL OR turn = max(turn) OVER (PARTITION BY id)
),{MERGED_CTE}"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw page stream into the activities table and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    pages = _replay_table(spark, data_dir, "raw_pages")
    activities.maintain_table(warehouse, pages).awaitTermination()
    return warehouse.read(TABLE)


STREAM_UPSERT_SQL = f"WITH {_STREAMED} SELECT {ACTIVITY_COLUMNS_SQL} FROM merged"


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's cumulative curves from the raw page stream."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    pages = _replay_table(spark, data_dir, "raw_pages")
    activities.maintain_table_and_curves(
        warehouse, pages, DASHBOARD_CALENDAR.history
    ).awaitTermination()
    return activities.read_curves(warehouse)


STREAM_DASHBOARD_SQL = (
    f"WITH {_STREAMED}, {build_local_runs_cte('merged')} {CURVES_SQL}"
)


def stream_weekly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate this year's weekly running distance from the CDC stream."""
    warehouse = create_empty_warehouse(spark)
    change_stream = _replay_table(spark, data_dir, "upstream_changes")
    changes.maintain_weekly_distance(
        warehouse, change_stream, DASHBOARD_CALENDAR.this_year
    ).awaitTermination()
    return changes.read_weekly_distance(warehouse)


STREAM_WEEKLY_DISTANCE_SQL = f"""
WITH {LATEST_CHANGES_CTE}, {build_local_runs_cte("last_changes")}
SELECT athlete_id, week, count(*) AS runs, {KM} AS weekly_distance
FROM this_year WHERE NOT is_deleted GROUP BY ALL
"""


def stream_upstream_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the upstream source from the CDC stream and return the mirror table."""
    warehouse = create_empty_warehouse(spark)
    change_stream = _replay_table(spark, data_dir, "upstream_changes")
    changes.maintain_mirror(warehouse, change_stream).awaitTermination()
    return changes.read_mirror(warehouse)


STREAM_UPSTREAM_MIRROR_SQL = f"""
WITH {LATEST_CHANGES_CTE} SELECT {ACTIVITY_COLUMNS_SQL}, changed_at FROM last_changes WHERE NOT is_deleted
"""


def stream_feed_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync runs released once all their streamed pages arrived and passed validation."""
    warehouse = create_empty_warehouse(spark)
    pages = _replay_table(spark, data_dir, "raw_pages")
    release.start_feed_release_stream(warehouse, pages).awaitTermination()
    return release.read_released_runs(warehouse)


STREAM_FEED_RELEASE_SQL = f"""
WITH {FEEDS_CTE}
SELECT sync_id, stop_page AS pages, records, max(fetched_at) AS completed_at
FROM complete_feeds JOIN landed USING (sync_id)
WHERE page BETWEEN 1 AND stop_page AND NOT has_mistyped GROUP BY ALL
"""


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly API call, throttling and error counts from the raw response stream."""
    warehouse = create_empty_warehouse(spark)
    pages = _replay_table(spark, data_dir, "raw_pages")
    monitoring.start_api_health_stream(warehouse, pages).awaitTermination()
    return warehouse.read(monitoring.API_HEALTH)


STREAM_API_HEALTH_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS calls, count(*) FILTER (http_status = 200) AS ok,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status = 401) AS unauthorized,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    calls - ok - throttled - unauthorized - server_errors - timeouts AS other,
    CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM (SELECT DISTINCT * FROM raw_pages) GROUP BY hour_start
"""


def stream_sync_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the request and page streams to check if each sync run finished within ten minutes."""
    warehouse = create_empty_warehouse(spark)
    requests = _replay_table(spark, data_dir, "sync_requests")
    pages = _replay_table(spark, data_dir, "raw_pages")
    monitoring.start_run_status_stream(warehouse, requests, pages).awaitTermination()
    return warehouse.read(monitoring.RUN_STATUS).drop("requested_at")


STREAM_SYNC_TIMEOUTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT r.sync_id, r.athlete_id, count(page) AS pages_in_time,
    min(fetched_at) FILTER (record_count = 0) AS finished_at,
    CASE WHEN finished_at IS NOT NULL THEN 'finished' WHEN pages_in_time = 0 THEN 'silent'
        ELSE 'unfinished' END AS status
FROM sync_requests r LEFT JOIN landed p ON p.sync_id = r.sync_id
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 600 SECONDS
GROUP BY r.sync_id, r.athlete_id
"""
