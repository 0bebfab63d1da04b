"""Common table expressions (CTEs) shared by the reference SQL queries."""

VALUE_COLUMNS_SQL = "start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type"
ACTIVITY_COLUMNS_SQL = f"id, athlete_id, {VALUE_COLUMNS_SQL}"

KM = "CAST(sum(distance) AS DOUBLE) / 1000"
KM_OR_ZERO = "CAST(coalesce(sum(distance), 0) AS DOUBLE) / 1000"


def build_local_runs_cte(table: str = "activities", prefix: str = "") -> str:
    """Build CTEs that add Pacific day and week, then filter to runs: all, since 2020, 2025 YTD."""
    return f"""
{prefix}dated AS (
    SELECT *, CAST(timezone('US/Pacific', start_date) AS DATE) AS day,
           CAST(date_trunc('week', day) AS DATE) AS week
    FROM {table}
),
{prefix}runs AS (SELECT * FROM {prefix}dated WHERE activity_type = 'Run'),
{prefix}history AS (SELECT * FROM {prefix}runs WHERE day >= '2020-01-01' AND day < '2025-07-01'),
{prefix}this_year AS (SELECT * FROM {prefix}history WHERE day >= '2025-01-01')"""


LOCAL_RUNS_CTE = build_local_runs_cte()

UTC_RUNS_CTE = """
utc_runs AS (
    SELECT *, CAST(timezone('UTC', start_date) AS DATE) AS day
    FROM activities WHERE activity_type = 'Run'
)"""

LATEST_CHANGES_CTE = """
last_changes AS (
    SELECT * FROM upstream_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

# The activities table after upserting the rows from `source`.
MERGED_CTE = f"""
merged AS (
    SELECT {ACTIVITY_COLUMNS_SQL}, 'kept' AS action FROM activities ANTI JOIN source USING (id)
    UNION ALL
    SELECT {ACTIVITY_COLUMNS_SQL}, 'updated' FROM source JOIN (SELECT id FROM activities) USING (id)
    UNION ALL
    SELECT {ACTIVITY_COLUMNS_SQL}, 'inserted' FROM source ANTI JOIN activities USING (id)
)"""


def _window_bound_sql(column: str, default_offset_days: int) -> str:
    return f"""CASE
            WHEN coalesce({column}, '') = ''
                THEN CAST(timezone('UTC', requested_at) AS DATE) + ({default_offset_days})
            WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                AND {column} NOT LIKE '0000%' THEN TRY_CAST({column} AS DATE) END"""


# Sync requests whose window bounds resolve to valid dates.
WINDOWS_CTE = f"""
windows AS (
    SELECT sync_id, athlete_id, requested_at,
        {_window_bound_sql("start_date", -3)} AS first_day,
        {_window_bound_sql("end_date", 1)} AS end_day
    FROM sync_requests WHERE first_day IS NOT NULL AND end_day IS NOT NULL
)"""

_LANDED_CTE = """
landed AS (
    SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'bad_body'
            WHEN json_type(body) <> 'ARRAY' THEN 'bad_body'
            WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'bad_body' END AS fault,
        CASE WHEN fault IS NULL THEN json_extract(body, '$[*]') END AS elements,
        len(elements) AS record_count
    FROM (SELECT DISTINCT * FROM raw_pages)
)"""

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)
_CAST_RULES = {
    "id": ("-?[0-9]+", "BIGINT"),
    "start_date": (_TIMESTAMP_PATTERN, "TIMESTAMPTZ"),
    "distance": (_NUMBER_PATTERN, "DECIMAL(38, 9)"),
    "elapsed_time": (_NUMBER_PATTERN, "DECIMAL(38, 9)"),
    "moving_time": (_NUMBER_PATTERN, "DECIMAL(38, 9)"),
    "total_elevation_gain": (_NUMBER_PATTERN, "DECIMAL(38, 9)"),
}


def _cast_field_sql(key: str, pattern: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(element ->> '{key}', '{pattern}') "
        f"THEN TRY_CAST(element ->> '{key}' AS {sql_type}) END AS {key}"
    )


def cast_number_sql(key: str) -> str:
    """Build SQL that casts a JSON field of ``element`` using the same rule as ``distance``."""
    return _cast_field_sql(key, *_CAST_RULES["distance"])


_TYPED_VALUES = ",\n".join(
    _cast_field_sql(key, *rule) for key, rule in _CAST_RULES.items()
)
_REJECTED_KEYS = ", ".join(
    f"CASE WHEN {key} IS NULL AND (element ->> '{key}') IS NOT NULL THEN '{key}' END"
    for key in _CAST_RULES
)

# Deduplicated pages with their error status, and typed records parsed from the valid pages.
RECORDS_CTE = f"""{_LANDED_CTE},
records AS (
    SELECT *, {_TYPED_VALUES},
        element ->> 'type' AS activity_type,
        list_distinct([{_REJECTED_KEYS}]) AS rejected_keys,
        len(rejected_keys) > 0 AS has_mistyped
    FROM (
        SELECT sync_id, page, athlete_id, fetched_at, unnest(elements) AS element,
            CAST(generate_subscripts(elements, 1) AS INTEGER) AS position
        FROM landed
    )
)"""

# Extends RECORDS_CTE with each feed's final status and the records read before pagination stopped.
FEEDS_CTE = f"""{RECORDS_CTE},
stops AS (
    SELECT sync_id, min(page) AS stop_page, arg_min(status, page) AS status
    FROM (
        SELECT sync_id, page, CASE
            WHEN fetched_at IS NULL THEN 'missing_page'
            WHEN record_count = 0 THEN 'complete' ELSE fault END AS status
        FROM (SELECT sync_id, unnest(range(1, 101)) AS page FROM landed GROUP BY sync_id)
        LEFT JOIN landed USING (sync_id, page)
    )
    WHERE status IS NOT NULL GROUP BY sync_id
),
feed_records AS (
    SELECT records.* FROM records LEFT JOIN stops USING (sync_id)
    WHERE page >= 1 AND page < coalesce(stop_page, 101)
),
feeds AS (
    SELECT sync_id, coalesce(status, 'overflow') AS status, CAST(stop_page AS INTEGER) AS stop_page,
        count(position) AS records, coalesce(bool_or(has_mistyped), false) AS has_mistyped
    FROM (SELECT DISTINCT sync_id FROM landed)
    LEFT JOIN stops USING (sync_id) LEFT JOIN feed_records USING (sync_id)
    GROUP BY ALL
),
complete_feeds AS (SELECT * FROM feeds WHERE status = 'complete')"""

# Merges `batch_rows` in `turn` order, checking batches with duplicate IDs sequentially.
# Defines the `refused` batches, `accepted` rows and `merged` table. Requires WITH RECURSIVE.
SEQUENTIAL_MERGE_CTE = f"""
claims AS (SELECT turn, id, count(*) AS copies FROM batch_rows WHERE id IS NOT NULL GROUP BY ALL),
suspects AS (
    SELECT own.turn, row_number() OVER (ORDER BY own.turn) AS step,
        bool_or(own.id IN (SELECT id FROM activities WHERE id IS NOT NULL)) AS stored,
        list_distinct(list(earlier.turn)) AS rivals
    FROM claims own LEFT JOIN claims earlier ON earlier.id = own.id AND earlier.turn < own.turn
    WHERE own.copies > 1 GROUP BY own.turn
),
walk(step, refused) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT suspects.step,
        IF(stored OR NOT list_has_all(refused, rivals), list_append(refused, turn), refused)
    FROM walk JOIN suspects ON suspects.step = walk.step + 1
),
refused AS (SELECT unnest(arg_max(refused, step)) AS turn FROM walk),
accepted AS (
    SELECT *, id IS NULL OR turn = min(turn) OVER (PARTITION BY id) AS is_first,
        id IS NULL OR turn = max(turn) OVER (PARTITION BY id) AS is_last
    FROM batch_rows ANTI JOIN refused USING (turn)
),
source AS (
    SELECT {ACTIVITY_COLUMNS_SQL} FROM accepted WHERE is_first AND is_last
    UNION ALL
    SELECT {ACTIVITY_COLUMNS_SQL} FROM accepted JOIN (SELECT id FROM accepted WHERE is_first) USING (id)
    WHERE is_last AND NOT is_first
),{MERGED_CTE}"""

# Sync requests with their failure reasons, and the activities table after merging the valid syncs.
SYNCED_CTE = f"""{WINDOWS_CTE}, {FEEDS_CTE},
checked AS (
    SELECT sync_id, athlete_id, records, row_number() OVER (ORDER BY requested_at, sync_id) AS turn,
        CASE WHEN sync_id NOT IN (SELECT sync_id FROM windows) THEN 'bad_dates'
            WHEN status IS NULL THEN 'missing_page' WHEN status <> 'complete' THEN status
            WHEN has_mistyped THEN 'mistyped' END AS failure
    FROM sync_requests LEFT JOIN feeds USING (sync_id)
),
batch_rows AS (
    SELECT turn, id, checked.athlete_id, {VALUE_COLUMNS_SQL}
    FROM checked JOIN feed_records USING (sync_id) WHERE failure IS NULL
),{SEQUENTIAL_MERGE_CTE}"""

# Days for which the latest sync covering them was not merged.
FAILED_DAYS_CTE = f"""{SYNCED_CTE},
failed_days AS (
    SELECT * FROM (
        SELECT *, first_day + CAST(unnest(range(end_day - first_day)) AS INTEGER) AS day
        FROM windows JOIN checked USING (sync_id, athlete_id)
    )
    QUALIFY turn = max(turn) OVER (PARTITION BY athlete_id, day)
        AND (failure IS NOT NULL OR turn IN (FROM refused))
)"""
