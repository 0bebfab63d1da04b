"""Distance reports as of the report date."""

from pyspark.sql import DataFrame, SparkSession

from paceline.jobs.dashboard import read_dashboard, refresh_dashboard
from paceline.plans.common import (
    AD_HOC_CALENDAR,
    DASHBOARD_CALENDAR,
    create_empty_warehouse,
    read_activities,
)
from paceline.plans.common_sql import KM, LOCAL_RUNS_CTE, UTC_RUNS_CTE
from paceline.reports import distance
from paceline.reports.goals import with_goal_line
from paceline.reports.home_zone import weekly_distance_by_home_zone
from paceline.sources.tables import read_table


def weekly_distance_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running distance per Monday week of this year, in Pacific time."""
    return distance.weekly_distance(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


WEEKLY_DISTANCE_LOCAL_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT athlete_id, week, {KM} AS weekly_distance FROM this_year GROUP BY ALL ORDER BY 1, 2
"""


def weekly_distance_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running distance per Sunday week since the new year, in UTC."""
    weekly_df = distance.weekly_distance(
        read_activities(spark, data_dir), AD_HOC_CALENDAR
    )
    return weekly_df.withColumnRenamed("weekly_distance", "total_distance")


WEEKLY_DISTANCE_UTC_SQL = f"""
WITH {UTC_RUNS_CTE}
SELECT athlete_id, day - CAST(dayofweek(day) AS INTEGER) AS week, {KM} AS total_distance
FROM utc_runs WHERE day >= '2025-01-01' GROUP BY ALL ORDER BY 1, 2
"""


def weekly_distance_home_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's weekly running distance using each athlete's time zone and week start."""
    settings_df = read_table(spark, data_dir, "athlete_settings")
    return weekly_distance_by_home_zone(
        read_activities(spark, data_dir), settings_df, DASHBOARD_CALENDAR
    )


WEEKLY_DISTANCE_HOME_ZONE_SQL = f"""
WITH runs AS (
    SELECT athlete_id, distance, coalesce(known.name, 'US/Pacific') AS zone,
        coalesce(list_position(
            ['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
            lower(week_start)), 1) AS first_weekday,
        CAST(timezone(zone, start_date) AS DATE) AS day
    FROM activities LEFT JOIN athlete_settings USING (athlete_id)
    LEFT JOIN pg_timezone_names() known ON known.name = time_zone
    WHERE activity_type = 'Run'
)
SELECT athlete_id, day - CAST((isodow(day) - first_weekday + 7) % 7 AS INTEGER) AS week,
    zone AS time_zone, {KM} AS weekly_distance
FROM runs WHERE day >= '2025-01-01' AND day < '2025-07-01' GROUP BY ALL
"""

_DAY = """athlete_id, CAST(year(day) AS INTEGER) AS year,
    CAST(dayofyear(day) AS INTEGER) AS day_of_year"""
_CUMULATIVE = """CAST(sum(sum(distance)) OVER (PARTITION BY athlete_id, year(day) ORDER BY day)
    AS DOUBLE) / 1000 AS cumulative_distance"""

# Cumulative distance per athlete and year for the runs in `history`.
CURVES_SQL = f"SELECT {_DAY}, {_CUMULATIVE} FROM history GROUP BY athlete_id, day"


def daily_distance_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running distance per Pacific day since 2020."""
    return distance.daily_distance(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


DAILY_DISTANCE_LOCAL_SQL = f"""
WITH {LOCAL_RUNS_CTE} SELECT {_DAY}, {KM} AS total_distance FROM history GROUP BY ALL
"""


def daily_distance_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running distance per UTC day since 2020, future dates included."""
    return distance.daily_distance(read_activities(spark, data_dir), AD_HOC_CALENDAR)


DAILY_DISTANCE_UTC_SQL = f"""
WITH {UTC_RUNS_CTE}
SELECT {_DAY}, {KM} AS total_distance FROM utc_runs WHERE day >= '2020-01-01' GROUP BY ALL
"""


def cumulative_distance_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running distance accumulated over each Pacific year since 2020."""
    cumulative_df = distance.cumulative_distance(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )
    return cumulative_df.drop("total_distance")


CUMULATIVE_DISTANCE_LOCAL_SQL = f"WITH {LOCAL_RUNS_CTE} {CURVES_SQL}"


def cumulative_distance_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative running distance per athlete and year since 2020 (UTC)."""
    return distance.cumulative_distance(
        read_activities(spark, data_dir), AD_HOC_CALENDAR
    )


CUMULATIVE_DISTANCE_UTC_SQL = f"""
WITH {UTC_RUNS_CTE}
SELECT {_DAY}, {KM} AS total_distance, {_CUMULATIVE}
FROM utc_runs WHERE day >= '2020-01-01' GROUP BY athlete_id, day
"""


def cumulative_with_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's year-over-year curves with each athlete's 2,000 km goal line."""
    return with_goal_line(cumulative_distance_local(spark, data_dir))


CUMULATIVE_WITH_GOAL_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT * REPLACE (CAST(year AS VARCHAR) AS year) FROM ({CURVES_SQL})
UNION ALL SELECT DISTINCT athlete_id, 'Target', 0, 0 FROM history
UNION ALL SELECT DISTINCT athlete_id, 'Target', 365, 2000 FROM history
"""


def period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date running distance across all athletes as a single row."""
    return distance.year_to_date_distance(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR, by=()
    )


PERIOD_TOTAL_SQL = (
    f"WITH {LOCAL_RUNS_CTE} SELECT {KM} AS current_year_distance FROM this_year"
)


def calendar_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the km difference between each athlete's dashboard and ad hoc totals by cause."""
    return distance.calendar_gap(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR, AD_HOC_CALENDAR
    )


CALENDAR_RULE_GAP_SQL = f"""
WITH {LOCAL_RUNS_CTE},
metres AS (
    SELECT athlete_id,
        sum(distance) FILTER (day >= '2025-01-01' AND day < '2025-07-01') AS local_km,
        sum(distance) AS utc_km,
        sum(distance) FILTER (day < '2025-01-01') AS early_km,
        sum(distance) FILTER (day >= '2025-07-01') AS late_km
    FROM runs WHERE start_date >= TIMESTAMPTZ '2025-01-01 00:00:00Z' GROUP BY ALL
)
SELECT athlete_id, CAST(coalesce(COLUMNS('_km$'), 0) AS DOUBLE) / 1000 FROM metres
"""


def activity_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distance, time and elevation gain per athlete and type by month, year and overall."""
    return distance.totals_rollup(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


ACTIVITY_TOTALS_ROLLUP_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT athlete_id, coalesce(activity_type, '(none)') AS activity_type, period,
    count(*) AS activity_count, {KM} AS distance_km,
    CAST(sum(moving_time) AS DOUBLE) / 3600 AS moving_hours,
    CAST(sum(elapsed_time) AS DOUBLE) / 3600 AS elapsed_hours,
    CAST(sum(total_elevation_gain) AS DOUBLE) AS climb_m
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM dated)
WHERE day >= '2020-01-01' AND day < '2025-07-01' GROUP BY 1, 2, 3
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly, cumulative and pace panels for every athlete, and read them back."""
    warehouse = create_empty_warehouse(spark)
    refresh_dashboard(read_activities(spark, data_dir), DASHBOARD_CALENDAR, warehouse)
    return read_dashboard(warehouse)


DASHBOARD_REFRESH_SQL = f"""
SELECT athlete_id, 'weekly' AS panel, CAST(week AS VARCHAR) AS label, 0 AS day_of_year,
    weekly_distance AS km
FROM ({WEEKLY_DISTANCE_LOCAL_SQL})
UNION ALL
SELECT athlete_id, 'cumulative', year, day_of_year, cumulative_distance
FROM ({CUMULATIVE_WITH_GOAL_SQL})
UNION ALL
SELECT athlete_id, 'pace',
    unnest(['current', 'year_end', 'daily', 'at6', 'at5', 'at4', 'weekly', 'monthly']), 0,
    unnest([k, k * 365 / 182, d, d * 7 / 6, d * 7 / 5, d * 7 / 4, d * 7, d * 30.5])
FROM (
    WITH {LOCAL_RUNS_CTE}
    SELECT athlete_id, {KM} AS k, (2000 - k) / 183 AS d FROM this_year GROUP BY athlete_id
)
"""
