"""Per-athlete trends and cross-athlete rankings as of the report date."""

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.common import DASHBOARD_CALENDAR, read_activities
from paceline.plans.common_sql import KM, KM_OR_ZERO, LOCAL_RUNS_CTE
from paceline.reports import population, trends


def year_over_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's year-to-date distance with the same period in their other years."""
    return trends.year_over_year(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


YEAR_OVER_YEAR_TO_DATE_SQL = f"""
WITH {LOCAL_RUNS_CTE},
years AS (
    SELECT athlete_id, CAST(year(day) AS INTEGER) AS year, coalesce(sum(distance), 0) AS metres,
        {KM_OR_ZERO} AS km
    FROM history WHERE dayofyear(day) <= 181 GROUP BY ALL
)
SELECT own.athlete_id, own.year, own.km AS km_to_date, previous.km AS previous_km,
    own.km - previous.km AS change_km,
    CAST(rank() OVER (PARTITION BY own.athlete_id ORDER BY own.metres DESC) AS INTEGER) AS year_rank
FROM years own
LEFT JOIN years previous ON previous.athlete_id = own.athlete_id AND previous.year = own.year - 1
"""


def rolling_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's rolling 7-, 28- and 365-day distance for each day with a run."""
    return trends.rolling_distance(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


ROLLING_DISTANCE_SQL = f"""
WITH {LOCAL_RUNS_CTE},
days AS (SELECT athlete_id, day, coalesce(sum(distance), 0) AS metres FROM runs GROUP BY ALL)
SELECT athlete_id, day AS run_date,
    CAST(sum(metres) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS DOUBLE) / 1000 AS km_7,
    CAST(sum(metres) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS DOUBLE) / 1000 AS km_28,
    CAST(sum(metres) OVER (by_day RANGE INTERVAL 364 DAYS PRECEDING) AS DOUBLE) / 1000 AS km_365
FROM days WINDOW by_day AS (PARTITION BY athlete_id ORDER BY day)
QUALIFY day >= '2020-01-01' AND day < '2025-07-01'
"""


def run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's longest and current daily run streaks and their longest break."""
    return trends.run_streaks(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


RUN_STREAKS_SQL = f"""
WITH {LOCAL_RUNS_CTE},
days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY athlete_id ORDER BY day) - 1 AS rest
    FROM (SELECT DISTINCT athlete_id, day FROM history)
),
streaks AS (
    SELECT athlete_id, min(day) AS first_day, max(day) AS last_day,
        CAST(count(*) AS INTEGER) AS length, CAST(max(rest) AS INTEGER) AS rest
    FROM (
        SELECT *, count(*) FILTER (rest > 0) OVER (PARTITION BY athlete_id ORDER BY day) AS streak
        FROM days
    )
    GROUP BY athlete_id, streak
)
SELECT athlete_id, CAST(sum(length) AS BIGINT) AS run_days, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
    max(IF(last_day = '2025-06-30', length, 0)) AS current_streak,
    coalesce(max(rest), 0) AS longest_break
FROM streaks GROUP BY ALL
"""


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's history of personal best distances by run, day, week, month and year."""
    return trends.personal_bests(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


PERSONAL_BESTS_SQL = f"""
WITH {LOCAL_RUNS_CTE},
periods AS (
    SELECT athlete_id, category,
        CAST(date_trunc(IF(category = 'run', 'day', category), day) AS DATE) AS period_start,
        IF(category = 'run', max(distance), sum(distance)) AS metres
    FROM (SELECT *, unnest(['run', 'day', 'week', 'month', 'year']) AS category FROM history)
    WHERE distance IS NOT NULL GROUP BY 1, 2, 3
),
bests AS (
    SELECT *, CAST(metres AS DOUBLE) / 1000 AS km FROM periods p
    ANTI JOIN periods e ON e.athlete_id = p.athlete_id AND e.category = p.category
        AND e.period_start < p.period_start AND e.metres >= p.metres
)
SELECT athlete_id, category, period_start, km, lag(km) OVER w AS previous_km,
    lead(period_start) OVER w AS beaten_in
FROM bests WINDOW w AS (PARTITION BY athlete_id, category ORDER BY period_start)
"""


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten athletes by running distance, including ties."""
    return population.weekly_leaderboard(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


WEEKLY_LEADERBOARD_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT week, athlete_id,
    CAST(rank() OVER (PARTITION BY week ORDER BY sum(distance) DESC) AS INTEGER) AS place,
    {KM} AS weekly_distance, count(*) OVER (PARTITION BY week) AS runners
FROM history WHERE distance IS NOT NULL GROUP BY week, athlete_id QUALIFY place <= 10
"""


def approx_active_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct runner count for each week and its trailing four-week window."""
    return population.active_runners(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance percentiles by year and activity type."""
    return population.distance_quantiles(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


def approx_goal_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each athlete's annual distance ranks among all athletes."""
    return population.goal_standing(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )
