"""Goal and pace reports as of the report date."""

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.common import AD_HOC_CALENDAR, DASHBOARD_CALENDAR, read_activities
from paceline.plans.common_sql import KM, LOCAL_RUNS_CTE, UTC_RUNS_CTE
from paceline.reports import goals, pace
from paceline.sources.tables import read_table


def goal_pace_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's year-end projection and required km per day, run, week and month."""
    return pace.dashboard_pace(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


GOAL_PACE_LOCAL_SQL = f"""
WITH {LOCAL_RUNS_CTE},
totals AS (SELECT athlete_id, {KM} AS k, (2000 - k) / 183 AS d FROM this_year GROUP BY athlete_id)
SELECT athlete_id, k AS current_year_distance, k * 365 / 182 AS eoy_pace_km, 183 AS days_remaining,
    d AS daily_needed_kms, d * 7 / 6 AS daily_needed_kms_at6, d * 7 / 5 AS daily_needed_kms_at5,
    d * 7 / 4 AS daily_needed_kms_at4, d * 7 AS weekly_needed_km, 183 / 7 AS weeks_remaining,
    d * 30.5 AS monthly_needed_km, 183 / 30.5 AS months_remaining
FROM totals
"""


def goal_pace_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's UTC year-to-date total, day counts, projection and required pace."""
    return pace.ad_hoc_pace(read_activities(spark, data_dir), AD_HOC_CALENDAR)


GOAL_PACE_UTC_SQL = f"""
WITH {UTC_RUNS_CTE},
totals AS (
    SELECT athlete_id, {KM} AS k, (2000 - k) / 184 AS d
    FROM utc_runs WHERE day >= '2025-01-01' GROUP BY athlete_id
)
SELECT athlete_id, k AS total_distance, 181 AS day_of_year, 184 AS days_remaining,
    k / 181 AS daily_average, k / 181 * 184 + k AS end_of_year_pace, d AS daily_needed_km,
    d * 7 AS weekly_needed_km, 184 / 7 AS weeks_remaining,
    d * 30.5 AS monthly_needed_km, 184 / 30.5 AS months_remaining
FROM totals
"""

# Completed and remaining distance, in integer nanometres.
_NANOMETRES = """CAST(replace(CAST(sum(distance) AS VARCHAR), '.', '') AS HUGEINT) AS done,
    2_000_000_000_000_000 - done AS to_go"""


def _format_km_sql(
    nanometres: str, numerator: int, denominator: int, half_even: bool
) -> str:
    """Build SQL that formats a scaled distance in kilometres, rounding with integer arithmetic."""
    magnitude = f"(abs({nanometres}) * {numerator})"
    divisor = denominator * 10**10
    round_up_on_tie = f"{magnitude} // {divisor} % 2" if half_even else "1"
    hundredths = (
        f"(({magnitude} * 2 + {divisor} - 1 + {round_up_on_tie}) // {2 * divisor})"
    )
    formatted_km = f"CAST(CAST(sign({nanometres}) * {hundredths} AS DECIMAL(30, 0)) * 0.01 AS VARCHAR)"
    return formatted_km if half_even else f"rtrim(rtrim({formatted_km}, '0'), '.')"


def goal_status_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each athlete's pace towards 2,000 km as the nine-line dashboard status message."""
    return pace.dashboard_status(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


GOAL_STATUS_LOCAL_SQL = f"""
WITH {LOCAL_RUNS_CTE}
SELECT athlete_id,
    'Total: ' || {_format_km_sql("done", 1, 1, True)}
    || ' KM\nYear-end pace: ' || {_format_km_sql("done", 365, 182, True)}
    || ' KM\n\nDaily need: ' || {_format_km_sql("to_go", 1, 183, True)}
    || ' KM (183 days left) at 7 runs per week\n\t' || {_format_km_sql("to_go", 7, 183 * 6, True)}
    || ' KM at 6 runs per week\n\t' || {_format_km_sql("to_go", 7, 183 * 5, True)}
    || ' KM at 5 runs per week\n\t' || {_format_km_sql("to_go", 7, 183 * 4, True)}
    || ' KM at 4 runs per week\nWeekly need: ' || {_format_km_sql("to_go", 7, 183, True)}
    || ' KM (26.14 weeks left)\nMonthly need: ' || {_format_km_sql("to_go", 61, 366, True)}
    || ' KM (6.00 months left)' AS status
FROM (SELECT athlete_id, {_NANOMETRES} FROM this_year GROUP BY athlete_id)
"""


def goal_status_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each athlete's pace towards 2,000 km as the six-line ad hoc status message."""
    return pace.ad_hoc_status(read_activities(spark, data_dir), AD_HOC_CALENDAR)


GOAL_STATUS_UTC_SQL = f"""
WITH {UTC_RUNS_CTE}
SELECT athlete_id,
    'Total: ' || {_format_km_sql("done", 1, 1, False)}
    || 'KM\nYear-end pace: ' || {_format_km_sql("done", 365, 181, False)}
    || 'KM\n\nDaily need: ' || {_format_km_sql("to_go", 1, 184, False)}
    || 'KM (184 days left)\nWeekly need: ' || {_format_km_sql("to_go", 7, 184, False)}
    || 'KM (26.29 weeks left)\nMonthly need: ' || {_format_km_sql("to_go", 61, 368, False)}
    || 'KM (6.03 months left)' AS status
FROM (SELECT athlete_id, {_NANOMETRES} FROM utc_runs WHERE day >= '2025-01-01' GROUP BY athlete_id)
"""


def goal_pace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, projection and required daily km as of each day of this year and last."""
    return goals.pace_history(read_activities(spark, data_dir), DASHBOARD_CALENDAR)


GOAL_PACE_HISTORY_SQL = f"""
WITH {LOCAL_RUNS_CTE},
dates AS (
    SELECT athlete_id, year, make_date(year, 1, 1) + CAST(unnest(range(366)) AS INTEGER) AS day
    FROM (SELECT DISTINCT athlete_id, year(day) AS year FROM history WHERE day >= '2024-01-01')
),
totals AS (
    SELECT athlete_id, day AS as_of, CAST(dayofyear(day) AS INTEGER) AS n,
        CAST(coalesce(sum(sum(distance)) OVER (PARTITION BY athlete_id, year ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) / 1000 AS k
    FROM dates LEFT JOIN history USING (athlete_id, day)
    WHERE year(day) = year AND day <= '2025-07-01' GROUP BY athlete_id, year, day
)
SELECT athlete_id, as_of, k AS km_so_far, k * 365 / n AS eoy_pace_km, 365 - n AS days_remaining,
    CASE WHEN n < 365 THEN (2000 - k) / (365 - n) END AS daily_needed_kms
FROM totals
"""


def goal_line_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when 2,000 km was reached and the largest lead over goal pace, by athlete and year."""
    return goals.goal_line_standing(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


GOAL_LINE_STANDING_SQL = f"""
WITH {LOCAL_RUNS_CTE},
days AS (
    SELECT athlete_id, day,
        sum(coalesce(sum(distance), 0)) OVER (PARTITION BY athlete_id, year(day) ORDER BY day) AS c,
        c * 365 - 2000000 * dayofyear(day) AS scaled_lead
    FROM history GROUP BY athlete_id, day
)
SELECT athlete_id, CAST(year(day) AS INTEGER) AS year,
    CAST(arg_max(c, day) AS DOUBLE) / 1000 AS total_km,
    min(day) FILTER (c >= 2000000) AS reached_on, count(*) AS run_days,
    count(*) FILTER (scaled_lead >= 0) AS days_ahead,
    CAST(max(scaled_lead) AS DOUBLE) / 365000 AS best_lead_km
FROM days GROUP BY ALL
"""


def personal_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress and required pace against each athlete's personal annual goals."""
    annual_goals = read_table(spark, data_dir, "annual_goals")
    return goals.personal_goal_progress(
        read_activities(spark, data_dir), annual_goals, DASHBOARD_CALENDAR
    )


PERSONAL_GOAL_PROGRESS_SQL = f"""
WITH {LOCAL_RUNS_CTE},
goals AS (
    SELECT * FROM annual_goals
    QUALIFY row_number() OVER (PARTITION BY athlete_id, goal_year, activity_type
        ORDER BY set_at DESC, goal_id DESC) = 1
),
done AS (
    SELECT athlete_id, CAST(year(day) AS INTEGER) AS goal_year, activity_type,
        sum(distance) AS metres
    FROM dated WHERE day < '2025-07-01' GROUP BY ALL
)
SELECT athlete_id, goal_year, activity_type, goal_km,
    CAST(coalesce(metres, 0) AS DOUBLE) / 1000 AS done_km, done_km / goal_km AS share_done,
    coalesce(metres, 0) >= goal_km * 1000 AS reached,
    CASE WHEN goal_year = 2025 THEN (goal_km - done_km) / 183 END AS daily_needed_km
FROM goals LEFT JOIN done USING (athlete_id, goal_year, activity_type) WHERE goal_km > 0
"""


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear year-end projection on completed years at monthly checkpoints."""
    return goals.projection_backtest(
        read_activities(spark, data_dir), DASHBOARD_CALENDAR
    )


PROJECTION_BACKTEST_SQL = f"""
WITH {LOCAL_RUNS_CTE},
cases AS (
    SELECT "checkpoint", coalesce(sum(distance), 0) AS actual,
        coalesce(sum(distance) FILTER (day < "checkpoint"), 0) AS so_far,
        (CAST(so_far AS DOUBLE) * 365 / dayofyear("checkpoint") - actual) / 1000 AS miss,
        so_far * 365 >= 2000000 * dayofyear("checkpoint") AS on_course
    FROM (SELECT *, make_date(year(day), unnest(range(2, 13)), 1) AS "checkpoint" FROM history)
    WHERE day < '2025-01-01' GROUP BY athlete_id, "checkpoint"
)
SELECT "checkpoint", count(*) AS athletes, avg(miss) AS mean_error_km,
    avg(abs(miss)) AS mean_abs_error_km, count(*) FILTER (on_course) AS projected_to_reach,
    count(*) FILTER (actual >= 2000000) AS reached,
    count(*) FILTER (on_course AND actual >= 2000000) AS projected_and_reached
FROM cases GROUP BY ALL
"""
