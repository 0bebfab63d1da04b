"""Test approximate reports against exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from paceline.plans import audits, trends
from paceline.plans.common_sql import KM, LOCAL_RUNS_CTE, RECORDS_CTE
from paceline.reports.population import PERCENTILES
from tests.compare import connect_duckdb, collect_rows


def test_active_runner_counts_are_within_three_percent(spark, large_dir):
    sql = f"WITH {LOCAL_RUNS_CTE} SELECT week, list(athlete_id) FROM history GROUP BY week"
    ids_by_week = dict(connect_duckdb(large_dir).sql(sql).fetchall())
    estimates = collect_rows(trends.approx_active_runners(spark, large_dir))
    assert sorted(row[0] for row in estimates) == sorted(ids_by_week)
    for week, runs, runners, runners_4_weeks in estimates:
        rolling_ids = {
            athlete_id
            for lag in range(4)
            for athlete_id in ids_by_week.get(week - timedelta(weeks=lag), [])
        }
        assert runs == len(ids_by_week[week])
        assert runners == pytest.approx(len(set(ids_by_week[week])), rel=0.03)
        assert runners_4_weeks == pytest.approx(len(rolling_ids), rel=0.03)


def test_quantiles_are_observed_distances_within_rank_tolerance(spark, large_dir):
    sql = f"""WITH {LOCAL_RUNS_CTE}
        SELECT (year(day), activity_type), list_sort(list(CAST(distance AS DOUBLE))) FROM dated
        WHERE day >= '2020-01-01' AND day < '2025-07-01'
            AND distance IS NOT NULL AND activity_type IS NOT NULL GROUP BY 1"""
    distances_by_group = dict(connect_duckdb(large_dir).sql(sql).fetchall())
    estimates = collect_rows(trends.approx_distance_quantiles(spark, large_dir))
    assert len(estimates) == len(distances_by_group)
    for year, activity_type, count, *quantiles in estimates:
        distances = distances_by_group[year, activity_type]
        assert count == len(distances) and quantiles == sorted(quantiles)
        for percentile, value in zip(PERCENTILES, quantiles, strict=True):
            min_rank = bisect_left(distances, value) + 1
            max_rank = bisect_right(distances, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * count
                <= max_rank + tolerance
            )


def test_percentile_ranks_are_within_one_point_and_monotonic_in_distance(
    spark, large_dir
):
    sql = f"""WITH {LOCAL_RUNS_CTE}
        SELECT (athlete_id, year(day)),
            ({KM}, cume_dist() OVER (PARTITION BY year(day) ORDER BY {KM}))
        FROM history WHERE distance IS NOT NULL GROUP BY athlete_id, year(day)"""
    exact = dict(connect_duckdb(large_dir).sql(sql).fetchall())
    estimates = collect_rows(
        trends.approx_goal_standing(spark, large_dir).orderBy("year", "total_km")
    )
    assert len(estimates) == len(exact)
    for athlete_id, year, total_km, goal_share, approx_rank in estimates:
        exact_km, exact_rank = exact[athlete_id, year]
        assert (total_km, goal_share) == pytest.approx((exact_km, exact_km / 2000))
        assert approx_rank == pytest.approx(exact_rank, abs=0.01)
    year_rank_pairs = [(row[1], row[4]) for row in estimates]
    assert year_rank_pairs == sorted(year_rank_pairs)


def test_distinct_id_counts_are_within_three_percent(spark, large_dir):
    sql = f"""WITH {RECORDS_CTE}
        SELECT CAST(fetched_at AS DATE), list(id) FROM records
        WHERE id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = collect_rows(
        audits.approx_resync_redundancy(spark, large_dir).orderBy("fetch_date")
    )
    cumulative_ids = []
    for (day, ids), row in zip(
        connect_duckdb(large_dir).sql(sql).fetchall(), estimates, strict=True
    ):
        cumulative_ids += ids
        assert row[:3] == (day, len(ids), len(cumulative_ids))
        assert row[3:] == pytest.approx(
            (len(set(ids)), len(set(cumulative_ids))), rel=0.03
        )
