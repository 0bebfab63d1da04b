"""Sync and sync audit tests on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from paceline import cli
from paceline.audits.syncs import retry_requests
from paceline.jobs.repair import sync_and_repair
from paceline.jobs.sync import RUN_ERRORS, RUN_LOG, sync_landed
from paceline.jobs.table import TABLE
from paceline.schemas import (
    RAW_PAGES_SCHEMA,
    SYNC_REQUESTS_SCHEMA,
    UPSTREAM_CHANGES_SCHEMA,
)
from tests.builders import (
    NOON,
    activity,
    parse_utc,
    change,
    feed,
    make_df,
    page,
    record,
    request,
    seed_activities,
)
from tests.compare import assert_rows


def make_june_request(sync_id: int, start_day: int, end_day: int, **overrides) -> dict:
    return request(sync_id, f"2025-6-{start_day}", f"2025-6-{end_day}", **overrides)


def make_unterminated_feed(sync_id: int) -> list[dict]:
    return [page(sync_id, page_number, [record(None)]) for page_number in range(1, 101)]


def test_merge_preview_evaluates_batches_independently(ask):
    target_rows = [activity(1), activity(2), activity(2, distance=None), activity(None)]
    staged_rows = [activity(id, created_at=NOON) for id in (1, 1, 2, 3, 3, None)]
    staged_rows += [activity(1, athlete_id=2, created_at=NOON)]
    expected = [(1, NOON, 6, 3, 1, 1, 2, 1, True), (2, NOON, 1, 0, 0, 1, 0, 0, False)]
    assert_rows(
        ask("merge_preview", activities=target_rows, staged_activities=staged_rows),
        expected,
    )


def test_sync_updates_pace_for_old_and_new_owner_and_ignores_failed_runs(ask):
    result_df = ask(
        "sync_then_goal_pace",
        activities=[activity(1, distance=4000, athlete_id=2)],
        sync_requests=[request(1), request(2, "soon")],
        raw_pages=feed(1, record(1, 170_000)) + feed(2, record(5)),
    )
    assert_rows(
        result_df, [(1, None, 170, 170 * 365 / 182, 10), (2, 4, None, None, None)]
    )


def test_window_sizing_uses_half_open_intervals_and_counts_final_empty_page(ask):
    rows = [activity(None, "2025-06-01")] * 9900 + [
        activity(1, "2025-06-02"),
        activity(2, None),
    ]
    requests = [
        make_june_request(1, 1, 2),
        make_june_request(2, 1, 3),
        make_june_request(3, 3, 1),
        make_june_request(4, 1, 31),
        request(5),
    ]
    expected = [(1, 1, 9900, 100, False), (2, 1, 9901, 101, True)]
    expected += [(3, 1, 0, 1, False), (5, 1, 0, 1, False)]
    assert_rows(
        ask("sync_window_sizing", activities=rows, sync_requests=requests), expected
    )


def test_backfill_is_bisected_only_while_over_limit(ask):
    rows = [activity(None, "2022-09-30 23:59")] * 100 + [activity(None, "2022-10-01")]
    rows += [activity(None, "2020-01-01", athlete_id=2)] * 101 + [
        activity(None, "2025-07-02")
    ]
    plan_df = ask("backfill_slice_plan", activities=rows)
    start = date(2020, 1, 1)
    midpoint = date(2022, 10, 1)
    end = date(2025, 7, 2)
    expected = [
        (1, 100, start, midpoint, 100, False),
        (1, 100, midpoint, end, 1, False),
        (1, 9900, start, end, 101, False),
        (2, 100, start, date(2020, 1, 2), 101, True),
    ]
    assert_rows(plan_df.filter("athlete_id = 1 OR over_limit"), expected)


def test_coverage_merges_adjacent_windows_and_excludes_incomplete_runs(ask):
    windows = [(1, 3), (3, 5), (3, 5), (8, 9), (7, 7), (5, 8)]
    requests = [
        make_june_request(sync_id, *window) for sync_id, window in enumerate(windows)
    ]
    pages = [page(sync_id, 1, []) for sync_id in range(5)] + [page(5, 2, [])]
    expected = [
        (1, date(2025, 6, 1), date(2025, 6, 5), 3, 3),
        (1, date(2025, 6, 8), date(2025, 6, 9), 1, None),
    ]
    assert_rows(
        ask("sync_coverage_gaps", sync_requests=requests, raw_pages=pages), expected
    )


def test_window_includes_start_and_excludes_end(ask):
    start_dates = [
        "2025-06-01T00:00:00Z",
        "2025-06-01T01:00:00+02:00",
        "2025-06-02T00:00:00Z",
        None,
    ]
    pages = feed(1, *(record(1, start_date=start) for start in start_dates)) * 2 + feed(
        2, record(1)
    )
    requests = [make_june_request(1, 1, 2), request(2, "soon")]
    result_df = ask("feed_window_adherence", sync_requests=requests, raw_pages=pages)
    assert_rows(result_df, [(1, 1, 1, 1, 1, 1)])


def test_freshness_flags_backfill_after_more_than_three_days(ask):
    within_lookback = parse_utc("2025-06-28 00:00")
    before_lookback = parse_utc("2025-06-27 23:59")
    runs = [
        (1, within_lookback),
        (2, before_lookback),
        (1, within_lookback),
        (1, NOON),
        (3, NOON),
    ]
    requests = [
        request(n, athlete_id=athlete_id, requested_at=ts)
        for n, (athlete_id, ts) in enumerate(runs)
    ]
    result_df = ask(
        "sync_freshness", sync_requests=requests, raw_pages=feed(0) + feed(1)
    )
    expected = [
        (1, 3, 2, within_lookback, 1, False),
        (2, 1, 0, before_lookback, 0, True),
    ]
    expected += [(3, 1, 1, None, 1, True)]
    assert_rows(result_df, expected)


def test_all_failure_types_are_retried_unless_covered_by_later_run(ask):
    result_df = ask(
        "sync_retry_plan",
        activities=[activity(1)],
        sync_requests=[
            make_june_request(1, 1, 6),
            make_june_request(2, 2, 4),
            make_june_request(3, 6, 8),
            make_june_request(4, 10, 15),
        ],
        raw_pages=[
            *feed(1, record(7, "far")),
            *feed(2),
            *feed(3, record(1), record(1)),
            *make_unterminated_feed(4),
        ],
    )
    expected = [
        (1, "2025-06-01", "2025-06-02", parse_utc("2025-07-01 12:01")),
        (1, "2025-06-04", "2025-06-08", parse_utc("2025-07-01 12:03")),
        (1, "2025-06-10", "2025-06-13", parse_utc("2025-07-01 12:04")),
        (1, "2025-06-13", "2025-06-15", parse_utc("2025-07-01 12:04")),
    ]
    assert_rows(result_df, expected)


def test_run_with_late_final_page_is_still_retried(spark, warehouse):
    seed_activities(warehouse, [])
    requests_df = make_df(spark, SYNC_REQUESTS_SCHEMA, [make_june_request(1, 1, 3)])
    pages = feed(1, record(1))
    for landed_pages in (pages[:1], pages):
        sync_landed(
            warehouse, make_df(spark, RAW_PAGES_SCHEMA, landed_pages), requests_df
        )
    plan_df = retry_requests(warehouse.read(RUN_LOG)).drop("last_failed_at")
    assert_rows(plan_df, [(1, "2025-06-01", "2025-06-03")])


def test_failure_report_lists_errors_per_failed_run(ask):
    requests = [request(1, "soon", "2025-2-30"), *map(request, range(2, 9))]
    pages = [
        page(3, 1, [record(1, "far")]),
        page(3, 2, [], http_status=429),
        page(4, 1, "{}"),
    ]
    pages += make_unterminated_feed(5) + feed(6, record(2), record("x", "far")) * 2
    pages += feed(7, record(9), record(9)) + feed(
        8, record(9), record(9), record(4), record(4)
    )
    expected = [
        (1, "bad_dates", None, None, None, "start_date", "soon", None),
        (1, "bad_dates", None, None, None, "end_date", "2025-2-30", None),
        (2, "missing_page", 1, None, None, None, None, None),
        (3, "http_error", 2, 429, None, None, None, None),
        (4, "bad_body", 1, 200, None, None, None, None),
        (5, "overflow", None, None, None, None, None, None),
        (6, "mistyped", 1, None, 2, "id", "x", None),
        (6, "mistyped", 1, None, 2, "distance", "far", None),
        (8, "merge_conflict", None, None, None, None, None, 9),
    ]
    errors_df = ask("sync_failure_report", sync_requests=requests, raw_pages=pages)
    assert_rows(errors_df.drop("athlete_id"), expected)


@pytest.mark.parametrize("distance, status", [(5, 0), ("far", 1)])
def test_cli_processes_all_runs_and_exits_nonzero_if_any_failed(
    spark, warehouse, tmp_path, distance, status
):
    seed_activities(warehouse, [])
    pages_path = str(tmp_path / "pages")
    make_df(
        spark, RAW_PAGES_SCHEMA, feed(1, record(1)) + feed(2, record(2, distance))
    ).write.parquet(pages_path)
    args = cli.build_parser().parse_args(["sync-landed", warehouse.path, pages_path])
    assert cli.run(spark, args) == status
    assert [warehouse.read(name).count() for name in (TABLE, RUN_ERRORS)] == [
        2 - status,
        status,
    ]


def test_repair_refetches_failed_date_range_once(spark, warehouse):
    seed_activities(
        warehouse,
        [activity(1, distance=10), activity(1, distance=10), activity(2, distance=20)],
    )
    change_log = [change(n, n, "2025-06-05") for n in (1, 2, 3, 4)] + [
        change(5, 2, NOON, is_deleted=True),
        change(6, 4, NOON, start_date="2025-06-03 00:00"),
        change(7, 5, NOON, athlete_id=2),
    ]
    inputs = [
        (RAW_PAGES_SCHEMA, make_unterminated_feed(1)),
        (SYNC_REQUESTS_SCHEMA, [make_june_request(1, 1, 3)]),
    ]
    inputs += [(UPSTREAM_CHANGES_SCHEMA, change_log)]
    for actions in (["updated", "updated", "kept", "inserted"], ["kept"] * 4):
        table_df = sync_and_repair(
            warehouse, *(make_df(spark, *schema_and_rows) for schema_and_rows in inputs)
        )
        expected = zip([1, 1, 2, 3], [1000, 1000, 20, 1000], actions, strict=True)
        assert_rows(table_df.select("id", "distance", "action"), list(expected))
