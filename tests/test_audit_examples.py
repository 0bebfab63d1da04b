"""Test audit queries on small inputs against hand-computed results."""

from decimal import Decimal

from tests.builders import (
    NOON,
    activity,
    parse_utc,
    change,
    feed,
    page,
    record,
    request,
)
from tests.compare import assert_rows

# IDs 1 to 6 are, in order: duplicated, stale, deleted upstream, unknown upstream, missing, deleted before ingestion.
OUT_OF_SYNC_TABLES = {
    "activities": [
        *[activity(1)] * 2,
        activity(2, distance=2500),
        activity(3, distance=3000),
        activity(4, distance=4000),
        activity(None, distance=250),
    ],
    "upstream_changes": [
        *(change(id, id, NOON) for id in (1, 2, 3, 6)),
        change(5, 5, NOON, start_date="2025-06-02 23:59", distance=5000),
        *(change(10 + id, id, NOON, is_deleted=True) for id in (3, 6, 6)),
    ],
}


def test_quality_audit_counts_violations_at_boundaries(ask):
    rows = [
        activity(
            1,
            "2025-07-01 23:59:59",
            0,
            moving_time=5,
            elapsed_time=5,
            activity_type="\tRun",
        ),
        activity(
            1, "2025-07-02", -1, moving_time=6, elapsed_time=5, activity_type=" rUN "
        ),
        *[activity(None, None, None, moving_time=6, activity_type=None)] * 2,
    ]
    assert_rows(
        ask("activity_quality_audit", activities=rows),
        [(1, 4, 2, 2, 2, 2, 1, 1, 1, 1, 1)],
    )


def test_overlap_groups_are_transitive_and_exclude_adjacent_runs(ask):
    runs = [
        ("12:00", 600, 1000),
        ("12:01", 60, None),
        ("12:09", 120, 3000),
        ("12:11", 60, 9),
    ]
    runs += [("12:11", 0, 9), *[("15:00", 0.5, None)] * 2]
    rows = [
        activity(1, f"2025-07-01 {start}", metres, elapsed_time=seconds)
        for start, seconds, metres in runs
    ]
    expected = [
        (1, NOON, 660, 3, 4, 3, 1),
        (1, parse_utc("2025-07-01 15:00"), 0.5, 2, None, None, None),
    ]
    assert_rows(ask("overlapping_runs", activities=rows), expected)


def test_run_exactly_at_speed_threshold_is_not_flagged(ask):
    above_threshold = Decimal("3450000000.000000001")
    distances = {1: [23, 23, 34.5], 2: [1, 2, 4, 4.5], 3: [1, 2, 4, 4.6]}
    rows = [
        activity(
            1,
            NOON,
            Decimal(str(distance)) * 100,
            athlete_id=athlete_id,
            moving_time=1000,
        )
        for athlete_id in distances
        for distance in distances[athlete_id]
    ]
    rows += [
        activity(2, NOON, metres, athlete_id=4, moving_time=10**9)
        for metres in (23e8, 23e8, above_threshold)
    ]
    expected = [(3, 1, NOON, 460, 0.46, 0.3), (4, 2, NOON, above_threshold, 3.45, 2.3)]
    assert_rows(ask("implausible_runs", activities=rows), expected)


def test_reconciliation_reports_one_issue_per_mismatched_id(ask):
    expected = [
        (2, 1, "stale", 1, NOON),
        (3, 1, "deleted_upstream", 1, NOON),
        (4, 1, "unknown_upstream", 1, None),
        (5, 1, "missing", 0, NOON),
    ]
    assert_rows(ask("upstream_reconciliation", **OUT_OF_SYNC_TABLES), expected)


def test_source_distance_gap_is_broken_down_by_cause(ask):
    assert ask("source_distance_gap", **OUT_OF_SYNC_TABLES).first().asDict() == {
        "athlete_id": 1,
        "table_km": 11.75,
        "source_km": 7,
        "missing_km": -5,
        "stale_km": 1.5,
        "deleted_upstream_km": 3,
        "unknown_upstream_km": 4.25,
        "repeated_km": 1,
    }


def test_backfill_plan_merges_consecutive_days(ask):
    extra_changes = [
        change(7, 7, NOON, start_date="2025-06-04"),
        change(8, 8, NOON, start_date=None),
    ]
    tables = OUT_OF_SYNC_TABLES | {
        "upstream_changes": OUT_OF_SYNC_TABLES["upstream_changes"] + extra_changes
    }
    expected = [
        (1, "2025-06-01", "2025-06-03", 1, 1),
        (1, "2025-06-04", "2025-06-05", 1, 0),
    ]
    assert_rows(ask("backfill_request_plan", **tables), expected)


def test_change_is_matched_to_next_covering_request(ask):
    requests = [
        request(0, "soon"),
        request(1),
        *(request(n, "2025-6-1") for n in (2, 3)),
    ]
    changes = [
        change(1, 1, "2025-07-01 11:59:59"),
        *[change(2, 1, "2025-07-01 12:00:00.5")] * 2,
        change(3, 1, "2025-07-01 12:03"),
        change(4, 1, "2025-07-01 12:03:01"),
        change(5, 1, NOON, start_date=None),
        change(6, 1, NOON, is_deleted=True),
    ]
    result = ask(
        "change_pickup_delay", sync_requests=requests, upstream_changes=changes
    )
    expected = [(2, 2, 119), (3, 3, 0), (4, None, None), (5, None, None)]
    assert_rows(result.drop("id", "athlete_id"), expected)


def test_longer_lookback_covers_late_arriving_changes(ask):
    changes = [
        change(1, 1, "2025-06-01 13:00"),
        *[change(2, 1, "2025-06-03 23:59")] * 2,
    ]
    changes += [change(3, 2, "2025-05-01", is_deleted=True), change(4, 2, "2025-05-30")]
    coverage = ask("lookback_coverage", upstream_changes=changes)
    expected = [("upload", 2, 1, 1, 1), ("upload", 3, 1, 1, 1), ("edit", 2, 2, 0, 0)]
    assert_rows(
        coverage.filter("lookback_days IN (2, 3)"), [*expected, ("edit", 3, 2, 1, 0.5)]
    )
    assert coverage.count() == 60


def test_reuploads_are_grouped_by_any_matching_version(ask):
    versions = [(7, 60), (8, 60), (8, 90), (3, 90), (1, 0), (2, 0)]
    changes = [
        change(n, id, NOON, elapsed_time=seconds)
        for n, (id, seconds) in enumerate(versions)
    ]
    changes += [change(9, 4, NOON, elapsed_time=60, athlete_id=2)]
    result = ask(
        "reupload_groups", upstream_changes=changes, activities=[activity(8)] * 2
    )
    assert_rows(result, [(3, 3, 3, False, 1), (7, 3, 3, False, 1), (8, 3, 3, True, 1)])


def test_deletion_detection_uses_only_latest_complete_sync(ask):
    result = ask(
        "vanished_activities",
        activities=[*map(activity, [1, 2, 2, None]), activity(3, "2025-06-02")],
        sync_requests=[request(n, "2025-6-1", "2025-6-2") for n in (1, 2, 3)],
        raw_pages=[
            *feed(1, record(2)),
            *feed(2, record("1", "far")),
            page(2, 3, [record(2)]),
        ],
    )
    assert_rows(
        result,
        [(1, 2, parse_utc("2025-06-01 12:00"), 2, parse_utc("2025-07-01 12:02"))],
    )


def test_reverting_to_previous_values_creates_new_version(ask):
    pages = (
        feed(1, record(1, None), record(1, "far"), record(1, None), record(1, 5)) * 2
    )
    pages += feed(2, record(1, "5.0"), record(1, None), record(None))
    history = ask("activity_version_history", raw_pages=pages)
    first_ts = parse_utc("2025-07-01 12:01:01")
    second_ts = parse_utc("2025-07-01 12:02:01")
    expected = [
        (1, first_ts, first_ts, 2, None),
        (2, first_ts, second_ts, 2, 5),
        (3, second_ts, None, 1, None),
    ]
    columns = "version", "valid_from", "valid_to", "sightings", "distance"
    assert_rows(history.select(*columns), expected)
