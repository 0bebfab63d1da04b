"""Tests for batch job guarantees: logging, quarantining, failure recovery and idempotency."""

import logging
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from paceline.ingest.changes import activities_changed_since
from paceline.jobs import (
    backfill,
    dashboard,
    rebuild,
    recovery,
    staging,
    sync,
    weekly,
    yearly,
)
from paceline.jobs.table import TABLE, create_table, merge_into
from paceline.jobs.widen import NewColumn, add_columns
from paceline.operators.totals import compute_totals
from paceline.reports.calendar import Calendar, filter_to_period
from paceline.reports.distance import year_to_date_distance
from paceline.schemas import (
    ACTIVITIES_SCHEMA,
    RAW_PAGES_SCHEMA,
    STAGED_ACTIVITIES_SCHEMA,
    SYNC_REQUESTS_SCHEMA,
    UPSTREAM_CHANGES_SCHEMA,
)
from paceline.sources.landing import CORRUPT_RECORD_COLUMN, read_archive, write_archive
from paceline.sources.tables import read_table
from paceline.sources.warehouse import Transaction
from tests.awkward import write_edge_case_tables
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
from tests.compare import assert_rows, collect_rows

DASHBOARD = Calendar.dashboard(date(2025, 7, 1))


def read_distances(warehouse, dataset=TABLE):
    return warehouse.read(dataset).select("id", "distance")


def inject_write_failure(monkeypatch, dataset, after=0):
    """Simulate a job interruption by failing one write to a dataset after `after` successful writes."""
    original_rewrite = Transaction.rewrite
    failure_flags = iter([False] * after + [True])

    def failing_rewrite(txn, name, *args, **kwargs):
        if name == dataset and next(failure_flags, False):
            raise InterruptedError
        return original_rewrite(txn, name, *args, **kwargs)

    monkeypatch.setattr(Transaction, "rewrite", failing_rewrite)


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    rows = [activity(age, NOON - timedelta(days=age)) for age in range(1000)]
    seed_activities(warehouse, rows)
    before = warehouse.snapshot().folders(TABLE)

    with warehouse.update() as txn:
        merge_into(txn, make_df(spark, ACTIVITIES_SCHEMA, []))
        assert txn.folders(TABLE) == before
        merge_into(
            txn,
            make_df(
                spark, ACTIVITIES_SCHEMA, [row | {"distance": 7} for row in rows[:4]]
            ),
        )
    after = txn.folders(TABLE)
    assert [month for month in before if before[month] != after[month]] == [
        202506,
        202507,
    ]
    assert_rows(
        read_distances(warehouse), [(id, 7 if id < 4 else 1000) for id in range(1000)]
    )


def test_year_to_date_report_prunes_older_partitions(warehouse):
    start_dates = [
        None,
        "2024-12-31 23:59",
        "2025-01-01 08:00",
        "2025-07-01 06:59",
        "2025-08-01",
    ]
    seed_activities(
        warehouse, [activity(id, start) for id, start in enumerate(start_dates)]
    )
    report = year_to_date_distance(
        warehouse.read(TABLE, DASHBOARD.this_year), DASHBOARD
    )
    scanned_partitions = {Path(path).parent.name for path in report.inputFiles()}
    assert scanned_partitions == {"start_month=202501", "start_month=202507"}
    assert_rows(report, [(1, 2.0)])


def test_sync_resumes_after_interruption_without_reapplying_runs(
    spark, warehouse, monkeypatch, caplog
):
    seed_activities(warehouse, [activity(1, distance=10)])
    page_rows = [
        *feed(1, record(1, 11), record(None, 5), record(2, 20)),
        *feed(2, record(2, 21), record(2, 22), record(9, 90)),
        *feed(3, record(1, "far")),
        *feed(4, record(1, 14)),
        *feed(5, record(2, 25)),
    ]
    pages = make_df(spark, RAW_PAGES_SCHEMA, page_rows)
    requests = [
        request(1),
        request(2),
        request(3),
        request(4, "soon"),
        request(5),
        request(6),
    ]
    initial_requests = make_df(spark, SYNC_REQUESTS_SCHEMA, requests[:4])

    inject_write_failure(monkeypatch, sync.RUN_LOG)
    with pytest.raises(InterruptedError):
        sync.sync_landed(warehouse, pages, initial_requests)
    assert_rows(read_distances(warehouse), [(1, 10)])

    with caplog.at_level(logging.INFO, "paceline"):
        sync.sync_landed(warehouse, pages, initial_requests)
    assert "2 valid runs have brought 6 records." in caplog.messages
    assert "Sent 6 rows to sync_staging and read 6 back." in caplog.messages

    run_log = sync.sync_landed(
        warehouse, pages, make_df(spark, SYNC_REQUESTS_SCHEMA, requests)
    )
    assert_rows(
        run_log, [(5, 1, "ok", 1, 1, 0), (6, 1, "missing_page", None, None, None)]
    )
    assert_rows(read_distances(warehouse), [(1, 11), (2, 25), (None, 5)])
    assert_rows(
        sync.failed_runs(warehouse).drop("athlete_id"),
        [(2, "merge_conflict"), (3, "mistyped"), (4, "bad_dates"), (6, "missing_page")],
    )
    batch = staging.read_batch(
        warehouse, 5, staging.SYNC_STAGING, "20250701120502000000"
    )
    assert_rows(
        batch.select("id", "batch_label", "expires_at"),
        [(2, "20250701120502000000", parse_utc("2025-07-04 12:05:02"))],
    )


def test_dry_run_leaves_table_unchanged_and_matches_run_log(spark, warehouse, tmp_path):
    data_dir = write_edge_case_tables(tmp_path, seed=1)
    create_table(warehouse, read_table(spark, data_dir, "activities"))
    pages, requests = (
        read_table(spark, data_dir, name) for name in ("raw_pages", "sync_requests")
    )
    before = warehouse.snapshot().folders(TABLE)
    dry_run_log = collect_rows(sync.dry_run(warehouse, pages, requests))
    assert warehouse.snapshot().folders(TABLE) == before
    assert_rows(sync.sync_landed(warehouse, pages, requests), dry_run_log)


def test_sync_accepts_dates_instead_of_requests(spark, warehouse):
    seed_activities(warehouse, [])
    pages = make_df(
        spark, RAW_PAGES_SCHEMA, feed(2, record(1, 12)) + feed(1, record(1, 11))
    )
    sync.sync_landed(warehouse, pages, start_date="2025-6-1")
    assert_rows(read_distances(warehouse), [(1, 12)])
    with pytest.raises(ValueError, match="not both"):
        sync.sync_landed(
            warehouse,
            pages,
            make_df(spark, SYNC_REQUESTS_SCHEMA, []),
            start_date="2025-6-1",
        )


def test_staging_is_idempotent_and_batches_expire_after_72_hours(spark, warehouse):
    first_run = feed(1, record(1), record(None))
    staging.stage_runs(warehouse, make_df(spark, RAW_PAGES_SCHEMA, first_run))
    batches = staging.stage_runs(
        warehouse, make_df(spark, RAW_PAGES_SCHEMA, first_run + feed(2, record(2)))
    )
    assert_rows(batches.select("sync_id", "row_count"), [(1, 2), (2, 1)])

    retention_report = staging.apply_retention(
        warehouse, now=parse_utc("2025-07-04 12:01:02")
    )[staging.STAGING]
    assert_rows(
        retention_report.select("is_live", "row_count"), [(False, 2), (True, 1)]
    )
    assert_rows(read_distances(warehouse, staging.STAGING), [(2, 1000)])


def test_sync_drops_expired_batches_from_all_staging_datasets(spark, warehouse):
    seed_activities(warehouse, [])
    pages = make_df(
        spark, RAW_PAGES_SCHEMA, feed(1, record(1)) + feed(2, record(2), record(2))
    )
    staging.stage_runs(warehouse, pages)
    with warehouse.update() as txn:
        old_batch = make_df(
            spark, STAGED_ACTIVITIES_SCHEMA, [activity(9, created_at="2025-06-30")]
        )
        staging.stage(txn, staging.BACKFILL_STAGING, old_batch)
    sync.sync_landed(
        warehouse, pages, make_df(spark, SYNC_REQUESTS_SCHEMA, [request(1), request(2)])
    )
    assert [warehouse.read(name).count() for name in staging.STAGING_DATASETS] == [
        3,
        3,
        1,
    ]

    expiry = parse_utc("2025-07-04 12:01:02")
    later_requests = make_df(
        spark, SYNC_REQUESTS_SCHEMA, [request(3, requested_at=expiry)]
    )
    sync.sync_landed(warehouse, pages, later_requests)
    assert [warehouse.read(name).count() for name in staging.STAGING_DATASETS] == [
        2,
        2,
        0,
    ]
    assert_rows(
        sync.staged_run_lifetimes(warehouse),
        [
            (1, 1, True, 1, expiry, expiry, 0),
            (2, 1, True, 2, parse_utc("2025-07-04 12:02:02"), None, 2),
        ],
    )
    assert warehouse.read(TABLE).count() == 3


def test_staged_runs_with_same_label_are_recovered_separately(spark, warehouse):
    seed_activities(warehouse, [activity(1, distance=10)])
    page_rows = feed(2, record(1, 12), fetched_at=NOON) + feed(
        1, record(1, 11), fetched_at=NOON
    )
    staging.stage_runs(warehouse, make_df(spark, RAW_PAGES_SCHEMA, page_rows))
    recovery_log = recovery.recover_batches(
        warehouse, warehouse.read(staging.STAGING), NOON
    )
    assert_rows(
        recovery_log.select("sync_id", "outcome"), [(1, "merged"), (2, "merged")]
    )
    assert_rows(read_distances(warehouse), [(1, 12)])


def test_added_columns_use_latest_record_and_are_preserved_by_merge(spark, warehouse):
    seed_activities(
        warehouse, [activity(1), activity(1), activity(2), activity(3), activity(None)]
    )
    earlier_records = [
        record(1, name="old", effort=1),
        record(2, name="old", private=True),
        record(9),
    ]
    latest_records = [
        record("1", "far", name='s"é', private=False, effort="2.5"),
        record(2, name=12, private="true", effort=1e-3),
        record(None, name="nobody"),
    ]
    pages = make_df(
        spark,
        RAW_PAGES_SCHEMA,
        [
            page(1, 1, earlier_records),
            page(2, 7, latest_records),
            page(2, 7, latest_records),
        ],
    )
    column_types = {"name": "string", "private": "boolean", "effort": "number"}
    expected = [(1, 's"é', False, 2.5)] * 2 + [(2, None, None, Decimal("0.001"))]
    expected += [(id, None, None, None) for id in (3, None)]
    for _ in range(2):
        table = add_columns(
            warehouse,
            pages,
            [NewColumn(key, key, column_types[key]) for key in column_types],
        )
        assert_rows(table.select("id", *column_types), expected)
    with warehouse.update() as txn:
        merge_into(
            txn,
            make_df(spark, ACTIVITIES_SCHEMA, [activity(1, "2020-01-01"), activity(4)]),
        )
    assert_rows(
        warehouse.read(TABLE).select("id", *column_types),
        [*expected, (4, None, None, None)],
    )
    with pytest.raises(ValueError, match="in use"):
        add_columns(warehouse, pages, [NewColumn("Distance", "effort", "number")])


def test_recovery_logs_every_batch_and_is_idempotent(spark, warehouse):
    seed_activities(warehouse, [activity(1, distance=10)])
    rows_by_age = {
        72: [activity(7)],
        5: [activity(1), activity(1)],
        4: [activity(None, distance=5)],
    }
    rows = [
        row | {"created_at": NOON - timedelta(hours=age)}
        for age in rows_by_age
        for row in rows_by_age[age]
    ]
    staged = make_df(spark, STAGED_ACTIVITIES_SCHEMA, rows)

    recovery_log = recovery.recover_batches(warehouse, staged, NOON)
    assert_rows(
        recovery_log.select("row_count", "outcome"),
        [(1, "expired"), (2, "failed"), (1, "merged")],
    )
    assert recovery.recover_batches(warehouse, staged, NOON).isEmpty()
    assert_rows(read_distances(warehouse), [(1, 10), (None, 5)])


def test_conflicting_batches_are_reported_with_the_conflicting_id(spark, warehouse):
    seed_activities(warehouse, [activity(1, distance=10)])
    id_pairs = [(1, 1), (1, 2), (2, 1), (3, 3)]
    rows = [
        activity(id, athlete_id=athlete_id, created_at=NOON)
        for athlete_id, id in id_pairs
    ]
    recovery.merge_latest_batches(
        warehouse, make_df(spark, STAGED_ACTIVITIES_SCHEMA, rows)
    )
    assert_rows(warehouse.read(recovery.MERGE_CONFLICTS), [(1, NOON, 1), (2, NOON, 1)])
    assert_rows(read_distances(warehouse), [(1, 10), (3, 1000)])

    unchanged = recovery.merge_latest_batches(
        warehouse, make_df(spark, STAGED_ACTIVITIES_SCHEMA, [])
    )
    assert_rows(unchanged.select("id", "action"), [(1, "kept"), (3, "kept")])


def test_backfill_is_idempotent_and_rejects_invalid_dates(spark, warehouse):
    seed_activities(warehouse, [activity(1, distance=10), activity(None, distance=5)])
    changes = make_df(
        spark, UPSTREAM_CHANGES_SCHEMA, [change(1, 1, NOON), change(2, 2, NOON)]
    )
    for _ in range(2):
        assert backfill.backfill(warehouse, changes, "2025-6-1", "2025-6-2") == 2
        assert_rows(read_distances(warehouse), [(1, 1000), (2, 1000), (None, 5)])
    with pytest.raises(ValueError):
        backfill.backfill(warehouse, changes, "2025-06-01", "2025-06-31")


def test_lookback_syncs_resume_at_the_first_unfinished_run(
    spark, warehouse, monkeypatch
):
    seed_activities(warehouse, [])
    change_rows = [
        change(1, 1, "2025-06-28 10:00", start_date="2025-06-27 09:00"),
        change(2, 2, "2025-07-01 10:00", start_date="2025-06-28 00:00"),
        change(3, 3, "2025-07-01 10:00", start_date="2025-06-27 23:59"),
    ]
    changes = make_df(spark, UPSTREAM_CHANGES_SCHEMA, change_rows)
    run_times = [NOON + timedelta(days=day) for day in (-1, 0, 1)]

    inject_write_failure(monkeypatch, backfill.LOOKBACK_RUNS, after=1)
    with pytest.raises(InterruptedError):
        backfill.run_lookback_syncs(warehouse, changes, run_times, runs_per_merge=1)
    assert_rows(warehouse.read(backfill.LOOKBACK_RUNS), [(run_times[0], 1, 3)])

    backfill.run_lookback_syncs(warehouse, changes, run_times)
    assert_rows(
        warehouse.read(backfill.LOOKBACK_RUNS), list(zip(run_times, (1, 1, 0), [3] * 3))
    )
    assert_rows(
        backfill.table_with_sync_dates(warehouse).select("id", "last_synced_on"),
        [(1, date(2025, 6, 30)), (2, date(2025, 7, 1))],
    )
    for past_run_times, lookback_days in [
        ([NOON - timedelta(hours=1)], 3),
        (run_times, 4),
    ]:
        with pytest.raises(ValueError, match="not recorded"):
            backfill.run_lookback_syncs(
                warehouse, changes, past_run_times, lookback_days
            )


def test_archive_round_trip_preserves_pages(spark, small_dir, tmp_path):
    pages = read_table(spark, small_dir, "raw_pages")
    write_archive(pages, str(tmp_path))
    assert_rows(
        read_archive(spark, str(tmp_path)).drop(CORRUPT_RECORD_COLUMN),
        collect_rows(pages),
    )


def test_load_quarantines_invalid_input_and_is_idempotent(spark, warehouse, tmp_path):
    # The truncated body and the truncated line are synthetic test data.
    records = [record(1, 10), record(None), record(2, "far"), record(1, 11)]
    page_rows = [page(1, 1, records), page(2, 1, "[{")]
    archive = tmp_path / "archive"
    write_archive(make_df(spark, RAW_PAGES_SCHEMA, page_rows * 2), str(archive))
    (archive / "torn.json").write_text('{"sync_id": 1, "page": 1, "http_st\n')
    for _ in range(2):
        rebuild.load_archive(warehouse, str(archive))
        assert_rows(read_distances(warehouse), [(1, 11)])
    unusable_pages = warehouse.read(rebuild.UNUSABLE_PAGES).select("reason")
    assert_rows(unusable_pages, [("bad_body",), ("unreadable_line",)])
    quarantined = warehouse.read(rebuild.QUARANTINED_RECORDS).select(
        "position", "reason"
    )
    assert_rows(quarantined, [(2, "no_id"), (3, "mistyped")])


def test_deduplication_is_idempotent(warehouse):
    seed_activities(
        warehouse, [activity(1), activity(None)] * 2 + [activity(1, distance=2)]
    )
    rebuild.deduplicate_table(warehouse)
    assert warehouse.read(TABLE).schema == ACTIVITIES_SCHEMA
    rerun_result = rebuild.deduplicate_table(warehouse).select(
        "id", "copies", "id_conflict"
    )
    assert_rows(rerun_result, [(1, 1, True), (1, 1, True), (None, 1, False)])


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    with warehouse.update() as txn:
        txn.append("numbers", spark.range(12, numPartitions=6))
    rebuild.compact(warehouse, "numbers")
    assert len(warehouse.read("numbers").inputFiles()) == 1
    assert_rows(warehouse.read("numbers"), [(n,) for n in range(12)])


def test_moving_a_row_between_years_rewrites_only_affected_partitions(spark, warehouse):
    rows = [activity(1, "2022-05-01"), activity(2, "2023-05-01"), activity(3, None)]
    yearly.split_by_year(warehouse, make_df(spark, ACTIVITIES_SCHEMA, rows))
    files_before = warehouse.read(yearly.YEARLY_TABLE).inputFiles()

    report = yearly.merge_by_year(
        warehouse, make_df(spark, ACTIVITIES_SCHEMA, [activity(1, "2024-05-01")])
    )
    expected = [
        (0, 1, 1, 1000, False),
        (2022, 1, 0, None, True),
        (2023, 1, 1, 1000, False),
        (2024, 0, 1, 1000, True),
    ]
    assert_rows(report, expected)
    unchanged_files = set(files_before) & set(
        warehouse.read(yearly.YEARLY_TABLE).inputFiles()
    )
    assert {Path(path).parent.name for path in unchanged_files} == {
        "start_year=0",
        "start_year=2023",
    }


def test_restated_weekly_totals_match_full_recomputation(spark, warehouse, small_dir):
    create_table(warehouse, read_table(spark, small_dir, "activities"))
    changes = read_table(spark, small_dir, "upstream_changes")
    for since in (date(2025, 6, 1), date(2024, 1, 1)):
        restated = weekly.merge_and_restate(
            warehouse, activities_changed_since(changes, since), DASHBOARD
        )
        assert not restated.isEmpty()
        runs = filter_to_period(warehouse.read(TABLE), DASHBOARD.history).withColumn(
            "week", DASHBOARD.week()
        )
        assert_rows(
            warehouse.read(weekly.WEEKLY_TOTALS),
            collect_rows(compute_totals(runs, weekly.WEEK_KEY)),
        )
        # Simulate another job modifying the table without updating the weekly totals.
        rebuild.deduplicate_table(warehouse)


def test_dashboard_refresh_is_atomic(spark, warehouse, monkeypatch):
    def refresh(athlete_id):
        runs = make_df(spark, ACTIVITIES_SCHEMA, [activity(1, athlete_id=athlete_id)])
        dashboard.refresh_dashboard(runs, DASHBOARD, warehouse)

    def read_athlete_ids():
        return dashboard.read_dashboard(warehouse).select("athlete_id").distinct()

    refresh(1)
    inject_write_failure(monkeypatch, dashboard.PACE_PANEL)
    with pytest.raises(InterruptedError):
        refresh(2)
    assert_rows(read_athlete_ids(), [(1,)])
    refresh(2)
    assert_rows(read_athlete_ids(), [(2,)])
