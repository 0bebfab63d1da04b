"""Streaming tests covering restarts, last-batch replay, and late or duplicate rows."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from paceline.functions.dates import Period
from paceline.jobs.table import TABLE
from paceline.schemas import (
    RAW_PAGES_SCHEMA,
    SYNC_REQUESTS_SCHEMA,
    UPSTREAM_CHANGES_SCHEMA,
)
from paceline.sources.landing import replay_as_stream, read_file_stream
from paceline.streaming import activities, changes, monitoring, release
from tests.builders import (
    NOON,
    activity,
    parse_utc,
    change,
    make_df,
    page,
    record,
    request,
    seed_activities,
)
from tests.compare import assert_rows, collect_rows

YEAR = Period(date(2025, 1, 1), date(2026, 1, 1))


class LandingZone:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def after(self, *rows):
        """Append rows to the landing folder and return a streaming DataFrame over the folder."""
        make_df(self.spark, self.schema, list(rows)).write.mode("append").parquet(
            self.folder
        )
        return read_file_stream(self.spark, self.folder, self.schema)


@pytest.fixture
def pages(spark, tmp_path):
    return LandingZone(spark, tmp_path / "pages", RAW_PAGES_SCHEMA)


@pytest.fixture
def change_log(spark, tmp_path):
    return LandingZone(spark, tmp_path / "changes", UPSTREAM_CHANGES_SCHEMA)


def run_and_simulate_crash(warehouse, query):
    """Wait for the query to finish, then delete its last checkpoint commit to simulate a crash."""
    query.awaitTermination()
    batch_id = query.lastProgress.batchId
    [commits_dir] = Path(warehouse.path).glob("_checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_late_and_duplicate_pages_do_not_overwrite_newer_records(warehouse, pages):
    seed_activities(warehouse, [activity(1, distance=10), activity(1, distance=10)])
    newer_page = page(2, 1, [record(1, 12), record(2, 22), record(None, 5)])
    invalid_page = page(3, 1, [record(1, 13), record(4, "far")])
    older_page = page(1, 1, [record(1, 11), record(2, 21), record(3, 31)])

    run_and_simulate_crash(
        warehouse,
        activities.maintain_table(warehouse, pages.after(newer_page, invalid_page)),
    )
    activities.maintain_table(
        warehouse, pages.after(older_page, newer_page, invalid_page)
    ).awaitTermination()

    table_df = warehouse.read(TABLE).select("id", "distance")
    assert_rows(table_df, [(1, 12), (1, 12), (2, 22), (3, 31), (None, 5)])
    quarantine_df = warehouse.read(activities.REJECTED_PAGES).select("body", "reason")
    assert_rows(quarantine_df, [(invalid_page["body"], "mistyped")])


def test_batch_of_recent_records_does_not_rewrite_old_partitions(warehouse, pages):
    seed_activities(warehouse, [activity(1, "2021-03-04"), activity(2)])
    first_page = page(1, 1, [record(2), record(3)], fetched_at="2025-06-02")
    activities.maintain_table(warehouse, pages.after(first_page)).awaitTermination()
    before = warehouse.snapshot().folders(TABLE)

    query = activities.maintain_table(
        warehouse, pages.after(page(2, 1, [record(2), record(None)]))
    )
    query.awaitTermination()
    after = warehouse.snapshot().folders(TABLE)
    assert after[202103] == before[202103] and after[202506] != before[202506]
    latest_versions = [
        (2, parse_utc("2025-07-01 12:02:01"), 2, 1, 1),
        (3, parse_utc("2025-06-02"), 1, 1, 2),
    ]
    assert_rows(warehouse.read(activities.MERGED_RECORDS), latest_versions)
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_start_date_change_recomputes_curve_and_removes_old_day(warehouse, pages):
    seed_activities(
        warehouse, [activity(1, "2025-01-02", 1000), activity(2, "2025-01-09", 2000)]
    )
    insert_page = page(1, 1, [record(3, 4000, "2025-01-05T00:00:00Z")])
    update_page = page(2, 1, [record(1, None, "2025-01-01T00:00:00Z")])

    def start_stream(*rows):
        return activities.maintain_table_and_curves(warehouse, pages.after(*rows), YEAR)

    def read_curve():
        return activities.read_curves(warehouse)

    run_and_simulate_crash(warehouse, start_stream(insert_page))
    assert_rows(read_curve(), [(1, 2025, 2, 1), (1, 2025, 5, 5), (1, 2025, 9, 7)])

    start_stream(update_page, insert_page).awaitTermination()
    assert_rows(read_curve(), [(1, 2025, 1, None), (1, 2025, 5, 4), (1, 2025, 9, 6)])


def test_only_newer_change_restores_deleted_activity(warehouse, change_log):
    deletions = [change(n, n, "2025-06-10", is_deleted=True) for n in (1, 2, 3)]
    late_changes = [
        change(4, 1, "2025-06-09"),
        change(5, 2, "2025-06-10"),
        deletions[1],
    ]

    run_and_simulate_crash(
        warehouse, changes.maintain_mirror(warehouse, change_log.after(*deletions))
    )
    changes.maintain_mirror(
        warehouse, change_log.after(*late_changes)
    ).awaitTermination()
    assert_rows(
        changes.read_mirror(warehouse).select("id", "changed_at"),
        [(2, parse_utc("2025-06-10"))],
    )


def test_updates_and_deletes_retract_old_values_from_weekly_totals(
    warehouse, change_log
):
    inserts = [
        change(n, n, "2025-06-20", start_date=f"2025-06-{n:02}") for n in (2, 9, 10, 16)
    ]
    edits = [
        change(21, 2, "2025-06-21", start_date="2025-06-02", activity_type="Ride"),
        change(22, 9, "2025-06-21", is_deleted=True),
        change(23, 10, "2025-06-21", start_date="2025-06-10", distance=None),
        change(24, 16, "2025-06-19", start_date="2025-06-23"),
    ]

    def start_stream(rows, period=YEAR):
        return changes.maintain_weekly_distance(
            warehouse, change_log.after(*rows), period
        )

    run_and_simulate_crash(warehouse, start_stream(inserts))
    start_stream(edits + inserts).awaitTermination()
    assert_rows(
        changes.read_weekly_distance(warehouse),
        [(1, date(2025, 6, 9), 1, None), (1, date(2025, 6, 16), 1, 1)],
    )
    with pytest.raises(ValueError, match="counted for"):
        start_stream([], Period(date(2024, 1, 1), None))


def test_pending_pages_survive_restart_and_runs_are_released_once(warehouse, pages):
    early_pages = [
        page(1, 3, []),
        page(1, 1, [record(1)]),
        page(2, 1, []),
        page(3, 2, []),
    ]
    late_pages = [
        page(1, 2, [record(2)]),
        page(1, 4, [record(9)]),
        page(3, 1, [record(3, "far")]),
    ]

    run_and_simulate_crash(
        warehouse,
        release.start_feed_release_stream(warehouse, pages.after(*early_pages)),
    )
    assert warehouse.read(release.RELEASED_RECORDS).isEmpty()

    release.start_feed_release_stream(
        warehouse, pages.after(*late_pages, *early_pages)
    ).awaitTermination()
    assert_rows(
        release.read_released_runs(warehouse),
        [
            (1, 3, 2, parse_utc("2025-07-01 12:01:03")),
            (2, 1, 0, parse_utc("2025-07-01 12:02:01")),
        ],
    )
    assert_rows(warehouse.read(release.RELEASED_RECORDS).select("id"), [(1,), (2,)])
    assert warehouse.read(release.PENDING_PAGES).isEmpty()


def test_api_calls_are_deduplicated_and_counted_by_event_hour(warehouse, pages):
    first_page = page(1, 1, "é", http_status=429)
    late_page = page(2, 1, None, http_status=None, fetched_at="2025-06-01 08:59:59")

    run_and_simulate_crash(
        warehouse,
        monitoring.start_api_health_stream(warehouse, pages.after(first_page)),
    )
    monitoring.start_api_health_stream(
        warehouse, pages.after(late_page, first_page)
    ).awaitTermination()
    assert_rows(
        warehouse.read(monitoring.API_HEALTH),
        [
            (NOON, 1, 0, 1, 0, 0, 0, 0, 2),
            (parse_utc("2025-06-01 08:00"), 1, 0, 0, 0, 0, 1, 0, 0),
        ],
    )


def test_pages_join_requests_regardless_of_arrival_order(
    spark, warehouse, pages, tmp_path
):
    requests = LandingZone(spark, tmp_path / "requests", SYNC_REQUESTS_SCHEMA)
    deadline = NOON + timedelta(minutes=2, seconds=600)
    early_pages = [page(2, 1, " [ ] ", fetched_at=deadline), page(9, 1, [])]
    late_pages = [page(1, 1, [record(1)]), page(1, 2, [], fetched_at=deadline)]

    def start_stream(new_requests, new_pages):
        streams = requests.after(*new_requests), pages.after(*new_pages)
        return monitoring.start_run_status_stream(warehouse, *streams)

    run_and_simulate_crash(warehouse, start_stream([request(1)], early_pages))
    start_stream([request(2), request(3)], late_pages + early_pages).awaitTermination()
    assert_rows(
        warehouse.read(monitoring.RUN_STATUS).drop("athlete_id", "requested_at"),
        [
            (1, 1, None, "unfinished"),
            (2, 1, deadline, "finished"),
            (3, 0, None, "silent"),
        ],
    )
    assert_rows(warehouse.read(monitoring.UNCLAIMED_PAGES).select("sync_id"), [(9,)])


def test_restart_raises_when_checkpoint_is_missing(warehouse, change_log, tmp_path):
    changes.maintain_mirror(
        warehouse, change_log.after(change(1, 1, NOON))
    ).awaitTermination()
    Path(warehouse.path, "_checkpoints").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="has run before"):
        changes.maintain_mirror(warehouse, change_log.after(change(2, 2, NOON)))


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    table_path = str(tmp_path / "table")
    source_df = spark.range(30, numPartitions=files)
    batches = []
    source_df.write.parquet(table_path)
    writer = replay_as_stream(
        spark, table_path, source_df.schema, batches=3
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_rows(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) == 3 and sorted(sum(batches, [])) == collect_rows(source_df)
