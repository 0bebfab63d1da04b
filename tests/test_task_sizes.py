"""Tests that task size stays bounded as tables grow, using rows per output file as a proxy."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paceline.ingest.batches import get_latest_batches
from paceline.ingest.feeds import decode_feeds
from paceline.jobs import recovery, repair, sync, weekly, yearly
from paceline.jobs.table import TABLE
from paceline.operators.joins import SizeAwareJoiner
from paceline.operators.merge import collapse_batches, upsert
from paceline.operators.sizes import TASK_ROWS_SETTING
from paceline.operators.skew import HOT_KEY_SETTING
from paceline.plans.common import DASHBOARD_CALENDAR
from paceline.schemas import (
    ACTIVITIES_SCHEMA,
    RAW_PAGES_SCHEMA,
    STAGED_ACTIVITIES_SCHEMA,
    SYNC_REQUESTS_SCHEMA,
    UPSTREAM_CHANGES_SCHEMA,
)
from paceline.sources.feed import RecordedTransport
from paceline.sources.scratch import hold
from paceline.sources.warehouse import Transaction
from paceline.streaming import activities, changes
from tests.builders import (
    NOON,
    activity,
    change,
    feed,
    make_df,
    record,
    request,
    seed_activities,
)
from tests.compare import assert_rows, collect_rows
from tests.test_streaming import LandingZone

MAX_ROWS_PER_TASK = 100

# One activity per athlete, all on the same day. The source updates the first and inserts another.
TARGET_ROWS = [activity(n, athlete_id=n) for n in range(1, 601)]
SOURCE_ROWS = [activity(1, distance=7000), activity(601, distance=2000)]
PAGES = feed(1, record(1, 7000), record(601, 2000))
EXPECTED_MERGED_ROWS = [(1, 7000), (601, 2000), *((n, 1000) for n in range(2, 601))]


@pytest.fixture(autouse=True)
def as_if_large(settings):
    with settings(
        {
            TASK_ROWS_SETTING: str(MAX_ROWS_PER_TASK),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


def assert_rows_per_file_bounded(df):
    assert (
        max(Counter(collect_rows(df.select(F.input_file_name()))).values())
        < 1.5 * MAX_ROWS_PER_TASK
    )


def assert_merged_in_bounded_tasks(table_df):
    assert_rows(table_df.select("id", "distance"), EXPECTED_MERGED_ROWS)
    assert_rows_per_file_bounded(table_df)


def make_sync_inputs(spark, *extra_requests):
    return make_df(spark, RAW_PAGES_SCHEMA, PAGES), make_df(
        spark, SYNC_REQUESTS_SCHEMA, [request(1), *extra_requests]
    )


def test_streaming_curves_bound_task_size_within_one_year(spark, warehouse, tmp_path):
    seed_activities(warehouse, TARGET_ROWS)
    pages_stream = LandingZone(spark, tmp_path / "pages", RAW_PAGES_SCHEMA).after(
        *PAGES
    )
    activities.maintain_table_and_curves(
        warehouse, pages_stream, DASHBOARD_CALENDAR.history
    ).awaitTermination()
    curves_df = activities.read_curves(warehouse).select(
        "athlete_id", "cumulative_distance"
    )
    assert_rows(curves_df, [(1, 9), *((n, 1) for n in range(2, 601))])
    assert_rows_per_file_bounded(warehouse.read(activities.CURVES))
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_streaming_merge_bounds_task_size_within_one_day(spark, warehouse, tmp_path):
    seed_activities(warehouse, TARGET_ROWS)
    records = [record(id, distance) for id, distance in EXPECTED_MERGED_ROWS]
    pages_stream = LandingZone(spark, tmp_path / "pages", RAW_PAGES_SCHEMA).after(
        *feed(1, *records)
    )
    activities.maintain_table(warehouse, pages_stream).awaitTermination()
    assert_rows_per_file_bounded(warehouse.read(activities.MERGED_RECORDS))
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_upsert_bounds_task_size_in_both_joins(spark):
    target_df = spark.range(1000).withColumn("value", F.lit(1))
    merged_df = hold(
        upsert(target_df, spark.range(500, 1500).withColumn("value", F.lit(2)))
    )
    counts_df = merged_df.groupBy("action", "value").count()
    assert_rows(
        counts_df, [("kept", 1, 500), ("updated", 2, 500), ("inserted", 2, 500)]
    )
    assert_rows_per_file_bounded(merged_df)


def test_weekly_totals_bound_task_size_within_one_month(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    restated_df = weekly.merge_and_restate(
        warehouse, make_df(spark, ACTIVITIES_SCHEMA, SOURCE_ROWS), DASHBOARD_CALENDAR
    )
    assert_rows(restated_df.drop("week"), [(1, "changed", 1, 9)])
    assert_rows_per_file_bounded(warehouse.read(weekly.WEEKLY_TOTALS))


def test_sync_from_api_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    pages_df, requests_df = make_sync_inputs(spark)
    sync.sync_from_api(warehouse, requests_df, RecordedTransport(pages_df))
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_sync_landed_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    assert_rows(
        sync.sync_landed(warehouse, *make_sync_inputs(spark)), [(1, 1, "ok", 2, 1, 1)]
    )
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_sync_with_failed_run_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    sync.sync_landed(warehouse, *make_sync_inputs(spark, request(2)))
    assert_rows(
        warehouse.read(sync.RUN_ERRORS).select("sync_id", "reason"),
        [(2, "missing_page")],
    )
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_sync_with_expired_staging_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    dropped_at = NOON + timedelta(days=4)
    sync.sync_landed(
        warehouse, *make_sync_inputs(spark, request(2, requested_at=dropped_at))
    )
    lifetimes_df = sync.staged_run_lifetimes(warehouse)
    assert_rows(
        lifetimes_df.select("row_count", "dropped_at", "rows_left"),
        [(2, dropped_at, 0)],
    )
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_yearly_split_and_merge_bound_task_size_for_large_partition(spark, warehouse):
    yearly.split_by_year(warehouse, make_df(spark, ACTIVITIES_SCHEMA, TARGET_ROWS))
    assert_rows_per_file_bounded(warehouse.read(yearly.YEARLY_TABLE))
    yearly.merge_by_year(warehouse, make_df(spark, ACTIVITIES_SCHEMA, SOURCE_ROWS))
    assert_merged_in_bounded_tasks(warehouse.read(yearly.YEARLY_TABLE))


def test_sync_and_compare_pace_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS)
    pace_df = sync.sync_and_compare_pace(
        warehouse, *make_sync_inputs(spark), DASHBOARD_CALENDAR
    )
    assert_rows(
        pace_df.filter("km_before != km_after").select("athlete_id", "km_after"),
        [(1, 9)],
    )
    assert_merged_in_bounded_tasks(warehouse.read(TABLE))


def test_repair_does_not_rescan_change_log_when_staging(spark, warehouse, monkeypatch):
    inserts = [change(n, n, "2025-06-02") for n in (1, 2, 3, 4)]
    edits = [
        change(5, 1, "2025-06-03", distance=7000),
        change(6, 2, "2025-06-03", is_deleted=True),
        change(7, 3, "2025-06-03", start_date="2025-06-02"),
    ]
    change_log_df = hold(
        make_df(spark, UPSTREAM_CHANGES_SCHEMA, inserts + edits + edits)
    )
    input_files = []

    def spy_on_stage(txn, name, df, stage=repair.stage):
        input_files.extend(df.inputFiles())
        return stage(txn, name, df)

    monkeypatch.setattr(repair, "stage", spy_on_stage)
    seed_activities(warehouse, TARGET_ROWS[:1])
    failed_requests_df = make_df(
        spark, SYNC_REQUESTS_SCHEMA, [request(1, "2025-05-30", "2025-06-02")]
    )
    table_df = repair.sync_and_repair(
        warehouse,
        make_df(spark, RAW_PAGES_SCHEMA, []),
        failed_requests_df,
        change_log_df,
    )
    expected = [(1, 7000, "updated"), (4, 1000, "inserted")]
    assert_rows(table_df.select("id", "distance", "action"), expected)
    assert input_files and not set(input_files) & set(change_log_df.inputFiles())


def test_mirror_rewrite_avoids_shuffle_joins(
    spark, warehouse, tmp_path, settings, monkeypatch, capsys
):
    rng = random.Random(1)
    change_log = [
        change(
            n,
            id,
            NOON - timedelta(days=rng.randrange(90)),
            is_deleted=n % 7 == 0,
            distance=n,
        )
        for n, id in enumerate(rng.choices([0] * 200 + [*range(600)], k=1200))
    ]

    def explain_and_rewrite(
        txn, name, partitions, df, rewrite=Transaction.rewrite, **options
    ):
        df.explain()
        return rewrite(txn, name, partitions, df, **options)

    monkeypatch.setattr(Transaction, "rewrite", explain_and_rewrite)
    landing_zone = LandingZone(spark, tmp_path / "changes", UPSTREAM_CHANGES_SCHEMA)
    with settings({HOT_KEY_SETTING: "50"}):
        for batch in (change_log[:700], change_log[500:]):
            changes.maintain_mirror(
                warehouse, landing_zone.after(*batch)
            ).awaitTermination()

    latest_by_id = {
        row["id"]: row for row in sorted(change_log, key=lambda row: row["changed_at"])
    }
    expected = [
        (id, row["distance"])
        for id, row in latest_by_id.items()
        if not row["is_deleted"]
    ]
    assert_rows(changes.read_mirror(warehouse).select("id", "distance"), expected)
    plans = capsys.readouterr().out
    assert (
        "Exchange" in plans
        and "SortMergeJoin" not in plans
        and "ShuffledHashJoin" not in plans
    )
    assert_rows_per_file_bounded(warehouse.read(changes.MIRROR))


def test_high_row_count_input_is_not_broadcast_despite_small_byte_size(
    spark, settings, capsys
):
    target_df = hold(spark.range(1000).withColumn("value", F.lit(1)))
    source_df = hold(spark.range(500, 1500).withColumn("value", F.lit(2)))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        merged_df = upsert(target_df, source_df)
        merged_df.explain()
        counts_df = hold(merged_df).groupBy("action", "value").count()
    assert_rows(
        counts_df, [("kept", 1, 500), ("updated", 2, 500), ("inserted", 2, 500)]
    )
    assert "Broadcast" not in capsys.readouterr().out


def test_latest_batches_bound_task_size_for_many_athletes(spark, warehouse, settings):
    older_rows = [row | {"created_at": NOON - timedelta(days=1)} for row in TARGET_ROWS]
    newer_rows = [row | {"created_at": NOON, "distance": 2000} for row in TARGET_ROWS]
    staged_df = hold(
        make_df(
            spark, STAGED_ACTIVITIES_SCHEMA, older_rows + newer_rows + newer_rows[:1]
        )
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        seed_activities(warehouse, TARGET_ROWS)
        table_df = recovery.merge_latest_batches(warehouse, staged_df)
        latest_df = hold(get_latest_batches(staged_df))
    counts_df = table_df.groupBy("action", "distance").count()
    assert_rows(counts_df, [("kept", 1000, 1), ("updated", 2000, 599)])
    assert_rows_per_file_bounded(latest_df)
    assert_rows_per_file_bounded(warehouse.read(TABLE))


def test_hot_key_aggregation_is_split_across_tasks(spark, settings):
    skewed_df = hold(spark.range(2000).selectExpr("IF(id < 1000, id, NULL) AS id"))

    def count_by_key_and_task(df):
        return df.groupBy("id", F.spark_partition_id().alias("task")).count()

    with settings({HOT_KEY_SETTING: "50"}):
        counts_df = hold(
            SizeAwareJoiner(skewed_df, "id").per_key(count_by_key_and_task)
        )
    assert_rows(
        counts_df.groupBy("id").sum("count"),
        [(None, 1000), *((n, 1) for n in range(1000))],
    )
    assert (
        max(count for _, count in collect_rows(counts_df.groupBy("task").sum("count")))
        < 1.5 * MAX_ROWS_PER_TASK
    )


def make_runs_per_athlete(spark, *extra_requests):
    """Build pages and requests for one sync run per athlete, doubling each activity's distance."""
    pages = [
        page for n in range(1, 601) for page in feed(n, record(n, 2000), athlete_id=n)
    ]
    requests = [*(request(n, athlete_id=n) for n in range(1, 601)), *extra_requests]
    return hold(make_df(spark, RAW_PAGES_SCHEMA, pages)), hold(
        make_df(spark, SYNC_REQUESTS_SCHEMA, requests)
    )


def test_recorded_transport_bounds_task_size_for_many_runs(spark):
    pages_df, requests_df = make_runs_per_athlete(spark, request(601))
    attached_df = hold(RecordedTransport(pages_df.union(pages_df)).attach(requests_df))
    assert_rows(
        attached_df.groupBy(F.array_size("attachment")).count(), [(2, 600), (None, 1)]
    )
    assert_rows_per_file_bounded(attached_df)


def test_recorded_transport_shuffles_only_requested_pages(spark, capsys):
    pages_df, requests_df = make_runs_per_athlete(spark)
    attached_df = RecordedTransport(pages_df).attach(
        requests_df.filter("sync_id < athlete_id % 3 + 1")
    )
    attached_df.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan.rpartition("Exchange hashpartitioning")[2]
    assert_rows(
        attached_df.select("sync_id", F.array_size("attachment")), [(1, 2), (2, 2)]
    )


def test_decode_feeds_distributes_large_pages_across_tasks(spark):
    pages = [feed(n, *map(record, range(50)))[0] for n in range(40)]
    decoded_df = hold(decode_feeds(make_df(spark, RAW_PAGES_SCHEMA, pages + pages)))
    assert_rows(
        decoded_df.select("sync_id", "record_count"), [(n, 50) for n in range(40)]
    )
    assert len(decoded_df.inputFiles()) >= 10


def test_staging_and_run_log_bound_task_size_for_many_runs(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS[:400])
    run_log_df = sync.sync_landed(warehouse, *make_runs_per_athlete(spark))
    counts_df = run_log_df.groupBy("outcome", "matched", "inserted").count()
    assert_rows(counts_df, [("ok", 1, 0, 400), ("ok", 0, 1, 200)])
    assert_rows(
        warehouse.read(TABLE).select("id", "distance"),
        [(n, 2000) for n in range(1, 601)],
    )
    assert_rows_per_file_bounded(warehouse.read(sync.SYNC_STAGING))
    assert_rows_per_file_bounded(warehouse.read(sync.RUN_LOG))


def test_collapse_batches_bounds_task_size_for_many_ids(spark):
    batches_df = hold(
        spark.range(1200).selectExpr(
            "id % 600 AS id", "id DIV 600 AS turn", "id AS value"
        )
    )
    collapsed_df = hold(collapse_batches(batches_df, ["turn"], ["value"]))
    assert_rows(
        collapsed_df.select("id", "value", "first_turn.turn"),
        [(n, n + 600, 0) for n in range(600)],
    )
    assert_rows_per_file_bounded(collapsed_df)


def test_error_logging_bounds_task_size_during_outage(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS[:1])
    pages_df, requests_df = make_runs_per_athlete(spark)
    sync.sync_landed(
        warehouse, pages_df.withColumn("http_status", F.lit(503)), requests_df
    )
    errors_df = warehouse.read(sync.RUN_ERRORS)
    expected = [(n, "http_error", 1, 503) for n in range(1, 601)]
    assert_rows(errors_df.select("sync_id", "reason", "page", "http_status"), expected)
    assert_rows_per_file_bounded(errors_df)


def test_partial_expiry_of_large_staging_partition_bounds_task_size(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS[:1])
    dropped_at = NOON + timedelta(days=3, minutes=101)
    sync.sync_landed(
        warehouse, *make_runs_per_athlete(spark, request(601, requested_at=dropped_at))
    )
    lifetimes_df = hold(sync.staged_run_lifetimes(warehouse))
    expected = [(n, dropped_at, 0) if n <= 100 else (n, None, 1) for n in range(1, 601)]
    assert_rows(lifetimes_df.select("sync_id", "dropped_at", "rows_left"), expected)
    assert_rows_per_file_bounded(warehouse.read(sync.SYNC_STAGING))
    assert_rows_per_file_bounded(lifetimes_df)


def test_pace_comparison_bounds_task_size_for_many_athletes(spark, warehouse):
    seed_activities(warehouse, TARGET_ROWS[:400])
    pace_df = hold(
        sync.sync_and_compare_pace(
            warehouse, *make_runs_per_athlete(spark), DASHBOARD_CALENDAR
        )
    )
    expected = [(n, 1 if n <= 400 else None, 2) for n in range(1, 601)]
    assert_rows(pace_df.select("athlete_id", "km_before", "km_after"), expected)
    assert_rows_per_file_bounded(pace_df)
