"""Tests for sync windows and for pagination rules in landed pages and the paginated source."""

from datetime import date

import pytest
from pyspark import TaskContext

from paceline.ingest.feeds import feed_completeness
from paceline.ingest.windows import (
    checked_date,
    requests_for_athletes,
    resolve_windows,
    split_requests,
)
from paceline.schemas import RAW_PAGES_SCHEMA, SYNC_REQUESTS_SCHEMA
from paceline.sources.feed import RecordedTransport, read_feeds
from paceline.sources.paging import Response
from paceline.sources.scratch import hold
from tests.builders import NOON, parse_utc, make_df, page, request
from tests.compare import assert_rows, collect_rows

# Deliberately invalid date strings.
MALFORMED_DATES = (
    "2023-02-30",
    "2025-06-01 ",
    "2025-06-01\n",
    " ",
    "25-06-01",
    "0000-01-01",
    "2025-06",
)


def make_pages_with_sizes(sync_id, sizes):
    return [
        page(sync_id, page_number, [{}] * size)
        for page_number, size in enumerate(sizes, 1)
    ]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        *make_pages_with_sizes(1, [0]),
        *make_pages_with_sizes(2, [100, 7, 100, 0]) * 2,
        *make_pages_with_sizes(3, [2, 0, 5]),
        *make_pages_with_sizes(4, [100] * 99 + [0]),
        *make_pages_with_sizes(5, [1] * 100 + [0]),
        *make_pages_with_sizes(6, [3]),
        page(6, 2, [], http_status=429),
        *make_pages_with_sizes(7, [3]),
        page(7, 3, []),
        page(8, 1, '{"message": "x"}'),
        page(9, 0, []),
    ]
    return make_df(spark, RAW_PAGES_SCHEMA, rows)


def test_feed_stops_at_first_missing_failed_or_empty_page(pages):
    expected = [
        (1, "complete", 1, 0),
        (2, "complete", 4, 207),
        (3, "complete", 2, 2),
        (4, "complete", 100, 9900),
        (5, "overflow", None, 100),
        (6, "http_error", 2, 3),
        (7, "missing_page", 2, 3),
        (8, "bad_body", 1, 0),
        (9, "missing_page", 1, 0),
    ]
    assert_rows(feed_completeness(pages), expected)


def test_source_paginates_until_stop_page_and_skips_malformed_dates(spark, pages):
    requests = [request(1, "soon"), *(request(n) for n in range(2, 11))]
    windows = resolve_windows(make_df(spark, SYNC_REQUESTS_SCHEMA, requests))
    call_counts = (
        read_feeds(windows, RecordedTransport(pages)).groupBy("sync_id").count()
    )
    assert dict(collect_rows(call_counts)) == {
        2: 4,
        3: 2,
        4: 100,
        5: 100,
        6: 2,
        7: 2,
        8: 1,
        9: 1,
        10: 1,
    }


def test_window_bounds_are_resolved_independently(spark):
    cases = {
        (None, None): ("ok", 1751068800, 1751414400),
        ("", ""): ("ok", 1751068800, 1751414400),
        ("2023-01-01", "2023-05-01"): ("ok", 1672531200, 1682899200),
        ("2023-1-1", None): ("ok", 1672531200, 1751414400),
        ("0001-01-01", "9999-12-31"): ("ok", -62135596800, 253402214400),
        (None, "2025-06-28"): ("empty", 1751068800, 1751068800),
        **{(text, None): ("malformed", None, None) for text in MALFORMED_DATES},
        ("2023-01-01", "soon"): ("malformed", None, None),
    }
    requests = make_df(
        spark,
        SYNC_REQUESTS_SCHEMA,
        [request(n, *dates) for n, dates in enumerate(cases)],
    )
    windows = resolve_windows(requests).orderBy("sync_id")
    assert collect_rows(windows, "status", "after_epoch", "before_epoch") == list(
        cases.values()
    )


def test_windows_support_local_time_zone(spark):
    requests = make_df(
        spark, SYNC_REQUESTS_SCHEMA, [request(1, requested_at="2025-03-11 03:00")]
    )
    windows = resolve_windows(requests, zone="US/Pacific").select(
        "window_start", "window_end"
    )
    assert_rows(
        windows, [(parse_utc("2025-03-07 08:00"), parse_utc("2025-03-11 07:00"))]
    )


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_job_argument_validation_rejects_malformed_dates(text):
    assert checked_date("2023-1-5") == date(2023, 1, 5)
    with pytest.raises(ValueError):
        checked_date(text)


def test_sync_ids_are_deterministic(spark):
    athletes = make_df(spark, "athlete_id long", [(1,), (2,), (2,)])
    first_ids, rerun_ids, other_window_ids = (
        set(collect_rows(requests_for_athletes(athletes, NOON, start), "sync_id"))
        for start in (None, None, "2025-01-01")
    )
    assert (
        len(first_ids) == 2
        and first_ids == rerun_ids
        and not first_ids & other_window_ids
    )


def test_split_requests_covers_window_without_overlap_and_preserves_malformed_requests(
    spark,
):
    requests = make_df(
        spark, SYNC_REQUESTS_SCHEMA, [request(1, "2025-6-10"), request(2, "soon")]
    )
    expected = [
        ("2025-06-10", "2025-06-20"),
        ("2025-06-20", "2025-06-30"),
        ("2025-06-30", "2025-07-02"),
        ("soon", None),
    ]
    assert_rows(
        split_requests(requests, 10, NOON).select("start_date", "end_date"), expected
    )


def test_task_retry_mid_feed_does_not_duplicate_rows(spark):
    def fail_on_first_attempt(call, _):
        if call.page == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")
        return Response(200, "[{}]" if call.page < 4 else "[]")

    transport = RecordedTransport(
        make_df(spark, RAW_PAGES_SCHEMA, []), caller=fail_on_first_attempt
    )
    fetched_pages = read_feeds(
        resolve_windows(make_df(spark, SYNC_REQUESTS_SCHEMA, [request(1)])), transport
    )
    assert_rows(hold(fetched_pages).select("page"), [(1,), (2,), (3,), (4,)])
