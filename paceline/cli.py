"""Command-line interface. Run with ``python -m paceline <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from paceline.audits.syncs import retry_requests
from paceline.functions.dates import Period
from paceline.functions.payload import VALUE_KINDS
from paceline.ingest.changes import activities_changed_since
from paceline.ingest.windows import (
    LOOKBACK_DAYS,
    requests_from_ranges,
    checked_date,
    requests_for_athletes,
    split_requests,
)
from paceline.jobs import (
    backfill,
    dashboard,
    rebuild,
    recovery,
    repair,
    staging,
    sync,
    weekly,
    widen,
    yearly,
)
from paceline.jobs.table import TABLE, create_table
from paceline.plans.catalog import all_queries
from paceline.reports import distance, pace
from paceline.reports.calendar import HISTORY_START, PACIFIC, Calendar
from paceline.schemas import ACCESS_TOKENS_SCHEMA, TABLE_SCHEMAS
from paceline.session import build_session
from paceline.sources.feed import HttpTransport
from paceline.sources.landing import read_file_stream
from paceline.sources.paging import HttpCaller
from paceline.sources.warehouse import Warehouse
from paceline.streaming import activities, changes, monitoring, release

Options = argparse.Namespace

DISTANCE_REPORTS = {
    "weekly": distance.weekly_distance,
    "daily": distance.daily_distance,
    "cumulative": distance.cumulative_distance,
    "total": distance.year_to_date_distance,
}
PACE_REPORTS = {
    "pace": (pace.dashboard_pace, pace.ad_hoc_pace),
    "status": (pace.dashboard_status, pace.ad_hoc_status),
}


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _new_column(text: str) -> widen.NewColumn:
    return widen.NewColumn(*text.split(":"))


def _now(options: Options) -> datetime:
    return options.now or datetime.now(timezone.utc)


def _read(warehouse: Warehouse, table_name: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _read_stream(
    warehouse: Warehouse, table_name: str, path: str, options: Options
) -> DataFrame:
    return read_file_stream(
        warehouse.spark,
        path,
        TABLE_SCHEMAS[table_name],
        options.files_per_batch,
        options.format,
    )


def _read_staged(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.staged:
        return _read(warehouse, "staged_activities", options.staged)
    return warehouse.read(staging.STAGING)


def _count_by(df: DataFrame, column: str = "outcome") -> DataFrame:
    return df.groupBy(column).count().orderBy(column)


def init(warehouse: Warehouse, options: Options) -> None:
    """Create the activities table, empty or from existing Parquet files."""
    initial_rows = (
        _read(warehouse, "activities", options.from_parquet)
        if options.from_parquet
        else None
    )
    create_table(warehouse, initial_rows)


def load(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the table from an archive of JSON page files."""
    rebuild.load_archive(warehouse, options.archive)


def sync_landed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync landed pages into the table."""
    pages = _read(warehouse, "raw_pages", options.pages)
    requests = (
        _read(warehouse, "sync_requests", options.requests)
        if options.requests
        else None
    )
    sync_log = sync.sync_landed(
        warehouse, pages, requests, options.start_date, options.end_date
    )
    return _count_by(sync_log)


def sync_dry_run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Log the changes a sync of landed pages would make, without modifying the table."""
    pages = _read(warehouse, "raw_pages", options.pages)
    return sync.dry_run(
        warehouse, pages, _read(warehouse, "sync_requests", options.requests)
    )


def sync_live(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync the given requests from the web API, defaulting to every athlete with a token."""
    tokens = warehouse.spark.read.schema(ACCESS_TOKENS_SCHEMA).parquet(options.tokens)
    if options.requests:
        requests = _read(warehouse, "sync_requests", options.requests)
    else:
        requests = requests_for_athletes(
            tokens, _now(options), options.start_date, options.end_date
        )
    if options.slice_days:
        requests = split_requests(requests, options.slice_days, _now(options))
    transport = HttpTransport(HttpCaller(options.url), tokens, options.connections)
    return _count_by(sync.sync_from_api(warehouse, requests, transport))


def sync_repair(warehouse: Warehouse, options: Options) -> DataFrame:
    """Sync landed pages, then backfill failed runs' date ranges from the source's change log."""
    pages = _read(warehouse, "raw_pages", options.pages)
    requests = _read(warehouse, "sync_requests", options.requests)
    change_log = _read(warehouse, "upstream_changes", options.changes)
    return _count_by(
        repair.sync_and_repair(warehouse, pages, requests, change_log), "action"
    )


def retry_plan(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the sync requests needed to fill the gaps left by logged failures."""
    ranges = retry_requests(repair.log_after_repairs(warehouse.snapshot()))
    return requests_from_ranges(ranges, _now(options))


def sync_range(warehouse: Warehouse, options: Options) -> None:
    """Backfill a date range for all athletes from the source's change log."""
    change_log = _read(warehouse, "upstream_changes", options.changes)
    backfill.backfill(warehouse, change_log, options.start, options.end)


def sync_lookback(warehouse: Warehouse, options: Options) -> None:
    """Run the default sync as of each given time, using the source's change log."""
    change_log = _read(warehouse, "upstream_changes", options.changes)
    backfill.run_lookback_syncs(
        warehouse, change_log, options.run_times, options.lookback_days
    )


def stage(warehouse: Warehouse, options: Options) -> DataFrame:
    """Stage valid sync runs from landed pages, without merging them."""
    return staging.stage_runs(warehouse, _read(warehouse, "raw_pages", options.pages))


def rejects(warehouse: Warehouse, options: Options) -> DataFrame:
    """Quarantine and list the values in landed pages that fail type validation."""
    return staging.quarantine_rejects(
        warehouse, _read(warehouse, "raw_pages", options.pages)
    )


def recover(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge the unexpired staged batches in their original order."""
    return _count_by(
        recovery.recover_batches(
            warehouse, _read_staged(warehouse, options), _now(options)
        )
    )


def merge_newest(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge each athlete's latest staged batch."""
    return _count_by(
        recovery.merge_latest_batches(warehouse, _read_staged(warehouse, options)),
        "action",
    )


def expire(warehouse: Warehouse, options: Options) -> DataFrame | None:
    """Drop expired batches from the staging datasets, without waiting for the next sync."""
    dataset_names = [options.dataset] if options.dataset else staging.STAGING_DATASETS
    batch_summaries = staging.apply_retention(
        warehouse, _now(options), dataset_names
    ).values()
    statuses = [summary.select("is_live") for summary in batch_summaries]
    return _count_by(reduce(DataFrame.union, statuses), "is_live") if statuses else None


def add_columns(warehouse: Warehouse, options: Options) -> None:
    """Add columns to the table and backfill them from each activity's latest landed record."""
    widen.add_columns(
        warehouse, _read(warehouse, "raw_pages", options.pages), options.columns
    )


def merge_weekly(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge recent source changes and restate the stored weekly totals."""
    source = activities_changed_since(
        _read(warehouse, "upstream_changes", options.changes), options.since
    )
    return weekly.merge_and_restate(
        warehouse, source, Calendar.dashboard(options.today)
    )


def merge_yearly(warehouse: Warehouse, options: Options) -> DataFrame:
    """Merge recent source changes into the year-partitioned copy of the table."""
    if yearly.YEARLY_TABLE not in warehouse.snapshot().names:
        yearly.split_by_year(warehouse, warehouse.read(TABLE))
    source = activities_changed_since(
        _read(warehouse, "upstream_changes", options.changes), options.since
    )
    return yearly.merge_by_year(warehouse, source)


def deduplicate(warehouse: Warehouse, _: Options) -> DataFrame:
    """Remove exact duplicates from the table and list the rows whose ids still conflict."""
    return rebuild.deduplicate_table(warehouse).filter("id_conflict")


def refresh_dashboard(warehouse: Warehouse, options: Options) -> None:
    """Publish the dashboard panels to a folder."""
    panel_warehouse = Warehouse(warehouse.spark, options.panels)
    calendar = Calendar.dashboard(options.today)
    table = warehouse.read(TABLE, calendar.history)
    dashboard.refresh_dashboard(table, calendar, panel_warehouse, options.goal_km)


def report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a report as of a date, using the dashboard or ad hoc calendar rules."""
    ad_hoc = options.ad_hoc
    needs_history = options.report in ("daily", "cumulative")
    calendar = (Calendar.ad_hoc if ad_hoc else Calendar.dashboard)(options.today)
    table = warehouse.read(
        TABLE, calendar.history if needs_history else calendar.this_year
    )
    if options.report in DISTANCE_REPORTS:
        return DISTANCE_REPORTS[options.report](table, calendar)
    dashboard_report, ad_hoc_report = PACE_REPORTS[options.report]
    return (ad_hoc_report if ad_hoc else dashboard_report)(
        table, calendar, goal_km=options.goal_km
    )


def sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's datasets."""
    warehouse.register_views()
    return warehouse.spark.sql(options.statement)


def compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a dataset's small files."""
    rebuild.compact(warehouse, options.dataset_name)


def superseded(warehouse: Warehouse, _: Options) -> None:
    """Print the folders that the latest snapshot no longer references, without deleting them."""
    for path in warehouse.superseded_folders():
        print(path)


def stream_table(warehouse: Warehouse, options: Options) -> None:
    """Stream pages from a landing folder into the table."""
    pages = _read_stream(warehouse, "raw_pages", options.pages, options)
    activities.maintain_table(warehouse, pages, options.every).awaitTermination()


def stream_curves(warehouse: Warehouse, options: Options) -> None:
    """Stream pages from a landing folder to update the table and the cumulative curves."""
    pages = _read_stream(warehouse, "raw_pages", options.pages, options)
    period = Period(HISTORY_START, None, PACIFIC)
    activities.maintain_table_and_curves(
        warehouse, pages, period, options.every
    ).awaitTermination()


def stream_mirror(warehouse: Warehouse, options: Options) -> None:
    """Stream changes from a landing folder to maintain a mirror of the source."""
    change_log = _read_stream(warehouse, "upstream_changes", options.changes, options)
    changes.maintain_mirror(warehouse, change_log, options.every).awaitTermination()


def stream_weekly(warehouse: Warehouse, options: Options) -> None:
    """Stream changes from a landing folder to maintain weekly running distance since a date."""
    change_log = _read_stream(warehouse, "upstream_changes", options.changes, options)
    period = Period(options.since, None, PACIFIC)
    changes.maintain_weekly_distance(
        warehouse, change_log, period, every=options.every
    ).awaitTermination()


def stream_release(warehouse: Warehouse, options: Options) -> None:
    """Stream landed pages and emit each run's records once its feed is complete and valid."""
    pages = _read_stream(warehouse, "raw_pages", options.pages, options)
    release.start_feed_release_stream(
        warehouse, pages, options.every
    ).awaitTermination()


def stream_health(warehouse: Warehouse, options: Options) -> None:
    """Stream pages from a landing folder to track hourly API call and error counts."""
    pages = _read_stream(warehouse, "raw_pages", options.pages, options)
    monitoring.start_api_health_stream(
        warehouse, pages, options.every
    ).awaitTermination()


def stream_timeouts(warehouse: Warehouse, options: Options) -> None:
    """Stream requests and pages from landing folders to track whether each run timed out."""
    requests = _read_stream(warehouse, "sync_requests", options.requests, options)
    pages = _read_stream(warehouse, "raw_pages", options.pages, options)
    query = monitoring.start_run_status_stream(
        warehouse, requests, pages, every=options.every
    )
    query.awaitTermination()


ARGUMENTS = {
    "archive": {"help": "folder of JSON page files"},
    "pages": {"help": "path of the landed pages"},
    "requests": {"help": "path of the sync requests"},
    "changes": {"help": "path of the source's change log"},
    "url": {"help": "address of the API's activity list"},
    "tokens": {"help": "Parquet table of athlete_id and access_token"},
    "start": {"help": "first date"},
    "end": {"help": "date after the last"},
    "since": {"type": checked_date, "help": "first date"},
    "run_times": {
        "type": _instant,
        "nargs": "+",
        "help": "times such as 2025-07-01T12:00",
    },
    "panels": {"help": "folder for the panels"},
    "dataset_name": {"help": "name of the dataset"},
    "report": {"choices": [*DISTANCE_REPORTS, *PACE_REPORTS], "help": "which report"},
    "columns": {
        "type": _new_column,
        "nargs": "+",
        "help": f"name:key:{'|'.join(VALUE_KINDS)}",
    },
    "statement": {"help": "the SQL text"},
    "--from-parquet": {"help": "existing activities, which are copied in"},
    "--requests": {"help": "path of the sync requests"},
    "--staged": {
        "help": "path of staged activities (default: those staged in the warehouse)"
    },
    "--start-date": {"help": f"first date (default: {LOOKBACK_DAYS} days ago)"},
    "--end-date": {"help": "date after the last (default: tomorrow)"},
    "--now": {"type": _instant, "help": "the time to take as the present"},
    "--today": {
        "type": checked_date,
        "help": "the report date (default: the current one)",
    },
    "--ad-hoc": {"action": "store_true", "help": "use UTC, Sunday weeks and no cutoff"},
    "--goal-km": {"type": float, "default": pace.GOAL_KM, "help": "the yearly goal"},
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days that a run re-reads",
    },
    "--slice-days": {
        "type": int,
        "help": "fetch long ranges in slices of so many days",
    },
    "--connections": {
        "type": int,
        "default": 64,
        "help": "most calls in flight at once",
    },
    "--dataset": {
        "choices": staging.STAGING_DATASETS,
        "help": "only this staging dataset",
    },
    "--every": {"help": "keep running, with a batch every interval such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of landing files",
    },
}

_DATE_OPTIONS = ("--requests", "--start-date", "--end-date")
_STREAM_OPTIONS = ("--every", "--files-per-batch", "--format")

# Maps each job to the CLI arguments it takes after the warehouse path.
JOBS: dict[Callable[[Warehouse, Options], DataFrame | None], tuple[str, ...]] = {
    init: ("--from-parquet",),
    load: ("archive",),
    sync_landed: ("pages", *_DATE_OPTIONS),
    sync_dry_run: ("pages", "requests"),
    sync_live: (
        "url",
        "tokens",
        *_DATE_OPTIONS,
        "--now",
        "--slice-days",
        "--connections",
    ),
    sync_repair: ("pages", "requests", "changes"),
    retry_plan: ("--now",),
    sync_range: ("changes", "start", "end"),
    sync_lookback: ("changes", "run_times", "--lookback-days"),
    stage: ("pages",),
    rejects: ("pages",),
    recover: ("--staged", "--now"),
    merge_newest: ("--staged",),
    expire: ("--dataset", "--now"),
    add_columns: ("pages", "columns"),
    merge_weekly: ("changes", "since", "--today"),
    merge_yearly: ("changes", "since"),
    deduplicate: (),
    refresh_dashboard: ("panels", "--today", "--goal-km"),
    report: ("report", "--today", "--ad-hoc", "--goal-km"),
    sql: ("statement",),
    compact: ("dataset_name",),
    superseded: (),
    stream_table: ("pages", *_STREAM_OPTIONS),
    stream_curves: ("pages", *_STREAM_OPTIONS),
    stream_mirror: ("changes", *_STREAM_OPTIONS),
    stream_weekly: ("changes", "since", *_STREAM_OPTIONS),
    stream_release: ("pages", *_STREAM_OPTIONS),
    stream_health: ("pages", *_STREAM_OPTIONS),
    stream_timeouts: ("requests", "pages", *_STREAM_OPTIONS),
}

# Successful outcomes for jobs that return outcome counts. Any other outcome fails the command.
_SUCCESS_OUTCOMES = {
    sync_landed: ["ok"],
    sync_live: ["ok"],
    recover: ["merged", "expired"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paceline", description="Sync and report on activities."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="Run a ready-made query."
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="as shown by 'list'"
    )
    query_parser.add_argument("data_dir", help="folder of input tables")

    for job, arg_names in JOBS.items():
        summary = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, parents=[output_parser], help=summary, description=summary
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("warehouse", help="folder of the warehouse")
        for arg_name in arg_names:
            job_parser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def run(spark: SparkSession, options: Options) -> int:
    """Run a parsed command, write its result or show the first rows, and return the exit code."""
    if options.command == "query":
        result = all_queries()[options.name](spark, options.data_dir)
    else:
        result = options.job(Warehouse(spark, options.warehouse), options)
    if result is None:
        return 0
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    ok_outcomes = _SUCCESS_OUTCOMES.get(getattr(options, "job", None))
    return int(
        bool(ok_outcomes)
        and not result.filter(~result["outcome"].isin(ok_outcomes)).isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paceline").setLevel(logging.INFO)
    return run(build_session(), options)
