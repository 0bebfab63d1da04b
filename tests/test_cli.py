from concurrent.futures import ThreadPoolExecutor

import pytest

from paceline import cli
from paceline.ingest.runs import OUTCOME_COLUMNS
from paceline.jobs.table import TABLE
from paceline.plans.streams import STREAM_API_HEALTH_SQL
from paceline.plans.sync import SYNC_ACTIVITIES_SQL, SYNC_RUN_LOG_SQL
from paceline.schemas import TABLE_SCHEMAS
from paceline.sources.landing import write_archive
from paceline.sources.tables import read_table, table_path
from paceline.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> str:
        cli.run(spark, cli.build_parser().parse_args(args))
        return capsys.readouterr().out

    return run_command


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert (
        "weekly_distance_local         Each athlete's running"
        in capsys.readouterr().out
    )


def test_query_writes_all_rows(spark, run, small_dir, tmp_path):
    run("query", "sync_windows", small_dir, "--output", str(tmp_path / "out"))
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == read_table(spark, small_dir, "sync_requests").count()


def test_init_sync_and_dashboard_refresh_end_to_end(
    run, warehouse, small_dir, tmp_path
):
    activities_path, pages_path, requests_path = (
        table_path(small_dir, name)
        for name in ("activities", "raw_pages", "sync_requests")
    )
    run("init", warehouse.path, "--from-parquet", activities_path)
    assert "|ok " in run(
        "sync-landed", warehouse.path, pages_path, "--requests", requests_path
    )
    assert_matches_sql(warehouse.read(TABLE), SYNC_ACTIVITIES_SQL, small_dir)
    run_log = warehouse.read("sync_runs").select(*OUTCOME_COLUMNS)
    assert_matches_sql(run_log, SYNC_RUN_LOG_SQL, small_dir)

    panels_path = str(tmp_path / "panels")
    run(
        "refresh-dashboard",
        warehouse.path,
        panels_path,
        "--today",
        "2025-07-01",
        "--goal-km",
        "1234",
    )
    assert "|1234.0 " in run(
        "sql", panels_path, "SELECT * FROM cumulative_panel WHERE year = 'Target'"
    )


def test_stream_reads_json_files(spark, run, warehouse, small_dir, tmp_path):
    landing_path = str(tmp_path / "landing")
    write_archive(read_table(spark, small_dir, "raw_pages"), landing_path)
    run("stream-health", warehouse.path, landing_path, "--format", "json")
    assert_matches_sql(warehouse.read("api_health"), STREAM_API_HEALTH_SQL, small_dir)


# Maps each dataset to the commands that must leave it non-empty when run in order on one warehouse.
SESSIONS = {
    "backfill_staging": [
        "sync-range {upstream_changes} 2023-1-1 2023-5-1",
        "compact activities",
    ],
    "sync_dry_runs": ["sync-dry-run {raw_pages} {sync_requests}"],
    "repaired_runs": [
        "sync-repair {raw_pages} {sync_requests} {upstream_changes}",
        "expire",
    ],
    "activities": ["add-columns {raw_pages} pulse:mean_pulse:number", "expire"],
    "lookback_runs": [
        "sync-lookback {upstream_changes} 2025-07-01T12:00",
        "superseded",
    ],
    "staged_activities": [
        "stage {raw_pages}",
        "expire --now 2025-07-01",
        "merge-newest",
    ],
    "recovered_batches": ["recover --staged {staged_activities} --now 2025-07-01"],
    "rejected_values": [
        "rejects {raw_pages}",
        "report status --ad-hoc",
        "report weekly",
    ],
    "weekly_totals": ["merge-weekly {upstream_changes} 2025-06-01"],
    "activities_by_year": ["deduplicate", "merge-yearly {upstream_changes} 2025-06-01"],
    "cumulative_curves": ["stream-table {raw_pages}", "stream-curves {raw_pages}"],
    "upstream_mirror": ["stream-mirror {upstream_changes}"],
    "live_weekly_totals": ["stream-weekly {upstream_changes} 2025-01-01"],
    "released_records": ["stream-release {raw_pages}"],
    "run_status": ["stream-timeouts {sync_requests} {raw_pages}"],
}


def test_remaining_commands_populate_datasets(spark, small_dir, tmp_path):
    table_dirs = {name: tmp_path / name for name in TABLE_SCHEMAS}
    for name, table_dir in table_dirs.items():
        read_table(spark, small_dir, name).write.parquet(str(table_dir))

    def run_and_check(dataset: str) -> bool:
        warehouse_path = str(tmp_path / "warehouses" / dataset)
        for command_line in ["init --from-parquet {activities}", *SESSIONS[dataset]]:
            command, *args = (
                token.format(**table_dirs) for token in command_line.split()
            )
            cli.run(
                spark, cli.build_parser().parse_args([command, warehouse_path, *args])
            )
        return not Warehouse(spark, warehouse_path).read(dataset).isEmpty()

    with ThreadPoolExecutor(8) as pool:
        assert dict(zip(SESSIONS, pool.map(run_and_check, SESSIONS))) == dict.fromkeys(
            SESSIONS, True
        )
