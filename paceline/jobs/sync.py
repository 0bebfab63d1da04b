"""Sync job: resolve each run's dates, read its feed, then validate, stage, merge and log it.

All runs share one merge, with the same result as applying each run atomically in request order.
The table and the run log are committed together, so a run is logged if and only if it has been
processed, and a restart skips logged runs.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paceline.functions.distance import km, sum_or_zero
from paceline.ingest.feeds import decode_feeds
from paceline.ingest.runs import (
    OUTCOME_COLUMNS,
    RUN_ORDER,
    loaded_rows,
    run_errors,
    build_run_log,
    validate_runs,
)
from paceline.ingest.windows import resolve_windows, with_dates
from paceline.jobs.parallel import run_concurrently
from paceline.jobs.staging import SYNC_STAGING, expire_staging, stage
from paceline.jobs.table import TABLE, merge_into
from paceline.operators.joins import SizeAwareJoiner, prepare_join_side, lookup
from paceline.operators.merge import (
    find_merge_conflicts,
    collapse_batches,
    find_existing_ids,
)
from paceline.operators.ordered import OrderedGroups
from paceline.operators.sizes import count_if_oversized
from paceline.reports.calendar import Calendar
from paceline.reports.distance import year_to_date_metres
from paceline.reports.pace import build_pace_metrics
from paceline.schemas import MERGED_COLUMNS, RAW_PAGES_SCHEMA
from paceline.sources.feed import Transport, read_feeds
from paceline.sources.partitioning import BY_FETCH_DAY, BY_REQUEST_MONTH
from paceline.sources.scratch import Scratch, hold
from paceline.sources.warehouse import Warehouse

LANDED_PAGES = "raw_pages"
RUN_LOG = "sync_runs"
RUN_ERRORS = "sync_errors"
DRY_RUN_LOG = "sync_dry_runs"

_EPOCH = datetime.fromtimestamp(0, timezone.utc)

logger = logging.getLogger(__name__)


def sync_landed(
    warehouse: Warehouse,
    pages: DataFrame,
    requests: DataFrame | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Sync landed pages into the table, and return the log of the runs processed by this call.

    If ``requests`` is omitted, each landed feed becomes a run with the given optional dates and
    its first fetch time as the request time. A run's ``outcome`` is 'ok' or its failure reason.
    Outcomes are final, because merging a run out of order could overwrite newer values.

    Error details for failed runs are written to ``sync_errors``. Staged batches that have expired
    as of the latest run are dropped, regardless of which job staged them.
    """
    if requests is None:
        requests = with_dates(_runs_from_pages(pages), start_date, end_date)
    elif start_date or end_date:
        raise ValueError("Give either a table of requests or dates, not both.")

    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        if RUN_LOG in txn.names:
            processed_runs = txn.read(RUN_LOG).select("sync_id")
            requests = scratch.hold(
                SizeAwareJoiner(requests, "sync_id").lookup(processed_runs, "left_anti")
            )
            pages = SizeAwareJoiner(pages, "sync_id").lookup(
                requests.select("sync_id"), "left_semi"
            )
        decoded_pages = _materialize_feeds(pages, requests, scratch)
        runs, last_run_at = _materialize_runs(requests, decoded_pages, scratch)
        staged, _ = stage(txn, SYNC_STAGING, loaded_rows(runs, decoded_pages))
        conflicts = find_merge_conflicts(txn.read(TABLE), staged, RUN_ORDER, scratch)
        rejected_runs = conflicts.select(*RUN_ORDER).distinct()

        def merge_and_log() -> DataFrame:
            accepted = SizeAwareJoiner(staged, RUN_ORDER).lookup(
                rejected_runs, "left_anti"
            )
            net_changes = scratch.hold(
                collapse_batches(accepted, RUN_ORDER, MERGED_COLUMNS)
            )
            updated = (
                merge_into(txn, net_changes)
                .written.filter("action = 'updated'")
                .select("id")
            )
            existing_ids = SizeAwareJoiner(scratch.hold(updated), "id").distinct_keys()
            inserted = SizeAwareJoiner(net_changes, "id").lookup(
                existing_ids, "left_anti"
            )
            run_log = build_run_log(
                prepare_join_side(runs, count_if_oversized(runs), "sync_id"),
                rejected_runs,
                inserted,
            )
            return _write_log(
                run_log, partial(txn.append, RUN_LOG, by=BY_REQUEST_MONTH, like=runs)
            )

        def write_errors_and_expire_staging() -> None:
            errors = scratch.hold(run_errors(requests, runs, decoded_pages, conflicts))
            txn.append(RUN_ERRORS, errors, BY_REQUEST_MONTH, like=errors)
            expire_staging(txn, last_run_at)

        return run_concurrently(
            warehouse.spark, merge_and_log, write_errors_and_expire_staging
        )[0]


def dry_run(warehouse: Warehouse, pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Write the log that syncing these runs would produce, without staging or merging anything.

    Outcomes and counts depend only on ids, so only that column of the table is read.
    """
    with warehouse.update() as txn, Scratch(warehouse.spark) as scratch:
        decoded_pages = _materialize_feeds(pages, requests, scratch)
        target = txn.read(TABLE)
        runs, _ = _materialize_runs(requests, decoded_pages, scratch)
        ids = scratch.hold(loaded_rows(runs, decoded_pages).select(*RUN_ORDER, "id"))
        rejected_runs = (
            find_merge_conflicts(target, ids, RUN_ORDER, scratch)
            .select(*RUN_ORDER)
            .distinct()
        )
        existing_ids = scratch.hold(
            find_existing_ids(target, ids.select("id").distinct())
        )
        new_ids = lookup(
            lookup(ids, existing_ids, "id", "left_anti"),
            rejected_runs,
            RUN_ORDER,
            "left_anti",
        )
        inserted = collapse_batches(new_ids, RUN_ORDER, values=["sync_id"])
        return _write_log(
            build_run_log(runs, rejected_runs, inserted),
            partial(txn.replace, DRY_RUN_LOG),
        )


def sync_from_api(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    runs_per_wave: int = 50_000,
) -> DataFrame:
    """Fetch the requests' feeds in parallel, land them, and sync them into the table.

    Pages are committed before validation, in waves of about ``runs_per_wave`` runs. A failed task
    therefore refetches only its part of one wave, and a restart only the runs that have not landed.
    """
    with warehouse.update() as txn:
        txn.create(LANDED_PAGES, RAW_PAGES_SCHEMA, BY_FETCH_DAY)
    landed = SizeAwareJoiner(
        txn.locate(LANDED_PAGES, requests, "sync_id").rows, "sync_id"
    )
    pending = SizeAwareJoiner(requests, "sync_id").lookup(
        landed.distinct_keys(), "left_anti"
    )
    with Scratch(warehouse.spark) as scratch:
        unfetched, request_count = scratch.hold_counted(pending)
        num_waves = ceil(request_count / runs_per_wave)
        for wave in range(num_waves):
            wave_requests = unfetched.filter(
                F.pmod(F.xxhash64("sync_id"), num_waves) == wave
            )
            responses = read_feeds(resolve_windows(wave_requests), transport).filter(
                "fetched_at IS NOT NULL"
            )
            with warehouse.update() as txn:
                txn.append(LANDED_PAGES, responses.select(*RAW_PAGES_SCHEMA.names))
    return sync_landed(
        warehouse, txn.locate(LANDED_PAGES, requests, "sync_id").rows, requests
    )


def sync_and_compare_pace(
    warehouse: Warehouse, pages: DataFrame, requests: DataFrame, calendar: Calendar
) -> DataFrame:
    """Sync, then report each athlete's before/after totals and new pace from the committed table."""

    def read_ytd_totals() -> DataFrame:
        this_year = SizeAwareJoiner(
            warehouse.read(TABLE, calendar.this_year), "athlete_id"
        )
        return this_year.per_key(partial(year_to_date_metres, calendar=calendar))

    totals_before = read_ytd_totals()
    sync_landed(warehouse, pages, requests)
    totals_after = read_ytd_totals()
    metrics = build_pace_metrics(calendar)
    return (
        totals_before.select("athlete_id", km("metres").alias("km_before"))
        .join(totals_after, "athlete_id", "full")
        .select(
            "athlete_id",
            "km_before",
            metrics["current"].number().alias("km_after"),
            metrics["year_end"].number().alias("eoy_pace_km"),
            metrics["daily"].number().alias("daily_needed_kms"),
        )
    )


def failed_runs(warehouse: Warehouse) -> DataFrame:
    """Return the logged runs that failed, leaving the table unchanged, with their ``reason``."""
    failed = warehouse.read(RUN_LOG).filter(F.col("outcome") != "ok")
    return failed.select("sync_id", "athlete_id", F.col("outcome").alias("reason"))


def staged_run_lifetimes(warehouse: Warehouse) -> DataFrame:
    """Return every run ever staged, with its ``rows_left`` in staging and its ``dropped_at`` time.

    ``dropped_at`` is the request time of the first run, starting from the batch's own, that was
    requested at or after the batch's expiry.
    """
    snapshot = warehouse.snapshot()
    run_log = snapshot.read(RUN_LOG)
    earliest_drop_time = F.greatest("expires_at", "requested_at")
    batches = run_log.filter("staged_rows > 0").withColumn("time", earliest_drop_time)
    run_times = run_log.selectExpr("requested_at AS time", "requested_at AS run_at")
    timeline = hold(
        SizeAwareJoiner(
            run_times.unionByName(batches.select("time"), allowMissingColumns=True),
            "time",
        )
        .per_key(lambda df: df.groupBy("time").agg(F.min("run_at").alias("run_at")))
        .withColumns({"all": F.lit(0), "latest_first": -F.unix_micros("time")})
    )
    next_runs = hold(
        OrderedGroups.of(timeline, ["all"], ["latest_first"])
        .with_earlier("later_run_at", "min", F.col("run_at"))
        .rows.selectExpr("time", "coalesce(run_at, later_run_at) AS dropped_at")
    )
    batches_with_drop_time = SizeAwareJoiner(batches, "time").lookup(next_runs)
    staged = SizeAwareJoiner(snapshot.read(SYNC_STAGING), "sync_id")
    return (
        prepare_join_side(
            batches_with_drop_time, count_if_oversized(batches), "sync_id"
        )
        .join(
            staged.per_key(lambda df: df.groupBy("sync_id").count()), "sync_id", "left"
        )
        .selectExpr(
            "sync_id",
            "athlete_id",
            "outcome = 'ok' AS merged",
            "staged_rows AS row_count",
            "expires_at",
            "dropped_at",
            "coalesce(count, 0) AS rows_left",
        )
    )


def _runs_from_pages(pages: DataFrame) -> DataFrame:
    first_fetch = F.min(
        F.struct(F.col("fetched_at").alias("requested_at"), "athlete_id")
    )
    return (
        pages.groupBy("sync_id")
        .agg(first_fetch.alias("first"))
        .select("sync_id", "first.*")
    )


def _materialize_feeds(
    pages: DataFrame, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize the decoded pages, bounding records per task for the join with their runs."""
    observation = Observation()
    row_count = F.count("*") + sum_or_zero(F.col("record_count"))
    decoded_pages = scratch.hold(
        decode_feeds(pages).observe(observation, row_count.alias("rows"))
    )
    return prepare_join_side(
        decoded_pages, observation.get["rows"] + count_if_oversized(requests), "sync_id"
    )


def _materialize_runs(
    requests: DataFrame, decoded_pages: DataFrame, scratch: Scratch
) -> tuple[DataFrame, datetime]:
    """Materialize the validated runs and return them with the latest request time."""
    observation = Observation()
    is_valid = F.col("failure").isNull()
    metrics = (
        F.count_if(is_valid).alias("runs"),
        sum_or_zero(F.when(is_valid, F.col("row_count"))).alias("records"),
        F.max(F.unix_micros("requested_at")).alias("last"),
    )
    runs = scratch.hold(
        validate_runs(requests, decoded_pages).observe(observation, *metrics)
    )
    logger.info(
        "%(runs)d valid runs have brought %(records)d records.", observation.get
    )
    return runs, _EPOCH + timedelta(microseconds=observation.get["last"] or 0)


def _write_log(
    run_log: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    written = write(run_log)
    counts = written.agg(F.count_if(F.col("outcome") != "ok"), F.count("*")).first()
    logger.info("%d of %d runs failed; the run log has their reasons.", *counts)
    return written.select(*OUTCOME_COLUMNS)
