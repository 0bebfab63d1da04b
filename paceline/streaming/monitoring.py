"""Monitor API health and sync run status from the request and raw page streams.

Pages and their duplicates may arrive arbitrarily late, so deduplication uses no watermark. The
state store holds one small key per page.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from paceline.functions.dates import utc_hour
from paceline.ingest.pages import PAGE_KEY, once_each
from paceline.jobs.parallel import run_concurrently
from paceline.operators.joins import lookup
from paceline.schemas import build_schema
from paceline.sources.paging import (
    HTTP_OK,
    HTTP_SERVER_ERRORS,
    HTTP_THROTTLED,
    HTTP_UNAUTHORIZED,
)
from paceline.sources.partitioning import BY_FETCH_MONTH, DAY, Partitioning
from paceline.sources.scratch import Scratch
from paceline.sources.warehouse import Transaction, Warehouse
from paceline.streaming.sink import start_stream

API_HEALTH = "api_health"
RUN_STATUS = "run_status"
UNCLAIMED_PAGES = "unclaimed_pages"

JOB_TIME_LIMIT = timedelta(seconds=600)

_EMPTY_ARRAY_PATTERN = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"
_RESPONSES_SCHEMA = build_schema(
    sync_id=LongType(), fetched_at=TimestampType(), ends_feed=BooleanType()
)
_RUNS_SCHEMA = build_schema(
    sync_id=LongType(),
    athlete_id=LongType(),
    requested_at=TimestampType(),
    pages_in_time=LongType(),
    finished_at=TimestampType(),
    status=StringType(),
)


def start_api_health_stream(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate API call counts by status category, and bytes received, for each UTC hour.

    With one row per hour, the table is small enough to overwrite in full on every batch.
    """
    status = F.col("http_status")
    categories = {
        "ok": status == HTTP_OK,
        "throttled": status == HTTP_THROTTLED,
        "unauthorized": status == HTTP_UNAUTHORIZED,
        "server_errors": status.between(HTTP_SERVER_ERRORS[0], HTTP_SERVER_ERRORS[-1]),
        "timeouts": status.isNull(),
    }
    counts = {name: F.count_if(condition) for name, condition in categories.items()}
    body_size = F.coalesce(F.octet_length("body"), F.lit(0)).alias("size")
    hourly_metrics = (
        once_each(pages.select(*PAGE_KEY, "fetched_at", status, body_size))
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - sum(counts.values())).alias("other"),
            F.sum("size").alias("body_bytes"),
        )
    )

    def apply_batch(txn: Transaction, batch: DataFrame, _: Scratch) -> None:
        txn.replace(API_HEALTH, batch)

    with warehouse.update() as setup_txn:
        setup_txn.create(API_HEALTH, hourly_metrics.schema)
    return start_stream(
        hourly_metrics,
        warehouse,
        API_HEALTH,
        apply_batch,
        every,
        output_mode="complete",
    )


def start_run_status_stream(
    warehouse: Warehouse,
    requests: DataFrame,
    pages: DataFrame,
    time_limit: timedelta = JOB_TIME_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Track each sync run's status within the time limit: 'finished', 'unfinished' or 'silent'.

    A stream-stream join without a watermark would keep every page in state indefinitely, with
    all of a run's pages in one task. Instead, pages are aggregated into their run's row and
    discarded. Only pages that arrive before their request are buffered, in ``unclaimed_pages``.
    """
    ends_feed = (F.col("http_status") == HTTP_OK) & F.col("body").rlike(
        _EMPTY_ARRAY_PATTERN
    )
    responses = once_each(
        pages.select(*PAGE_KEY, "fetched_at", ends_feed.alias("ends_feed"))
    )
    events = requests.select("sync_id", "athlete_id", "requested_at").unionByName(
        responses.drop("page"), allowMissingColumns=True
    )
    delay_micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    within_time_limit = delay_micros.between(0, time_limit // timedelta(microseconds=1))

    def apply_batch(txn: Transaction, batch: DataFrame, scratch: Scratch) -> None:
        batch = scratch.hold(batch)
        affected_runs = txn.locate(RUN_STATUS, batch, "sync_id")
        buffered = txn.locate(UNCLAIMED_PAGES, batch, "sync_id")
        new_runs = batch.filter("requested_at IS NOT NULL").drop(
            "fetched_at", "ends_feed"
        )
        runs = affected_runs.matching.unionByName(new_runs, allowMissingColumns=True)
        request_times = runs.groupBy("sync_id").agg(
            F.min("requested_at").alias("requested_at")
        )

        new_pages = batch.filter("fetched_at IS NOT NULL").select(
            *_RESPONSES_SCHEMA.names
        )
        joined = scratch.hold(
            lookup(buffered.matching.unionByName(new_pages), request_times, "sync_id")
        )
        on_time_pages = joined.filter(within_time_limit).selectExpr(
            "sync_id",
            "1L AS pages_in_time",
            "IF(ends_feed, fetched_at, NULL) AS finished_at",
        )
        updated_runs = _aggregate_by_run(
            runs.unionByName(on_time_pages, allowMissingColumns=True)
        )
        unmatched_pages = joined.filter("requested_at IS NULL").select(
            *_RESPONSES_SCHEMA.names
        )
        run_concurrently(
            txn.spark,
            lambda: txn.supersede(affected_runs, updated_runs),
            lambda: txn.supersede(buffered, unmatched_pages),
        )

    with warehouse.update() as setup_txn:
        setup_txn.create(
            RUN_STATUS, _RUNS_SCHEMA, Partitioning("requested_on", "requested_at", DAY)
        )
        setup_txn.create(UNCLAIMED_PAGES, _RESPONSES_SCHEMA, BY_FETCH_MONTH)
    return start_stream(events, warehouse, RUN_STATUS, apply_batch, every)


def _aggregate_by_run(partial_aggregates: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("finished_at").isNotNull(), "finished")
        .when(F.col("pages_in_time") == 0, "silent")
        .otherwise("unfinished")
    )
    return (
        partial_aggregates.groupBy("sync_id")
        .agg(
            F.min("athlete_id").alias("athlete_id"),
            F.min("requested_at").alias("requested_at"),
            F.coalesce(F.sum("pages_in_time"), F.lit(0)).alias("pages_in_time"),
            F.min("finished_at").alias("finished_at"),
        )
        .withColumn("status", status)
    )
