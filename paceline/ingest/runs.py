"""Validate sync runs and build their run log and error details."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import parse_date
from paceline.ingest.batches import expires_at, with_batch_metadata
from paceline.ingest.feeds import COMPLETE, MISSING_PAGE, feed_outcomes, feed_records
from paceline.ingest.windows import resolve_windows
from paceline.operators.joins import lookup
from paceline.schemas import STAGED_ACTIVITIES_SCHEMA

RUN_ORDER = ("requested_at", "sync_id")

# Run log columns that summarize a run's effect on the table.
OUTCOME_COLUMNS = ("sync_id", "athlete_id", "outcome", "records", "matched", "inserted")


def validate_runs(requests: DataFrame, decoded_pages: DataFrame) -> DataFrame:
    """Return each run with its first pre-merge ``failure``, which is null for valid runs."""
    feeds = feed_outcomes(decoded_pages).withColumnsRenamed(
        {"status": "feed", "records": "row_count"}
    )
    feed_status = F.coalesce("feed", F.lit(MISSING_PAGE))
    failure = (
        F.when(F.col("status") == "malformed", "bad_dates")
        .when(feed_status != COMPLETE, feed_status)
        .when(F.col("has_mistyped"), "mistyped")
    )
    return (
        resolve_windows(requests)
        .join(feeds, "sync_id", "left")
        .select(
            *RUN_ORDER,
            "athlete_id",
            "first_day",
            "end_day",
            F.when(F.isnull("feed"), 1)
            .otherwise(F.col("stop_page"))
            .alias("stop_page"),
            "stop_status",
            "row_count",
            F.col("closed_at").alias("created_at"),
            failure.alias("failure"),
        )
    )


def loaded_rows(runs: DataFrame, decoded_pages: DataFrame) -> DataFrame:
    """Return the records of valid runs, with batch metadata added for staging."""
    records = feed_records(decoded_pages, runs.filter(F.col("failure").isNull()))
    return with_batch_metadata(
        records.select(*RUN_ORDER, *STAGED_ACTIVITIES_SCHEMA.names)
    )


def build_run_log(
    runs: DataFrame, rejected_runs: DataFrame, inserted_rows: DataFrame
) -> DataFrame:
    """Build one log row per run with its outcome, counts, date range and staged batch details."""
    conflicts = rejected_runs.select(
        "sync_id", F.lit("merge_conflict").alias("conflict")
    )
    insert_counts = inserted_rows.groupBy(
        F.col("first_turn.sync_id").alias("sync_id")
    ).count()
    outcome = F.coalesce("failure", "conflict", F.lit("ok"))
    inserted = F.coalesce("count", F.lit(0))
    counts = {
        "records": F.col("row_count"),
        "matched": F.col("row_count") - inserted,
        "inserted": inserted,
    }
    is_staged = F.isnull("failure") & (F.col("row_count") > 0)
    return (
        runs.join(conflicts, "sync_id", "left")
        .join(insert_counts, "sync_id", "left")
        .select(
            "sync_id",
            "athlete_id",
            outcome.alias("outcome"),
            *(
                F.when(outcome == "ok", count).alias(name)
                for name, count in counts.items()
            ),
            "requested_at",
            "first_day",
            "end_day",
            F.when(is_staged, F.col("row_count")).alias("staged_rows"),
            F.when(is_staged, expires_at()).alias("expires_at"),
        )
    )


def run_errors(
    requests: DataFrame, runs: DataFrame, decoded_pages: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return each failed run's ``reason`` with the offending arguments, page, values or ids."""
    run_cols = ["sync_id", "athlete_id", "requested_at"]
    reason = F.col("reason")
    failed = runs.select(
        *run_cols, F.col("failure").alias("reason"), "stop_page", "stop_status"
    )
    date_args = requests.unpivot(
        run_cols, ["start_date", "end_date"], "field", "raw_value"
    )
    raw_value = F.col("raw_value")
    error_dfs = [
        failed.filter(~reason.isin("bad_dates", "mistyped")).withColumnsRenamed(
            {"stop_page": "page", "stop_status": "http_status"}
        ),
        feed_records(
            decoded_pages.filter("has_mistyped"), failed.filter(reason == "mistyped")
        ).select(*run_cols, reason, "page", "position", F.inline("rejects")),
        date_args.filter((raw_value != "") & parse_date(raw_value).isNull()).withColumn(
            "reason", F.lit("bad_dates")
        ),
        lookup(conflicts, runs.select(*run_cols), RUN_ORDER, "inner").selectExpr(
            *run_cols, "'merge_conflict' AS reason", "id AS conflict_id"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), error_dfs)
