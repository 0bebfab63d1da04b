"""Helpers for staged batches, which are groups of rows sharing ``athlete_id`` and ``created_at``."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import format_timestamp_label
from paceline.operators.joins import SizeAwareJoiner, lookup
from paceline.operators.merge import differs_from_stored, summarize_stored_values
from paceline.schemas import ACTIVITY_COLUMNS, MERGED_COLUMNS

BATCH_KEY = ("athlete_id", "created_at")
BATCH_LIFETIME = timedelta(hours=72)


def batch_key(staged: DataFrame) -> list[str]:
    """Return the batch key columns. If ``sync_id`` is present, each run is a separate batch."""
    return [*BATCH_KEY, "sync_id"] if "sync_id" in staged.columns else [*BATCH_KEY]


def expires_at() -> Column:
    """Return the batch expiry time. Avoids interval addition, which follows session-zone DST."""
    lifetime_micros = BATCH_LIFETIME // timedelta(microseconds=1)
    return F.timestamp_micros(F.unix_micros("created_at") + lifetime_micros)


def is_live(now: datetime) -> Column:
    """Return a predicate that checks whether a batch expires after ``now``."""
    return expires_at() > now


def with_batch_metadata(df: DataFrame) -> DataFrame:
    """Add ``batch_label`` and ``expires_at`` columns derived from ``created_at``."""
    return df.withColumns(
        {
            "batch_label": format_timestamp_label("created_at"),
            "expires_at": expires_at(),
        }
    )


def batch_lifetimes(staged: DataFrame, now: datetime) -> DataFrame:
    """Return one row per batch with its expiry time, ``is_live`` flag and row count."""
    return staged.groupBy(*batch_key(staged)).agg(
        expires_at().alias("expires_at"),
        is_live(now).alias("is_live"),
        F.count("*").alias("row_count"),
    )


def get_latest_batches(staged: DataFrame) -> DataFrame:
    """Return the rows of each athlete's latest batch."""
    athlete_col, *order_cols = batch_key(staged)
    latest_keys = SizeAwareJoiner(staged, athlete_col).per_key(
        lambda df: df.groupBy(athlete_col).agg(
            F.max(F.struct(*order_cols)).alias("turn")
        )
    )
    batch_joiner = SizeAwareJoiner(staged, batch_key(staged))
    return batch_joiner.lookup(latest_keys.select(athlete_col, "turn.*"), "left_semi")


def preview_merges(staged: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute dry-run merge statistics for each batch independently against the current table."""
    staged_ids = staged.select("id").distinct()
    stored = summarize_stored_values(
        lookup(activities.select(*ACTIVITY_COLUMNS), staged_ids, "id", "left_semi"),
        MERGED_COLUMNS,
    )
    is_matched = F.col("stored_rows").isNotNull()
    row_count = F.col("rows")
    counts_by_id = (
        lookup(staged, stored, "id")
        .groupBy(*BATCH_KEY, "id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_matched).alias("matches"),
            F.count_if(is_matched & differs_from_stored(MERGED_COLUMNS)).alias(
                "updates"
            ),
        )
    )
    conflict_count = F.count_if(F.col("matches") > 1)
    return counts_by_id.groupBy(*BATCH_KEY).agg(
        F.sum(row_count).alias("staged_rows"),
        F.sum(row_count - F.col("matches")).alias("inserts"),
        F.sum(F.when(F.col("id").isNull(), row_count).otherwise(0)).alias("null_ids"),
        F.sum("updates").alias("updates"),
        F.sum(F.col("matches") - F.col("updates")).alias("unchanged"),
        conflict_count.alias("conflict_ids"),
        (conflict_count > 0).alias("would_fail"),
    )
