"""Parse landed API responses into typed records.

Bodies are decoded before any shuffle, so only the few loaded fields are shuffled rather than
the full JSON payload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.payload import (
    COLUMN_BY_KEY,
    LOADED_KEYS,
    parse_string_records,
    cast_loaded_value,
)
from paceline.sources.paging import HTTP_OK

PAGE_KEY = ("sync_id", "page")

# Sorts records with the same id from oldest to newest.
RECORD_ORDER = ("fetched_at", "sync_id", "page", "position")


def decode(pages: DataFrame, keys: Sequence[str] = LOADED_KEYS) -> DataFrame:
    """Validate and decode each page independently. Passing fewer ``keys`` reduces the cost.

    ``fault`` is 'http_error', 'bad_body' or null. When it is null, ``records``, ``record_count``
    and ``has_mistyped`` are populated. Values that cannot be cast to their column type become
    null and are listed in the record's ``rejects``.
    """

    def cast_record(raw: Column) -> Column:
        return F.struct(
            *(
                cast_loaded_value(key, raw[key]).alias(COLUMN_BY_KEY[key])
                for key in keys
            )
        )

    def with_rejects(raw: Column, record: Column) -> Column:
        rejects = [
            F.when(
                record[COLUMN_BY_KEY[key]].isNull() & raw[key].isNotNull(),
                F.struct(F.lit(key).alias("field"), raw[key].alias("raw_value")),
            )
            for key in keys
        ]
        return record.withField("rejects", F.array_compact(F.array(*rejects)))

    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    raw_records = F.col("_texts")
    return (
        pages.withColumn(
            "_texts", F.when(is_http_ok, parse_string_records(F.col("body"), keys))
        )
        .select(
            *pages.columns,
            F.when(~is_http_ok, "http_error")
            .when(raw_records.isNull(), "bad_body")
            .alias("fault"),
            F.array_size(raw_records).alias("record_count"),
            F.zip_with(
                raw_records, F.transform(raw_records, cast_record), with_rejects
            ).alias("records"),
        )
        .withColumn(
            "has_mistyped",
            F.expr("exists(records, record -> size(record.rejects) > 0)"),
        )
    )


def once_each(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``PAGE_KEY``. Supports both batch and streaming DataFrames."""
    return pages.dropDuplicates(list(PAGE_KEY))


def explode_records(decoded: DataFrame) -> DataFrame:
    """Return one row per record, with page metadata, 1-based ``position`` and ``has_mistyped``."""
    metadata = decoded.drop(
        "http_status", "body", "fault", "record_count", "records", "has_mistyped"
    )
    return (
        decoded.select(
            *metadata.columns, F.posexplode("records").alias("_index", "_record")
        )
        .select(*metadata.columns, (F.col("_index") + 1).alias("position"), "_record.*")
        .withColumn("has_mistyped", F.size("rejects") > 0)
    )


def read_records(pages: DataFrame, keys: Sequence[str] = LOADED_KEYS) -> DataFrame:
    """Return the records from all valid pages, regardless of their sync run's outcome."""
    return explode_records(once_each(decode(pages, keys).drop("body")))


def rejected_values(records: DataFrame) -> DataFrame:
    """Return one row for each value that could not be cast to its column type."""
    return records.select(
        *PAGE_KEY, "position", "athlete_id", F.inline("rejects")
    ).select(*PAGE_KEY, "position", "field", "athlete_id", "raw_value")
