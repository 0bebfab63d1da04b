"""Audits of raw API payloads: version history, redundant fetches and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import utc_date
from paceline.functions.payload import LOADED_KEYS, record_shapes
from paceline.ingest.pages import PAGE_KEY, RECORD_ORDER, once_each, read_records
from paceline.operators.ordered import OrderedGroups
from paceline.reports.population import SKETCH_BITS
from paceline.schemas import VALUE_COLUMNS
from paceline.sources.paging import HTTP_OK
from paceline.sources.scratch import hold


def version_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each activity from the records of overlapping syncs.

    A version is a sequence of consecutive observations with equal values, so reverting to earlier
    values starts a new version. The latest version has a null ``valid_to``.
    """
    observations = hold(
        read_records(pages)
        .filter("id IS NOT NULL AND NOT has_mistyped")
        .select("id", *RECORD_ORDER, F.struct(*VALUE_COLUMNS).alias("values"))
    )
    is_new_version = ~F.col("values").eqNullSafe(F.col("previous.values"))
    versioned = (
        OrderedGroups.of(observations, ["id"], RECORD_ORDER)
        .with_earlier("previous", "max", F.struct(*RECORD_ORDER, "values"))
        .with_earlier("versions_before", "sum", is_new_version.cast("int"))
        .rows.withColumn("is_new", is_new_version)
        .withColumn(
            "version", F.expr("int(coalesce(versions_before, 0)) + int(is_new)")
        )
    )
    # Also emit a version's first observation under the previous version, to set its valid_to.
    closing_flags = F.when(
        F.expr("is_new AND version > 1"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    closes_previous = F.col("closes")
    return (
        versioned.withColumn("closes", F.explode(closing_flags))
        .groupBy(
            "id", (F.col("version") - closes_previous.cast("int")).alias("version")
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(closes_previous, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(~closes_previous).alias("sightings"),
            F.first(F.when(~closes_previous, F.col("values")), ignorenulls=True).alias(
                "values"
            ),
        )
        .select("id", "version", "valid_from", "valid_to", "sightings", "values.*")
    )


def _value_counts(entries: Column) -> Column:
    """Pre-aggregate an array into distinct ``(entry, count)`` structs to reduce shuffle size."""

    def run_length_encode(sorted_entries: Column) -> Column:
        def get_run_end(entry: Column, index: Column) -> Column:
            is_last = index + 1 == F.size(sorted_entries)
            return F.when(
                is_last | ~entry.eqNullSafe(F.get(sorted_entries, index + 1)), index + 1
            )

        def encode_run(start: Column, end: Column) -> Column:
            entry_count = F.struct(
                F.get(sorted_entries, start).alias("entry"),
                (end - start).alias("count"),
            )
            return F.when(end.isNotNull(), entry_count)

        run_ends = F.array_compact(F.transform(sorted_entries, get_run_end))
        return F.array_compact(
            F.zip_with(F.array_prepend(run_ends, 0), run_ends, encode_run)
        )

    return F.transform(F.array(F.sort_array(entries)), run_length_encode)[0]


def key_profile(pages: DataFrame) -> DataFrame:
    """Profile top-level record keys by value type, with frequency and first and last seen times."""
    # Append a null sentinel key to each record; its count is the total number of records.
    shapes = F.transform(
        record_shapes(F.col("body")),
        lambda shape: F.concat(shape, F.array(F.lit(None))),
    )
    ok_pages = pages.filter(F.col("http_status") == HTTP_OK)
    key_counts = ok_pages.select(
        *PAGE_KEY, "fetched_at", _value_counts(F.flatten(shapes)).alias("tally")
    )
    profile = hold(
        once_each(key_counts)
        .select("fetched_at", F.inline("tally"))
        .groupBy("entry.key_name", "entry.value_kind")
        .agg(
            F.sum("count").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    total_records = profile.filter("key_name IS NULL").select(F.sum("records")).scalar()
    return profile.filter("key_name IS NOT NULL").select(
        "key_name",
        "value_kind",
        "records",
        (F.col("records") / total_records).alias("record_share"),
        "first_seen",
        "last_seen",
        F.col("key_name").isin(*LOADED_KEYS).alias("is_loaded"),
    )


def resync_redundancy(pages: DataFrame) -> DataFrame:
    """Count fetched records and approximate distinct ids, per UTC day and cumulatively."""
    daily_stats = (
        read_records(pages, keys=["id"])
        .filter(F.col("id").isNotNull())
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("id", SKETCH_BITS).alias("ids"),
        )
    )
    # An unpartitioned window is safe here: its input is one fixed-size sketch per calendar day.
    cumulative = Window.orderBy("fetch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_stats.select(
        "fetch_date",
        "records",
        F.sum("records").over(cumulative).alias("records_to_date"),
        F.hll_sketch_estimate("ids").alias("distinct_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative)).alias(
            "distinct_ids_to_date"
        ),
    )
