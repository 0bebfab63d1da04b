"""Decode and validate feeds. A feed is one sync run's pages, from page 1 to the first empty one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.payload import LOADED_KEYS
from paceline.ingest.pages import PAGE_KEY, decode, once_each, explode_records
from paceline.operators.joins import SizeAwareJoiner
from paceline.operators.sizes import count_weighted_by_text
from paceline.sources.paging import MAX_PAGES

COMPLETE = "complete"
MISSING_PAGE = "missing_page"


def filter_to_page_limit(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Filter to the pages a sync can read, numbered 1 through ``max_pages``."""
    return pages.filter(F.col("page").between(1, max_pages))


def decode_feeds(pages: DataFrame, keys: Sequence[str] = LOADED_KEYS) -> DataFrame:
    """Decode and deduplicate the pages within the page limit, dropping their raw bodies."""
    within_limit = filter_to_page_limit(pages)
    decoded = decode(within_limit, keys).drop("body")
    return SizeAwareJoiner(
        decoded, PAGE_KEY, count_weighted_by_text(within_limit, "body")
    ).per_key(once_each)


def feed_outcomes(decoded: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the pagination outcome of each feed. The input may contain duplicate pages.

    ``status`` is the reason pagination stopped at ``stop_page``: 'missing_page', 'http_error',
    'bad_body', or 'complete' for an empty page. A partial page does not end a feed. If nothing
    ends it within the page limit, the status is 'overflow'. ``records`` and ``has_mistyped`` cover
    the pages before the stop page. ``closed_by``, ``closed_at`` and ``stop_status`` are the stop
    page's athlete, fetch time and HTTP status. ``completed_at`` is the latest fetch time of all
    pages read.
    """
    summary = F.struct(
        "page",
        "http_status",
        "fault",
        "record_count",
        "has_mistyped",
        "athlete_id",
        "fetched_at",
    )
    # Collect at most `max_pages` small summaries per feed, however many rows share its sync_id.
    summaries = F.collect_set(F.when(F.col("page").between(1, max_pages), summary))
    feeds = decoded.groupBy("sync_id").agg(F.sort_array(summaries).alias("pages"))

    def should_continue(page: Column, index: Column) -> Column:
        return (page["page"] == index + 1) & (
            F.coalesce(page["record_count"], F.lit(0)) > 0
        )

    continue_flags = F.transform("pages", should_continue)
    stop_page = F.col("stop_page")
    stop_summary = F.get("pages", stop_page - 1)
    exceeds_limit = stop_page > max_pages
    return (
        feeds.withColumn(
            "stop_page",
            F.array_position(F.array_append(continue_flags, False), False).cast("int"),
        )
        .select(
            "sync_id",
            stop_page,
            F.slice("pages", 1, stop_page - 1).alias("read"),
            F.when(stop_summary["page"] == stop_page, stop_summary).alias("stop"),
        )
        .select(
            "sync_id",
            F.when(exceeds_limit, "overflow")
            .when(F.col("stop").isNull(), MISSING_PAGE)
            .otherwise(F.coalesce("stop.fault", F.lit(COMPLETE)))
            .alias("status"),
            F.when(~exceeds_limit, stop_page).alias("stop_page"),
            F.expr(
                "aggregate(read.record_count, 0L, (sum, count) -> sum + count) AS records"
            ),
            F.array_contains("read.has_mistyped", True).alias("has_mistyped"),
            F.col("stop.http_status").alias("stop_status"),
            F.col("stop.athlete_id").alias("closed_by"),
            F.col("stop.fetched_at").alias("closed_at"),
            F.greatest(F.array_max("read.fetched_at"), "stop.fetched_at").alias(
                "completed_at"
            ),
        )
    )


def feed_completeness(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return the pagination outcome of each landed feed, without casting its values."""
    decoded = decode(pages, keys=["type"]).withColumn("has_mistyped", F.lit(False))
    return feed_outcomes(decoded, max_pages).select(
        "sync_id", "status", "stop_page", "records"
    )


def complete_runs(pages: DataFrame) -> DataFrame:
    """Return the ``sync_id`` of every landed feed that reached its final empty page."""
    return (
        feed_completeness(pages).filter(F.col("status") == COMPLETE).select("sync_id")
    )


def feed_records(decoded: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the records before each feed's ``stop_page``, joined with the columns of ``feeds``.

    ``decoded`` must come from ``decode_feeds``, so that the page limit bounds the rows per sync_id.
    """
    pages = decoded.select("sync_id", "page", "records").filter(F.size("records") > 0)
    return explode_records(pages.join(feeds, "sync_id").filter("page < stop_page"))
