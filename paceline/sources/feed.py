"""Source for the paginated activity API: takes a table of requests and returns one row per call.

Requests stay in a DataFrame throughout and each task paginates its own partition, so the number
of requests is not limited by what fits on a single machine.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType

from paceline.operators.joins import SizeAwareJoiner, lookup
from paceline.operators.sizes import count_weighted_by_text, count_if_oversized
from paceline.schemas import build_schema
from paceline.sources import paging
from paceline.sources.paging import MAX_PAGES, PAGE_SIZE, Caller, HttpCaller, Paginator

# Pickle the paging module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(paging)

CALLS_SCHEMA = build_schema(
    sync_id=LongType(),
    page=IntegerType(),
    athlete_id=LongType(),
    after_epoch=LongType(),
    before_epoch=LongType(),
    http_status=IntegerType(),
    body=StringType(),
    record_count=IntegerType(),
    fetched_micros=LongType(),
)


class Transport(Protocol):
    """Interface for executing API calls. Spark may retry a task, so callers must be read-only."""

    caller: Caller

    def attach(self, requests: DataFrame) -> DataFrame:
        """Add an ``attachment`` column with the data the caller needs for each request."""


@dataclass(frozen=True)
class HttpTransport:
    """Transport for the live API. ``tokens`` holds one ``access_token`` per ``athlete_id``.

    ``connections`` is the maximum number of concurrent calls.
    """

    caller: HttpCaller
    tokens: DataFrame
    connections: int = 64

    def attach(self, requests: DataFrame) -> DataFrame:
        tokens = self.tokens.selectExpr("athlete_id", "access_token AS attachment")
        tokens = tokens.dropna().distinct()
        if duplicate := tokens.groupBy("athlete_id").count().where("count > 1").first():
            raise ValueError(
                f"Athlete {duplicate.athlete_id} has more than one access token."
            )
        return lookup(requests, tokens, "athlete_id").repartition(
            self.connections, "sync_id"
        )


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays recorded responses, for dry runs and for reproducing a run."""

    pages: DataFrame
    max_pages: int = MAX_PAGES
    caller: Caller = paging.recorded_answer

    def attach(self, requests: DataFrame) -> DataFrame:
        fetched_micros = F.unix_micros("fetched_at").alias("fetched_micros")
        recording = F.struct("page", "http_status", "body", fetched_micros)
        requested_ids = requests.select("sync_id")
        can_broadcast = not count_if_oversized(requested_ids)

        def aggregate_recordings(pages: DataFrame) -> DataFrame:
            if can_broadcast:
                pages = pages.join(F.broadcast(requested_ids), "sync_id", "left_semi")
            # Duplicate pages are identical, so a request gets at most `max_pages` recordings.
            return pages.groupBy("sync_id").agg(
                F.collect_set(recording).alias("attachment")
            )

        recordings = self._by_run.per_key(aggregate_recordings)
        # Use requests as the hash join's build side so response bodies aren't sorted or broadcast.
        return requests.hint("shuffle_hash").join(recordings, "sync_id", "left")

    @cached_property
    def _by_run(self) -> SizeAwareJoiner:
        pages = self.pages.where(F.col("page").between(1, self.max_pages))
        return SizeAwareJoiner(pages, "sync_id", count_weighted_by_text(pages, "body"))


def read_feeds(
    windows: DataFrame,
    transport: Transport,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return the API calls and responses for each resolved window, skipping malformed requests.

    ``record_count`` is null for a failed call. Every action on the result repeats the calls,
    so write it to storage before reusing it.
    """
    requests = windows.where(F.col("after_epoch").isNotNull()).select(
        "sync_id", "athlete_id", "after_epoch", "before_epoch"
    )
    paginator = Paginator(
        transport.caller, to_arrow_schema(CALLS_SCHEMA), page_size, max_pages
    )
    calls = transport.attach(requests).mapInArrow(paginator, CALLS_SCHEMA)
    fetched_at = F.timestamp_micros("fetched_micros")
    return calls.withColumn("fetched_at", fetched_at).drop("fetched_micros")
