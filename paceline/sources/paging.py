"""API pagination logic, run for each request inside an executor task."""

import email.utils
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa

HTTP_OK = 200
HTTP_UNAUTHORIZED = 401
HTTP_THROTTLED = 429
HTTP_SERVER_ERRORS = range(500, 600)

PAGE_SIZE = 100
MAX_PAGES = 100

_CALLS_PER_BATCH = 256


class PageCall(NamedTuple):
    """Query parameters for one API call. ``after`` and ``before`` are Unix epoch seconds."""

    after: int
    before: int
    page: int
    per_page: int


class Response(NamedTuple):
    """An API response. A timeout has no status; a missing response also has no fetch time."""

    http_status: int | None = None
    body: str | None = None
    fetched_micros: int | None = None


# Executes one API call, given the transport-specific attachment of its request.
Caller = Callable[[PageCall, Any], Response]


def _micros_now() -> int:
    return time.time_ns() // 1000


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def count_records(response: Response) -> int | None:
    """Return the record count of a successful response, or None if it failed or is malformed."""
    if response.http_status != HTTP_OK or response.body is None:
        return None
    try:
        records = json.loads(
            response.body, parse_int=str, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_valid else None


@dataclass(frozen=True)
class Paginator:
    """Maps Arrow batches of requests to Arrow batches with one row per API call."""

    caller: Caller
    schema: pa.Schema
    page_size: int
    max_pages: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        calls = (call for request in requests for call in self.calls_for(request))
        while rows := list(islice(calls, _CALLS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def calls_for(self, request: dict) -> Iterator[dict]:
        """Fetch pages until one fails or is empty. A partial page does not end pagination."""
        attachment = request.pop("attachment")
        for page in range(1, self.max_pages + 1):
            call = PageCall(
                request["after_epoch"], request["before_epoch"], page, self.page_size
            )
            response = self.caller(call, attachment)
            record_count = count_records(response)
            yield {
                **request,
                **response._asdict(),
                "page": page,
                "record_count": record_count,
            }
            if not record_count:
                return


def recorded_answer(call: PageCall, recordings: list[dict] | None) -> Response:
    """Return the recorded response for the requested page, or an empty one if there is none."""
    for recording in recordings or ():
        if recording["page"] == call.page:
            return Response(*(recording[name] for name in Response._fields))
    return Response()


def _parse_retry_after(retry_after: str, otherwise: float) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return int(retry_after)
    retry_at = email.utils.parsedate_tz(retry_after)
    return (
        max(0, email.utils.mktime_tz(retry_at) - time.time()) if retry_at else otherwise
    )


@dataclass(frozen=True)
class HttpCaller:
    """Calls the live API with a bearer token.

    Timeouts, throttling and server errors are retried with exponential backoff, or after the
    server's Retry-After delay. Only the final response is returned, so retries add no rows.
    """

    url: str
    attempts: int = 4
    timeout_seconds: float = 30
    first_pause_seconds: float = 1
    open_url: Callable = urllib.request.urlopen
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, call: PageCall, access_token: str | None) -> Response:
        if access_token is None:
            return Response(HTTP_UNAUTHORIZED, None, _micros_now())
        request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(call._asdict())}"
        )
        request.add_unredirected_header("Authorization", f"Bearer {access_token}")
        status, body, retry_after = self._get(request)
        for retry in range(self.attempts - 1):
            if (
                status not in (None, HTTP_THROTTLED)
                and status not in HTTP_SERVER_ERRORS
            ):
                break
            self.sleep(
                _parse_retry_after(
                    retry_after, otherwise=self.first_pause_seconds * 2**retry
                )
            )
            status, body, retry_after = self._get(request)
        return Response(status, body, _micros_now())

    def _get(
        self, request: urllib.request.Request
    ) -> tuple[int | None, str | None, str]:
        try:
            try:
                response = self.open_url(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(errors="replace")
                return response.status, body, response.headers.get("Retry-After", "")
        except (OSError, http.client.HTTPException):
            return None, None, ""
