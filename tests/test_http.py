"""Test the HTTP transport against a fake network. The URL and tokens are dummy values."""

import io
import json
import urllib.error
import urllib.parse
import urllib.response

import pytest

from paceline.ingest.windows import requests_for_athletes
from paceline.jobs.sync import LANDED_PAGES, sync_from_api
from paceline.jobs.table import TABLE, create_table
from paceline.schemas import ACCESS_TOKENS_SCHEMA
from paceline.sources.feed import HttpTransport
from paceline.sources.paging import HttpCaller, PageCall
from tests.builders import NOON, make_df
from tests.compare import assert_rows

URL = "https://api.example.invalid/activities"
CALL = PageCall(after=10, before=20, page=3, per_page=100)


class FakeNetwork:
    """Test double that replays scripted responses in order and records requests and retry delays."""

    def __init__(self, *statuses, headers=None):
        self.statuses = list(statuses)
        self.headers = headers or {}
        self.requests, self.pauses = [], []
        self.caller = HttpCaller(URL, open_url=self.open_url, sleep=self.pauses.append)

    def open_url(self, request, timeout):
        self.requests.append(request)
        status = self.statuses.pop(0)
        if status is None:
            raise TimeoutError
        if status != 200:
            raise urllib.error.HTTPError(
                URL, status, "", self.headers, io.BytesIO(b"no")
            )
        return urllib.response.addinfourl(io.BytesIO(b"[]"), {}, URL, status)


def test_request_includes_window_page_and_token():
    network = FakeNetwork(200)
    assert network.caller(CALL, "made-up")[:2] == (200, "[]")
    [request] = network.requests
    assert request.full_url == f"{URL}?after=10&before=20&page=3&per_page=100"
    assert request.get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize(
    ("statuses", "answer", "pauses"),
    [
        ((None, 503, 200), (200, "[]"), [1, 2]),
        ((429, 429, 429, 429), (429, "no"), [1, 2, 4]),
        ((None,) * 4, (None, None), [1, 2, 4]),
        ((401,), (401, "no"), []),
    ],
)
def test_retries_only_transient_errors(statuses, answer, pauses):
    network = FakeNetwork(*statuses)
    assert network.caller(CALL, "made-up")[:2] == answer
    assert network.pauses == pauses


@pytest.mark.parametrize(
    "asked, pause", [("900", 900), ("Tue, 01 Jul 2025 12:00:00 GMT", 0)]
)
def test_respects_retry_after_header(asked, pause):
    network = FakeNetwork(429, 200, headers={"Retry-After": asked})
    network.caller(CALL, "made-up")
    assert network.pauses == [pause]


def test_rejects_multiple_tokens_per_athlete(spark):
    tokens = make_df(spark, ACCESS_TOKENS_SCHEMA, [(1, "made-up-1"), (1, "made-up-2")])
    with pytest.raises(ValueError, match="more than one"):
        HttpTransport(HttpCaller(URL), tokens).attach(
            requests_for_athletes(tokens, NOON)
        )


def test_sync_uses_per_athlete_tokens_and_is_idempotent(spark, warehouse):
    def open_url(request, timeout):
        page = int(urllib.parse.parse_qs(request.full_url)["page"][0])
        athlete_id = int(
            request.get_header("Authorization").removeprefix("Bearer made-up-")
        )
        records = [{"id": athlete_id * 10 + page}] if page <= athlete_id else []
        return urllib.response.addinfourl(
            io.BytesIO(json.dumps(records).encode()), {}, URL, 200
        )

    tokens = make_df(
        spark, ACCESS_TOKENS_SCHEMA, [(1, "made-up-1"), (2, "made-up-2"), (3, None)]
    )
    transport = HttpTransport(HttpCaller(URL, open_url=open_url), tokens, connections=2)
    create_table(warehouse)

    run_log = sync_from_api(
        warehouse, requests_for_athletes(tokens, NOON), transport, runs_per_wave=2
    )
    assert_rows(
        run_log.select("athlete_id", "outcome"),
        [(1, "ok"), (2, "ok"), (3, "http_error")],
    )

    assert sync_from_api(
        warehouse, requests_for_athletes(tokens, NOON), transport
    ).isEmpty()
    assert warehouse.read(LANDED_PAGES).count() == 2 + 3 + 1
    assert_rows(
        warehouse.read(TABLE).select("id", "athlete_id"), [(11, 1), (21, 2), (22, 2)]
    )
