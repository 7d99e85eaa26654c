"""Tests for recorded and live searches against the same mock endpoints. No test opens a network connection."""

import http.client
import io
import json
import urllib.request
from collections import Counter
from dataclasses import replace
from datetime import date
from email.message import Message
from types import SimpleNamespace

import pytest

from chartlake import __main__ as command_line
from chartlake.operators.frames import literal_df
from chartlake.plans.ingest import ingest
from chartlake.queries.jobs import failed_fetch_recovery
from chartlake.resources import ENCOUNTER, OBSERVATION, PATIENT
from chartlake.schemas import ENDPOINTS_SCHEMA, RESPONSES_SCHEMA
from chartlake.sources.live import LiveSource
from chartlake.sources.paging import Paginator, http_get
from chartlake.sources.recorded import RecordedSource
from chartlake.sources.runlog import parse_log_records
from chartlake.sources.searches import SearchPlan, build_start_urls, outcomes
from tests.helpers import bundle, day, document, values

TODAY = date(2025, 1, 4)
TIMEOUT = (None, None, None)
BUSY = (503, "text/html", "busy")
CUT_OFF = (200, "application/json", '{"entry": [')


def make_search_response(*ids: str, next_url: str | None = None) -> tuple:
    return 200, None, bundle(*map(document, ids), next_url=next_url)


def first(endpoint: int, resource: str = "Patient") -> str:
    return f"https://{endpoint}.example/{resource}?_count=50&_lastUpdated=ge2025-01-01"


REPLIES = {
    first(0): [BUSY, CUT_OFF, make_search_response("a", "b", next_url="0/1")],
    "0/1": [make_search_response("c", next_url="0/2")],
    "0/2": [TIMEOUT, make_search_response("d", "", next_url="0/1")],
    first(1): [(200, "Text/XML", "<Bundle/>")],
    first(2): [make_search_response("e", next_url="2/1")],
    "2/1": [BUSY, BUSY, (404, None, bundle()), make_search_response("too late")],
    first(0, "Encounter"): [make_search_response("x")],
    first(0, "Observation"): [make_search_response()],
    first(1, "Observation"): [make_search_response("behind a failure")],
}


def endpoints(spark, count: int):
    return literal_df(
        spark,
        ({"slice_no": n, "base_url": f"https://{n}.example//"} for n in range(count)),
        ENDPOINTS_SCHEMA,
    )


def recorded(spark, replies: dict) -> RecordedSource:
    rows = (
        {
            "request_url": url,
            "attempt": attempt,
            "responded_at": day(3 + attempt / 1440),
        }
        | dict(zip(("http_status", "content_type", "body"), response))
        for url, responses in replies.items()
        for attempt, response in enumerate(responses, 1)
    )
    return RecordedSource(literal_df(spark, rows, RESPONSES_SCHEMA))


def live(spark, replies: dict, time_slices: int = 1, **settings) -> LiveSource:
    request_counts = Counter()

    def fake_transport(url, accept, timeout_seconds):
        request_counts[url] += 1
        status, content_type, body = replies[url][request_counts[url] - 1]
        if status != 200:
            raise OSError(status)
        return content_type, body

    return LiveSource(
        Paginator(transport=fake_transport, **{"backoff_seconds": 0, **settings}),
        time_slices,
        max_tasks=2,
    )


@pytest.mark.parametrize("source", [recorded, live])
def test_searches_retry_follow_links_and_stop_at_loops_xml_and_failures(spark, source):
    scan = source(spark, REPLIES).scan(
        endpoints(spark, 4), SearchPlan(TODAY, [PATIENT])
    )
    assert values(
        scan.requests,
        "slice_no",
        "page_no",
        "state",
        "attempt",
        "format",
        "entry_count",
    ) == [
        (0, 0, "answered", 3, "json", 2),
        (0, 1, "answered", 1, "json", 1),
        (0, 2, "answered", 2, "json", 2),
        (1, 0, "answered", 1, "xml", 0),
        (2, 0, "answered", 1, "json", 1),
        (2, 1, "failed", None, None, None),
        (3, 0, "failed", None, None, None),
    ]
    assert values(scan.answers.filter("slice_no = 1"), "body") == ["<Bundle/>"]


@pytest.mark.parametrize("source", [recorded, live])
def test_pagination_stops_at_page_limit(spark, source):
    def get_outcomes(max_pages: int) -> list:
        scan = source(spark, REPLIES).scan(
            endpoints(spark, 3), SearchPlan(TODAY, [PATIENT], max_pages)
        )
        return values(
            outcomes(scan.requests),
            "slice_no",
            "outcome",
            "pages",
            "entries",
            "pending_url",
        )

    assert get_outcomes(1) == [
        (0, "limited", 1, 2, "0/1"),
        (1, "complete", 1, 0, None),
        (2, "limited", 1, 1, "2/1"),
    ]
    assert get_outcomes(0) == [
        (slice_no, "limited", 0, 0, first(slice_no)) for slice_no in range(3)
    ]


def test_search_failure_is_isolated_to_its_endpoint(spark, store):
    plan = SearchPlan(TODAY, [PATIENT, ENCOUNTER, OBSERVATION])
    expected = [
        (0, "Encounter", "loaded", 1, 1, 1),
        (0, "Observation", "loaded", 1, 0, 0),
        (0, "Patient", "loaded", 3, 5, 4),
        (1, "Encounter", "failed", 0, 0, 0),
        (1, "Observation", "skipped", 0, 0, 0),
        (1, "Patient", "loaded", 1, 0, 0),
        (2, "Encounter", "skipped", 0, 0, 0),
        (2, "Observation", "skipped", 0, 0, 0),
        (2, "Patient", "failed", 0, 0, 0),
    ]
    for _ in range(2):
        assert (
            values(ingest(store, recorded(spark, REPLIES), endpoints(spark, 3), plan))
            == expected
        )
    assert values(store.find("bronze_patient"), "resource_id", "run_id") == [
        (resource_id, "20250104T000100Z") for resource_id in "abcd"
    ]
    assert store.find("bronze_observation") is None
    assert "2/1" in values(store.failed_searches.read(), "api_url")
    assert values(
        parse_log_records(store.ingestion_log.read()),
        "resource",
        "pages",
        "bronze.rows",
    ) == [
        ("Encounter", 1, 1),
        ("Observation", 1, 0),
        ("Patient", 1, 0),
        ("Patient", 3, 4),
    ]


def test_failed_searches_are_reported_once_and_exclude_skipped(spark, store):
    ingest(
        store, live(spark, {}, time_slices=3), endpoints(spark, 2), SearchPlan(TODAY)
    )
    assert values(store.failed_searches.read(), "slice_no", "resource") == [
        (0, "Patient"),
        (1, "Patient"),
    ]


@pytest.fixture
def inputs(spark, tmp_path, monkeypatch):
    """Return an input folder where only endpoint 0 completes every search, and patch the CLI to use this session."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    endpoints(spark, 3).write.parquet(f"{tmp_path}/source_endpoints.parquet")
    recorded(
        spark, REPLIES | {first(0, "Condition"): [make_search_response()]}
    ).responses.write.parquet(f"{tmp_path}/api_responses.parquet")
    return tmp_path


@pytest.mark.parametrize("job", ["ingest", "full-refresh", "daily-run"])
def test_cli_persists_successful_searches_before_failing(store, inputs, job):
    source_args = [
        "--endpoints",
        f"{inputs}/source_endpoints.parquet",
        "--responses",
        f"{inputs}/api_responses.parquet",
    ]
    with pytest.raises(SystemExit, match="2 searches failed"):
        command_line.main(
            [job, "--store", store.root, "--at", TODAY.isoformat(), *source_args]
        )
    assert (
        store.find("bronze_patient").count() == 4
        and store.ingestion_log.read().count() == 5
    )
    assert [
        store.find(name)
        for name in ("silver_patient", "gold_dim_patient", "meta_ingestion_runs")
    ] == [None] * 3


def test_rerun_without_failing_endpoints_succeeds(spark, inputs):
    states_df = failed_fetch_recovery(spark, str(inputs), day(3.5))
    assert values(states_df.filter("resource IN ('Patient', 'Encounter')")) == [
        (1, "Encounter", "failed", 1, 1, 1, 1, 0, 0),
        (1, "Patient", "failed", 2, 1, 0, 4, 0, 0),
        (2, "Encounter", "succeeded", 1, 0, 0, 2, 1, 1),
        (2, "Patient", "succeeded", 1, 0, 0, 8, 4, 4),
    ]


def test_configured_resource_is_searched_by_path_and_stored_by_name(
    spark, store, inputs
):
    settings = inputs / "resources.json"
    settings.write_text(
        json.dumps(
            [
                {
                    "name": "Visit",
                    "search_path": "Encounter",
                    "columns": {"v": "meta.versionId"},
                }
            ]
        )
    )
    options = [
        "--store",
        store.root,
        "--at",
        TODAY.isoformat(),
        "--resource-settings",
        str(settings),
        "--resources",
        "Visit",
    ]
    command_line.main(
        [
            "ingest",
            *options,
            "--base-url",
            "https://0.example",
            "--responses",
            f"{inputs}/api_responses.parquet",
        ]
    )
    bronze_df = spark.read.parquet(f"{store.root}/bronze/bronze_visit")
    assert values(bronze_df, "resource_id", "resource_type", "v") == [
        ("x", "Visit", "1")
    ]


def test_time_slices_cover_search_window_and_share_page_numbering(spark):
    url_prefix = "https://0.example/Patient?_count=50&_lastUpdated=ge"
    replies = {
        f"{url_prefix}2025-01-01&_lastUpdated=lt2025-01-03T00:00:00Z": [
            make_search_response("a", next_url="more")
        ],
        "more": [make_search_response("b")],
        f"{url_prefix}2025-01-03T00:00:00Z": [make_search_response("c")],
    }
    scan = live(spark, replies, time_slices=2).scan(
        endpoints(spark, 1), SearchPlan(TODAY, [PATIENT])
    )
    assert values(scan.answers, "page_no", "api_url") == list(enumerate(replies))


def test_time_slice_count_scales_with_result_count(spark):
    totals = [0, 10, 25, 10**12, "many"]
    replies = {
        f"{first(n)}&_summary=count": [(200, None, json.dumps({"total": t}))]
        for n, t in enumerate(totals)
    }
    source = replace(
        live(spark, replies, time_slices=2),
        records_per_slice=10,
        max_slices=5,
        max_tasks=None,
    )
    requests_df = source.scan(
        endpoints(spark, 6), SearchPlan(TODAY, [PATIENT])
    ).requests
    assert Counter(values(requests_df, "slice_no")) == {
        0: 1,
        1: 1,
        2: 3,
        3: 5,
        4: 2,
        5: 2,
    }


def test_live_endpoint_is_skipped_after_failure(spark):
    scan = live(spark, REPLIES).scan(
        endpoints(spark, 3), SearchPlan(TODAY, [PATIENT, ENCOUNTER, OBSERVATION])
    )
    unrequested_df = outcomes(scan.requests).filter("api_call_timestamp IS NULL")
    assert values(unrequested_df, "slice_no", "resource", "outcome") == [
        (1, "Observation", "skipped"),
        (2, "Encounter", "skipped"),
        (2, "Observation", "skipped"),
    ]


def test_custom_query_parameters_override_defaults(spark):
    endpoints_df = literal_df(
        spark,
        [{"slice_no": 0, "base_url": "https://a.example/r4", "lookback_days": 0}],
        ENDPOINTS_SCHEMA,
    )
    plan = SearchPlan(
        TODAY, [PATIENT], parameters={"_count": "7", "name": ["a b", "c&d"]}
    )
    assert values(build_start_urls(endpoints_df, plan), "api_url") == [
        "https://a.example/r4/Patient?_lastUpdated=ge2025-01-04&_count=7&name=a+b&name=c%26d"
    ]


def test_retries_back_off_and_record_last_error():
    delays = []
    paginator = live(None, REPLIES, backoff_seconds=2, sleep=delays.append).pager
    [request] = paginator.follow("2/1")
    assert (request["state"], request["error"], delays) == (
        "failed",
        "OSError(404)",
        [2, 4],
    )


def test_xml_accept_header_forces_xml_format():
    [request] = live(None, REPLIES, accept="application/fhir+xml").pager.follow("0/1")
    assert request["format"] == "xml"


def test_http_get_passes_accept_and_timeout_and_rejects_non_http_schemes(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Accept"), timeout))
        response = io.BytesIO("é".encode("latin-1"))
        response.headers = Message()
        response.headers["Content-Type"] = "text/xml; charset=latin-1"
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://a.example/x", "text/xml", 5) == (
        "text/xml; charset=latin-1",
        "é",
    )
    with pytest.raises(ValueError):
        http_get("file:///etc/hostname", "text/xml", 5)
    assert sent_requests == [("https://a.example/x", "text/xml", 5)]


def test_paginator_reuses_connection_and_reconnects_without_consuming_retry(
    monkeypatch,
):
    def make_ok_response(body: str) -> bytes:
        return f"HTTP/1.1 200 OK\r\nContent-Length: {len(body)}\r\n\r\n{body}".encode()

    bodies = [bundle(next_url=f"http://a.example/{n}?x=1") for n in (2, 3)]
    replies = [
        make_ok_response(bodies[0]),
        b"HTTP/1.1 503 Busy\r\nContent-Length: 0\r\n\r\n",
        make_ok_response(bodies[1]),
        b"",
        make_ok_response(bundle()),
    ]
    connections = []

    def fake_connect(connection) -> None:
        connections.append((connection.timeout, paths := []))
        connection.sock = SimpleNamespace(
            sendall=lambda request: paths.append(request.split()[1].decode()),
            makefile=lambda mode: io.BytesIO(replies.pop(0)),
            close=lambda: None,
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", fake_connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    requests = Paginator(sleep=lambda seconds: None).follow("http://a.example/1")
    assert [request["attempt"] for request in requests] == [1, 2, 1]
    assert connections == [
        (120, ["/1", "/2?x=1", "/2?x=1", "/3?x=1"]),
        (120, ["/3?x=1"]),
    ]
