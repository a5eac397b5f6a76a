"""Tests for the price service connector. No test opens a network connection."""

import email.message
import io
import time
import urllib.error
from datetime import date
from urllib.parse import parse_qsl, urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from spotgrid import schemas
from spotgrid.delivery_window import DeliveryWindow
from spotgrid.sources import service
from spotgrid.sources.service import HttpTransport, ReplayTransport, fetch_documents
from tests.builders import make_df, make_response_row
from tests.comparison import assert_rows, collect_rows

# Dummy token for these tests.
TOKEN = "not-a-real-token"
WEEK = DeliveryWindow.before(date(2024, 1, 31), 7)


@pytest.fixture
def zones(spark):
    return make_df(
        spark,
        [(zone, f"EIC-{zone}", None, None) for zone in ("PT", "ES", "FR")],
        schemas.ZONES_SCHEMA,
    )


def test_windows_split_without_gaps_or_overlaps():
    assert [(window.start.day, window.end.day) for window in WEEK.split(3)] == [
        (24, 27),
        (27, 30),
        (30, 31),
    ]
    assert WEEK.split(31) == [WEEK]
    with pytest.raises(ValueError):
        DeliveryWindow.before(date(2024, 1, 31), 0)


def test_each_request_includes_token_zone_window_and_timeout(zones):
    def echo_get(url, timeout_seconds):
        params = dict(parse_qsl(urlparse(url).query))
        status = (
            200
            if params.pop("securityToken") == TOKEN and timeout_seconds == 30
            else 401
        )
        return status, " ".join(f"{name}={value}" for name, value in params.items())

    responses = fetch_documents(
        zones,
        WEEK,
        HttpTransport(get=echo_get, connections=2),
        TOKEN,
        days_per_request=4,
    ).toArrow()
    assert sorted(responses["xml_text"].to_pylist()) == [
        f"documentType=A44 in_Domain=EIC-{zone} out_Domain=EIC-{zone} periodStart={start} periodEnd={end}"
        for zone in ("ES", "FR", "PT")
        for start, end in (
            ("202401240000", "202401280000"),
            ("202401280000", "202401310000"),
        )
    ]
    assert len(responses["doc_seq"].unique()) == 6
    assert len(responses["run_id"].unique()) == 1


def test_requests_use_one_partition_per_connection(zones):
    transport = HttpTransport(get=lambda *_: (200, "<a/>"), connections=3)
    responses = fetch_documents(zones, WEEK, transport, TOKEN, days_per_request=1)
    assert len(set(collect_rows(responses.select(spark_partition_id())))) == 3


def test_failures_are_recorded_as_rows_without_leaking_token(zones):
    def flaky_get(url, _):
        if "EIC-ES" in url:
            raise TimeoutError(url)
        return (401 if "EIC-PT" in url else 200), f"You asked for {url}"

    responses = fetch_documents(zones, WEEK, HttpTransport(get=flaky_get), TOKEN)
    outcomes = responses.select(
        "bidding_zone", "http_status", "failed", responses.xml_text.isNull()
    )
    assert_rows(
        outcomes,
        [("PT", 401, True, True), ("ES", None, True, True), ("FR", 200, False, False)],
    )
    assert (
        TOKEN
        not in repr(collect_rows(responses))
        + responses._jdf.queryExecution().toString()
    )


def test_stalled_request_times_out_at_deadline(zones):
    def slow_get(*_):
        time.sleep(20)
        return 200, "<a/>"

    responses = fetch_documents(
        zones,
        WEEK,
        HttpTransport(get=slow_get, connections=1),
        TOKEN,
        timeout_seconds=0.5,
    )
    (first_ts, *_), _, (last_ts, *_) = rows = sorted(
        collect_rows(responses.select("fetched_at", "http_status", "failed"))
    )
    assert [row[1:] for row in rows] == [(None, True)] * 3
    assert 1 <= (last_ts - first_ts).total_seconds() < 5


@pytest.mark.parametrize(
    ("statuses", "timeout_seconds", "outcome"),
    [([429, 503, 200], 30, 200), ([429, 503, 200], 1.2, 503), ([401, 200], 30, 401)],
)
def test_transient_errors_are_retried_within_deadline(
    zones, statuses, timeout_seconds, outcome
):
    transport = HttpTransport(get=lambda *_: (statuses.pop(0), "<a/>"))
    responses = fetch_documents(
        zones.limit(1), WEEK, transport, TOKEN, timeout_seconds=timeout_seconds
    )
    assert_rows(responses.select("http_status"), [(outcome,)])


def test_unexpected_error_is_raised_without_leaking_token(zones):
    def failing_get(url, _):
        raise ValueError(url)

    with pytest.raises(Exception, match="raised ValueError") as exc_info:
        fetch_documents(zones, WEEK, HttpTransport(get=failing_get), TOKEN).collect()
    assert TOKEN not in str(exc_info.value)


def test_http_fetch_requires_token(zones):
    with pytest.raises(ValueError, match="token"):
        fetch_documents(zones, WEEK, HttpTransport(), "")


def test_replay_results_are_independent_of_window_split(spark, zones):
    windows = [
        ("2024-01-17", "2024-01-24"),
        ("2024-01-20", "2024-01-29"),
        ("2024-01-30", "2024-02-05"),
    ]
    recorded_df = make_df(
        spark,
        [
            make_response_row(i, 1, "PT", "<a/>", window=w)
            for i, w in enumerate(windows)
        ],
        schemas.XML_DOCS_SCHEMA,
    )
    for days_per_request in (1, 7):
        responses = fetch_documents(
            zones, WEEK, ReplayTransport(recorded_df), TOKEN, days_per_request
        )
        assert_rows(
            responses.select("doc_seq", "window_start").distinct(),
            [(1, "202401240000"), (2, "202401240000")],
        )


class FakeResponse(io.BytesIO):
    status = 200
    headers = email.message.Message()


def test_http_get_reads_bodies_and_error_statuses(monkeypatch):
    def fake_urlopen(url, timeout):
        if url == "busy":
            raise urllib.error.HTTPError(
                url, 429, "Too many requests", email.message.Message(), None
            )
        return FakeResponse("<a>Leilão</a>".encode())

    monkeypatch.setattr(service.urllib.request, "urlopen", fake_urlopen)
    assert service.http_get("fine", 30) == (200, "<a>Leilão</a>")
    assert service.http_get("busy", 30) == (429, None)
    with pytest.raises(TimeoutError):
        service.http_get("fine", -1)
