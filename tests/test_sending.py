"""Tests for HTTP connections and rate limiting, using stub sockets and a clock that advances only on sleep."""

import datetime as dt
import io
import sys
from email.utils import formatdate
from http.client import HTTPConnection, HTTPSConnection
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from forecast_lake import schemas
from forecast_lake.sinks.tables import AppendTable
from forecast_lake.sources.fetch import fetch_responses, land_responses
from forecast_lake.sources.pacing import RateLimiter
from forecast_lake.sources.services import MAX_REDIRECTS, Service
from forecast_lake.sources.transports import (
    HttpTransport,
    HttpResponse,
    open_connection,
)
from tests.support.compare import assert_rows_equal, collect_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_EPOCH_SECONDS = 1_700_000_000


class StubClock:
    def __init__(self):
        self.now = 0.0

    def time(self):
        return START_EPOCH_SECONDS + self.now

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


class StubHttpConnection(HTTPConnection):
    """An ``HTTPConnection`` over a stub socket. ``handler(connection)`` returns the raw response to each request."""

    def __init__(self, host, handler):
        super().__init__(host)
        self.answer = handler
        self.targets = []
        self.opened = 0

    def connect(self):
        self.opened += 1
        self.sock = StubSocket(self)


class StubSocket:
    def __init__(self, connection):
        self.connection = connection

    def sendall(self, data):
        self.connection.targets.append(data.split()[1].decode())

    def makefile(self, mode):
        return io.BytesIO(self.connection.answer(self.connection))

    def close(self):
        pass


def build_http_response(status, body=b"", **headers):
    lines = [f"HTTP/1.1 {status} -", f"Content-Length: {len(body)}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return "\r\n".join([*lines, "", ""]).encode() + body


def create_stub_transport(handler, connections=None):
    def connect(scheme, host, timeout):
        created_connections = [] if connections is None else connections
        created_connections.append(StubHttpConnection(host, handler))
        return created_connections[-1]

    return HttpTransport("https://service.example/", connect=connect)


def test_transport_reuses_connection_and_returns_http_errors_as_responses():
    def handle_request(connection):
        if "forecast" in connection.targets[-1]:
            return build_http_response(
                429,
                "später".encode("latin-1"),
                Content_Type="text/html; charset=latin-1",
                Retry_After=7,
            )
        return build_http_response(200, connection.targets[-1].encode())

    connections = []
    transport = create_stub_transport(handle_request, connections)
    assert transport("/cities/côte-d'or?q=a%2Bb", {}) == HttpResponse(
        200, "/cities/c%C3%B4te-d'or?q=a%2Bb"
    )
    assert transport("/forecast", {}) == HttpResponse(429, "später", "7")
    transport.close()
    assert [(conn.host, conn.opened, conn.sock) for conn in connections] == [
        ("service.example", 1, None)
    ]


def test_transport_reconnects_once_when_server_closes_idle_connection():
    responses = [build_http_response(200), b"", build_http_response(201), b"", b""]
    connections = []
    transport = create_stub_transport(lambda _: responses.pop(0), connections)
    assert [transport("/a", {}).status, transport("/b", {}).status] == [200, 201]
    with pytest.raises(ConnectionError):
        transport("/c", {})
    assert [conn.targets for conn in connections] == [
        ["/a", "/b"],
        ["/b", "/c"],
        ["/c"],
    ]


def test_connection_respects_proxy_environment_variables(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.example:3128")
    monkeypatch.setenv("no_proxy", "near.example")
    proxied, direct = (
        open_connection("https", host, 5) for host in ("far.example", "near.example")
    )
    assert isinstance(proxied, HTTPSConnection)
    assert (proxied.host, proxied.port, direct.host) == (
        "proxy.example",
        3128,
        "near.example",
    )


def test_each_sender_reuses_one_connection(spark):
    transport = create_stub_transport(
        lambda connection: build_http_response(
            200, str(len(connection.targets)).encode()
        )
    )
    requests_df = spark.range(0, 90, 1, 1).selectExpr("'/page' AS url")
    responses_df = fetch_responses(requests_df, Service(transport, 10**6, senders=3))
    assert_rows_equal(
        responses_df.selectExpr("int(body)"),
        [(request_count,) for request_count in range(1, 31)] * 3,
    )


def test_redirects_are_rate_limited_and_capped(spark):
    def handle_request(connection):
        location = {"/old": "https://other.example/new", "/loop": "loop"}.get(
            connection.targets[-1]
        )
        return (
            build_http_response(301, Location=location)
            if location
            else build_http_response(200, connection.host.encode())
        )

    requests_df = spark.range(0, 2, 1, 1).selectExpr(
        "IF(id = 0, '/old', '/loop') AS url"
    )
    responses = collect_rows(
        fetch_responses(
            requests_df,
            Service(create_stub_transport(handle_request), 1, clock=StubClock()),
        )
    )
    assert [(row["status"], row["body"]) for row in responses] == [
        (200, "other.example"),
        (301, ""),
    ]
    assert responses[1]["fetched_at"] - responses[0]["fetched_at"] == dt.timedelta(
        seconds=MAX_REDIRECTS + 1
    )


def simulate_send_times(limiter, clock, responses):
    for response in responses:
        limiter.wait()
        yield clock.now
        limiter.observe(*response)


def test_rate_halves_when_throttled_and_recovers_additively():
    clock = StubClock()
    send_times = simulate_send_times(
        RateLimiter(32, 0, clock),
        clock,
        [(200,), (429,), (503,), (500,), *[(200,)] * 30],
    )
    assert [round(1 / (b - a)) for a, b in pairwise(send_times)] == [
        32,
        16,
        8,
        8,
        *range(9, 33),
        *[32] * 5,
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([200, 404, 429, 500, 503]),
            st.sampled_from([None, "0", "3", "soon"]),
        )
    )
)
def test_request_intervals_always_respect_rate_limit_and_retry_after(responses):
    clock = StubClock()
    for (a, b), (_, retry_after) in zip(
        pairwise(simulate_send_times(RateLimiter(4, 0.1, clock), clock, responses)),
        responses,
    ):
        assert b - a >= (3 if retry_after == "3" else 0.25) - 1e-9


@pytest.mark.parametrize(
    "header, pause",
    [
        (" 120", 120),
        (formatdate(START_EPOCH_SECONDS + 90, usegmt=True), 90),
        ("-5", 0.02),
    ],
)
def test_retry_after_accepts_seconds_or_http_date(header, pause):
    clock = StubClock()
    assert list(
        simulate_send_times(RateLimiter(100, 0, clock), clock, [(429, header), (200,)])
    ) == [0, pytest.approx(pause)]


def test_rate_limiter_converges_near_unknown_server_limit():
    clock, success_count, tokens = StubClock(), 0, 1.0
    limiter = RateLimiter(100, 0, clock)
    for _ in range(2000):
        wait_start = clock.now
        limiter.wait()
        tokens = min(tokens + 40 * (clock.now - wait_start), 5)
        limiter.observe(200 if tokens >= 1 else 429)
        success_count = success_count + (tokens >= 1)
        tokens = tokens - (tokens >= 1)
    assert success_count > 1800 and success_count / clock.now > 35


def test_backoff_persists_across_batches_and_long_backoff_defers_requests(spark, out):
    def transport(url, request):
        return {1: (429, None, "600"), 2: (429, None, "86400")}.get(
            request["request_no"], (200, "")
        )

    table = AppendTable(
        spark,
        out,
        schemas.concat(schemas.columns(id=schemas.LONG), schemas.HTTP_RESPONSE),
    )
    requests_df = spark.range(5).selectExpr("id", "'/page' AS url")
    service = Service(transport, 1, clock=StubClock())
    responses_df = land_responses(requests_df, service, table, ["id"], commit_seconds=1)
    elapsed_expr = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', fetched_at) - {START_EPOCH_SECONDS}"
    assert_rows_equal(
        responses_df.dropna(subset="status").selectExpr("status", elapsed_expr),
        [(200, 1), (429, 1), (429, 602)],
    )
    assert (
        responses_df.filter(
            "status IS NULL AND error LIKE 'ServicePaused: not sent%'"
        ).count()
        == 2
    )
