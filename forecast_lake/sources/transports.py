"""Transports that send a request over HTTP or replay a recorded response."""

from __future__ import annotations

import sys
from base64 import b64encode
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPResponse, HTTPSConnection
from ssl import SSLEOFError
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote, urljoin, urlsplit, urlunsplit
from urllib.request import getproxies, proxy_bypass

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_MAX_CONNECTIONS = 4


class HttpResponse(NamedTuple):
    """An HTTP response, with its ``Retry-After`` header and absolute redirect URL, if any."""

    status: int
    body: str | None
    retry_after: str | None = None
    redirect: str | None = None


class Transport(Protocol):
    """Sends requests from an executor. Each task gets its own copy and calls ``close`` on it, if defined."""

    def __call__(self, url: str, request: Mapping) -> tuple:
        """Return the leading fields of an :class:`HttpResponse`, or raise. ``request`` is the URL's input row."""


def open_connection(scheme: str, host: str, timeout: float) -> HTTPConnection:
    """Create a connection to ``host``, using any proxy set in the environment. It connects on the first request."""
    connection_type = {"http": HTTPConnection, "https": HTTPSConnection}[scheme]
    proxy_url = None if proxy_bypass(host) else getproxies().get(scheme)
    if not proxy_url:
        return connection_type(host, timeout=timeout)
    proxy = urlsplit(proxy_url if "//" in proxy_url else f"//{proxy_url}")
    credentials = b64encode(
        unquote(f"{proxy.username}:{proxy.password or ''}").encode()
    ).decode()
    connection = connection_type(proxy.hostname, proxy.port or 80, timeout=timeout)
    connection.set_tunnel(
        host,
        headers=(
            {"Proxy-Authorization": f"Basic {credentials}"} if proxy.username else None
        ),
    )
    return connection


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests relative to a base URL over keep-alive connections."""

    base_url: str
    timeout_seconds: float = 30
    connect: Callable[[str, str, float], HTTPConnection] = open_connection
    _idle: dict[tuple[str, str], HTTPConnection] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __call__(self, url: str, request: Mapping) -> HttpResponse:
        if url.startswith("/"):
            path, separator, query = url.partition("?")
            url = (
                self.base_url.rstrip("/")
                + quote(path, safe="/&'(),+")
                + separator
                + query
            )
        scheme, host, path, query, _ = urlsplit(url)
        response, body = self._get(
            (scheme, host), urlunsplit(("", "", path or "/", query, ""))
        )
        headers = response.headers
        redirect = (
            urljoin(url, headers["Location"])
            if response.status in _REDIRECT_STATUSES and headers["Location"]
            else None
        )
        text = body.decode(headers.get_content_charset() or "utf-8", errors="replace")
        return HttpResponse(response.status, text, headers["Retry-After"], redirect)

    def close(self) -> None:
        while self._idle:
            self._idle.popitem()[1].close()

    def _get(self, origin: tuple[str, str], target: str) -> tuple[HTTPResponse, bytes]:
        """Send a GET. Servers may close idle connections, so retry once if a reused one fails before any response."""
        idle_connection = self._idle.pop(origin, None)
        response = None
        connection = idle_connection or self.connect(*origin, self.timeout_seconds)
        try:
            connection.request("GET", target, headers={"User-Agent": "forecast-lake"})
            response = connection.getresponse()
            body = response.read()
        except Exception as exc:
            connection.close()
            if (
                idle_connection
                and response is None
                and isinstance(exc, (ConnectionError, SSLEOFError))
            ):
                return self._get(origin, target)
            raise
        if len(self._idle) >= _MAX_CONNECTIONS:
            self.close()
        self._idle[origin] = connection
        return response, body


def replay_transport(url: str, request: Mapping) -> HttpResponse:
    """Replay the response in the request's ``recorded`` column without network access. Return 404 if it is null."""
    recorded = request["recorded"]
    if recorded is None:
        return HttpResponse(404, None)
    if recorded["status"] is None:
        raise ConnectionError(f"{recorded['error']} ({url})")
    return HttpResponse(recorded["status"], recorded["body"])
