"""Web service configuration and per-partition request execution."""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from forecast_lake.sources.pacing import Clock, RateState, RateLimiter
from forecast_lake.sources.transports import HttpResponse, Transport

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Query parameter for the forecast service's API key.
API_KEY_PARAMETER = "appid"
REDACTED = "[redacted]"
MAX_REDIRECTS = 5

# Response bodies can be large, so keep output batches small.
_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Service:
    """A rate-limited web service client.

    ``requests_per_second`` is the combined limit across all ``senders``, the tasks that send requests in
    parallel. Each sender backs off when throttled; see :mod:`forecast_lake.sources.pacing`.
    """

    transport: Transport
    requests_per_second: float
    senders: int = 1
    key: str | None = field(default=None, repr=False)
    clock: Clock = field(default=time, repr=False)

    def __post_init__(self):
        if not (self.requests_per_second > 0 and self.senders > 0):
            raise ValueError(
                "a service needs a positive request rate and at least one sender"
            )

    def require_key(self) -> None:
        if not self.key:
            raise ValueError("the service key is missing")

    def send_all(
        self,
        batches: Iterator[pa.RecordBatch],
        kept: Sequence[str],
        pace: RateState,
        hand_on: Callable[[RateState], None],
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests and yield their ``kept`` columns with the response columns appended."""
        offset = (TaskContext.get().partitionId() + 1) / self.requests_per_second
        limiter = RateLimiter(
            self.requests_per_second / self.senders, offset, self.clock, pace
        )
        with (
            closing(self.transport)
            if hasattr(self.transport, "close")
            else nullcontext()
        ):
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    requests = batch.slice(start, _RESPONSES_PER_BATCH)
                    responses = [
                        self._send(request, limiter) for request in requests.to_pylist()
                    ]
                    columns = (
                        requests.select(kept).columns
                        + pa.RecordBatch.from_pylist(
                            responses, _RESPONSE_SCHEMA
                        ).columns
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, [*kept, *_RESPONSE_SCHEMA.names]
                    )
        hand_on(limiter.pace)

    def _send(self, request: Mapping, limiter: RateLimiter) -> dict:
        url = request["url"]
        record = {"fetched_at": self._now()}
        if self.key:
            url += f"{'&' if '?' in url else '?'}{API_KEY_PARAMETER}={quote_plus(self.key)}"
        try:
            for _ in range(MAX_REDIRECTS + 1):
                limiter.wait()
                record["fetched_at"] = self._now()
                response = HttpResponse(*self.transport(url, request))
                limiter.observe(response.status, response.retry_after)
                if not (url := response.redirect):
                    break
        except Exception as exc:
            return record | {"error": self._redact(f"{type(exc).__name__}: {exc}")}
        return record | {"status": response.status, "body": self._redact(response.body)}

    def _now(self) -> dt.datetime:
        return dt.datetime.fromtimestamp(self.clock.time(), dt.timezone.utc).replace(
            tzinfo=None
        )

    def _redact(self, text: str | None) -> str | None:
        """Redact the API key, since error messages and error pages often include the full URL."""
        if text and self.key:
            return text.replace(quote_plus(self.key), REDACTED).replace(
                self.key, REDACTED
            )
        return text
