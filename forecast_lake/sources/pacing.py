"""Adaptive rate limiting using additive increase, multiplicative decrease (AIMD).

Senders cannot communicate with each other, but AIMD needs no coordination: senders that share a rate limit
converge on equal shares of it (Chiu and Jain, 1989).
"""

from __future__ import annotations

import sys
from email.utils import mktime_tz, parsedate_tz
from typing import Protocol

from pyspark import AccumulatorParam, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status codes that indicate throttling.
THROTTLE_STATUSES = (429, 503)
MAX_PAUSE_SECONDS = 900

# The additive increase per served request and the minimum rate after backoff, as fractions of the limit.
_RATE_STEP = 1 / 32
_MIN_RATE_FRACTION = 1 / 64

# State carried over to the next senders: (fraction of the rate limit, timestamp at which requests may resume).
RateState = tuple[float, float]
FULL_RATE: RateState = (1.0, 0.0)


class Clock(Protocol):
    """The subset of the ``time`` module that the rate limiter uses."""

    def time(self) -> float: ...

    def monotonic(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


class ServicePausedError(ConnectionError):
    """A request was not sent because the remaining ``Retry-After`` delay exceeds ``MAX_PAUSE_SECONDS``."""


class RateLimiter:
    """Limits one sender to at most ``max_rate`` requests per second.

    The first request, and the first after a pause, waits an extra ``offset`` seconds to stagger the senders.
    """

    def __init__(
        self, max_rate: float, offset: float, clock: Clock, pace: RateState = FULL_RATE
    ):
        self._limit = max_rate
        self._offset = offset
        self._clock = clock
        self._share, resume_at = pace
        self._sent = float("-inf")
        self._paused_until = clock.monotonic() + max(resume_at - clock.time(), 0)

    @property
    def rate(self) -> float:
        """The currently allowed rate, in requests per second."""
        return self._limit * self._share

    @property
    def pace(self) -> RateState:
        return (
            self._share,
            self._clock.time() + self._paused_until - self._clock.monotonic(),
        )

    def wait(self) -> None:
        """Block until the next request may be sent."""
        now = self._clock.monotonic()
        if self._paused_until - now > MAX_PAUSE_SECONDS:
            raise ServicePausedError(
                f"not sent: the service asked for {self._paused_until - now:.0f} more seconds"
            )
        if (
            delay := max(self._sent + 1 / self.rate, self._paused_until + self._offset)
            - now
        ) > 0:
            self._clock.sleep(delay)
        self._sent = self._clock.monotonic()

    def observe(self, status: int, retry_after: str | None = None) -> None:
        """Adapt to a response's status and ``Retry-After`` header. Non-throttling 5xx errors leave the rate unchanged."""
        if status in THROTTLE_STATUSES:
            self._share = max(self._share / 2, _MIN_RATE_FRACTION)
        elif status < 500:
            self._share = min(self._share + _RATE_STEP, 1)
        if retry_after:
            self._paused_until = self._clock.monotonic() + self._seconds_in(
                retry_after.strip()
            )

    def _seconds_in(self, retry_after: str) -> float:
        """Parse ``Retry-After`` (seconds or an HTTP date) into a delay in seconds. Return 0 if it is invalid."""
        if retry_after.isdecimal():
            return float(retry_after)
        try:
            return max(mktime_tz(parsedate_tz(retry_after)) - self._clock.time(), 0)
        except (TypeError, ValueError, OverflowError):
            return 0


class MinRateAccumulatorParam(AccumulatorParam):
    """Merges rate states by taking the lowest rate and latest resume time. Duplicate task updates have no effect."""

    def zero(self, value: RateState) -> RateState:
        return FULL_RATE

    def addInPlace(self, left: RateState, right: RateState) -> RateState:
        return min(left[0], right[0]), max(left[1], right[1])
