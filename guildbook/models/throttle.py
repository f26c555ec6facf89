"""Per-worker rate limiting: a token bucket, plus a backoff shared by all threads after a rate-limited call."""

import math
import time
from email.utils import parsedate_to_datetime
from threading import Lock

from guildbook.models.base import CallPolicy


class Throttle:
    """Thread-safe rate limiter for one worker. The policy's rate is split evenly across ``workers``."""

    def __init__(self, policy: CallPolicy, workers: int):
        self._policy = policy
        self._interval = (
            workers / policy.calls_per_second if policy.calls_per_second else 0.0
        )
        self._lock = Lock()
        # The token bucket's state is stored as the time at which it will be full again.
        self._full_at = self._held_until = self._asked_until = self._held_since = (
            -math.inf
        )
        self._back_off = 0.0

    def admit(self) -> float:
        """Block until a token is acquired and any backoff has expired, then return the call's start time."""
        while True:
            with self._lock:
                now = time.monotonic()
                ready_at = max(
                    self._held_until,
                    self._full_at - (self._policy.burst - 1) * self._interval,
                )
                if now >= ready_at:
                    self._full_at = max(self._full_at, now) + self._interval
                    return now
            time.sleep(ready_at - now)

    def note(
        self, started_at: float, is_throttled: bool, retry_after: float = 0.0
    ) -> None:
        """Update the backoff after a call. Calls in flight at the last rate limit neither increase nor reset it."""
        with self._lock:
            now = time.monotonic()
            if started_at >= self._held_since:
                next_backoff = max(
                    self._policy.rate_limit_wait,
                    min(2 * self._back_off, self._policy.longest_wait),
                )
                self._back_off, self._held_since = (
                    (next_backoff, now) if is_throttled else (0.0, self._held_since)
                )
                self._held_until = max(self._held_until, now + self._back_off)
            self._asked_until = max(self._asked_until, now + retry_after)
            self._held_until = max(self._held_until, self._asked_until)

    def settle(self) -> None:
        """Block until a new throttle could take over without violating the rate limit or a ``Retry-After`` delay."""
        time.sleep(max(0.0, max(self._full_at, self._asked_until) - time.monotonic()))


def retry_after(error: Exception) -> float:
    """Parse a failed call's ``Retry-After`` header (a number or a date) into seconds; 0 if missing or invalid."""
    headers = (
        getattr(error, "headers", None)
        or getattr(getattr(error, "response", None), "headers", None)
        or {}
    )
    header_value = next(
        (
            str(value)
            for name, value in headers.items()
            if name.lower() == "retry-after"
        ),
        "0",
    )
    try:
        is_number = header_value.strip().replace(".", "", 1).isdecimal()
        return (
            float(header_value)
            if is_number
            else max(0.0, parsedate_to_datetime(header_value).timestamp() - time.time())
        )
    except ValueError:
        return 0.0
