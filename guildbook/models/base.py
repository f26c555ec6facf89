"""The model interface and call policy used by enrichment."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

LIVE_BATCH_SIZE = 100_000


class ModelUnavailable(RuntimeError):
    """The model cannot be set up, so no record should be sent to it."""


@dataclass(frozen=True)
class CircuitBreaker:
    """Halts a run at the first record where ``failures`` of the last ``window`` records ended in a failed call.

    A run sends ``first_wave`` records before its replies are first checked.
    """

    window: int = 10
    failures: int = 5
    first_wave: int = 64

    def __post_init__(self):
        if not 1 <= self.failures <= self.window or self.first_wave < 1:
            raise ValueError(
                "failures must lie from 1 to window, and first_wave must be at least 1"
            )


@dataclass(frozen=True)
class CallPolicy:
    """Retry, concurrency and rate limit settings for model calls. Times are in seconds.

    ``retry_wait`` is the delay between attempts. A rate-limited worker backs off for ``rate_limit_wait``
    before its next call, doubling the delay on each consecutive rate limit, up to ``longest_wait``.
    It also respects ``Retry-After`` headers.

    Calls run in ``workers`` tasks (by default one per core), each with up to ``calls_in_flight`` concurrent calls.
    ``calls_per_second`` caps the combined rate: each task enforces its share with a token bucket of capacity ``burst``.
    ``pause`` adds a delay between the end of a call and the next call on the same thread.

    With ``wave_size``, replies are checkpointed after roughly that many calls, which limits the calls repeated
    after an executor loss or an interrupted job. With a ``breaker``, an outage halts the run.
    """

    attempts: int = 3
    retry_wait: float = 1.0
    rate_limit_wait: float = 2.0
    pause: float = 0.0
    workers: int | None = None
    wave_size: int | None = None
    longest_wait: float = 60.0
    calls_in_flight: int = 1
    calls_per_second: float | None = None
    burst: int = 1
    breaker: CircuitBreaker | None = None

    def __post_init__(self):
        counts = (
            self.attempts,
            self.workers,
            self.wave_size,
            self.calls_in_flight,
            self.burst,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "attempts, workers, wave_size, calls_in_flight and burst must be at least 1"
            )
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError("calls_per_second must be above 0")
        if (
            min(self.retry_wait, self.rate_limit_wait, self.pause, self.longest_wait)
            < 0
        ):
            raise ValueError("waits must not be negative")

    @property
    def is_paced(self) -> bool:
        return (
            self.pause > 0
            or self.workers is not None
            or self.calls_per_second is not None
        )


class Model(Protocol):
    """Interface for models that answer a DataFrame of requests. ``name`` is recorded in the run ledger."""

    name: str

    def check(self) -> None:
        """Raise ``ModelUnavailable`` if the model cannot be used."""

    def answer(
        self, requests: DataFrame, attempt: int, policy: CallPolicy
    ) -> DataFrame:
        """Make one call per request, returning failed calls as rows instead of raising.

        Requests have ``bio_text``, ``system_message`` and ``user_message``. The result has
        ``bio_text``, ``http_status`` (null if there was no response) and ``reply_text``. It may also have the
        client's ``error_text`` and, for a replay, the ``reply_id`` and an ``unrecorded`` flag.
        If the requests have a ``tag``, which a model may use for routing, it is passed through to the result.
        """


def request_key_columns(requests: DataFrame) -> list[str]:
    """Return the key columns that identify a request and must be included in its reply."""
    return [name for name in ("bio_text", "tag") if name in requests.columns]
