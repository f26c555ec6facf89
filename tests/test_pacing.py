"""Tests for rate limiting of concurrent calls. The client, its responses and its errors are simulated."""

import time
from concurrent.futures import ThreadPoolExecutor
from email.utils import formatdate
from itertools import combinations
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from guildbook.models import CallPolicy, ChatModel, throttle
from guildbook.models.throttle import Throttle, retry_after
from guildbook.operators.enrichment import Enricher
from tests.support import create_dataframe, collect_sorted_tuples


@pytest.fixture
def clock(monkeypatch) -> SimpleNamespace:
    """Patch the throttle with a fake clock that advances only on sleep."""
    clock = SimpleNamespace(now=0.0, monotonic=lambda: clock.now)
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(throttle, "time", clock)
    return clock


def make_rate_limit_error(retry_after_header: str) -> HTTPError:
    return HTTPError(
        "https://model.invalid",
        429,
        "slow down",
        {"Retry-After": retry_after_header},
        None,
    )


def record_call_intervals(
    spark, tmp_path, policy: CallPolicy, bios: int, first_wait: str | None = None
) -> list[list[float]]:
    """Return the start and end time of each call to a fake client with 0.5 s latency.

    If ``first_wait`` is set, the first call fails with HTTP 429 and that Retry-After value.
    """

    def client(_messages: list[dict]) -> str:
        start_time = time.time()
        try:
            if first_wait and not (tmp_path / "calls").exists():
                raise HTTPError(
                    "https://model.invalid",
                    429,
                    "slow down",
                    {"Retry-After": first_wait},
                    None,
                )
            time.sleep(0.5)
            return '{"persona": "Passive"}'
        finally:
            with open(tmp_path / "calls", "a") as call_log:
                call_log.write(f"{start_time} {time.time()}\n")

    records_df = create_dataframe(
        spark,
        "record_id bigint, bio_or_comment string",
        [(record_id, str(record_id)) for record_id in range(bios)],
    )
    enriched_df = Enricher(ChatModel("slow", lambda: client), policy=policy).enrich(
        records_df
    )
    assert collect_sorted_tuples(enriched_df, "persona") == [("Passive",)] * bios
    return sorted(
        [*map(float, line.split())]
        for line in (tmp_path / "calls").read_text().splitlines()
    )


def test_token_bucket_allows_burst_then_enforces_rate(clock):
    bucket = Throttle(CallPolicy(calls_per_second=8, burst=3), workers=2)
    assert [bucket.admit() for _ in range(5)] == [0, 0, 0, 0.25, 0.5]
    clock.now = 60
    assert [bucket.admit() for _ in range(4)] == [60, 60, 60, 60.25]
    bucket.settle()
    assert clock.now == 61


def test_concurrent_throttled_calls_back_off_once(clock):
    bucket = Throttle(CallPolicy(rate_limit_wait=2, longest_wait=5), workers=1)
    for start_time in [bucket.admit() for _ in range(4)]:
        clock.now = 1
        bucket.note(start_time, is_throttled=True)
    waits = []
    for is_throttled, retry_after_seconds in [
        (True, 0),
        (True, 0),
        (True, 90),
        (False, 0),
        (True, 0),
        (False, 0),
    ]:
        waits.append(-clock.now + bucket.admit())
        bucket.note(clock.now, is_throttled, retry_after_seconds)
    assert waits == [2, 4, 5, 90, 0, 2]


def test_token_bucket_is_thread_safe():
    bucket = Throttle(CallPolicy(calls_per_second=500), workers=1)
    with ThreadPoolExecutor(16) as pool:
        start_times = sorted(pool.map(lambda _: bucket.admit(), range(200)))
    assert (
        min(later - earlier for earlier, later in zip(start_times, start_times[1:]))
        > 0.001999
    )


def test_retry_after_parses_seconds_and_http_dates():
    assert [
        retry_after(make_rate_limit_error(header))
        for header in ("7", " 0.5", "-3", "soon", "inf")
    ] == [7, 0.5, 0, 0, 0]
    assert (
        25
        < retry_after(make_rate_limit_error(formatdate(time.time() + 30, usegmt=True)))
        <= 30
    )
    assert (
        retry_after(
            SimpleNamespace(response=SimpleNamespace(headers={"retry-after": 4}))
        )
        == 4
    )
    assert retry_after(TimeoutError()) == 0


def test_concurrent_calls_respect_concurrency_and_rate_limits(spark, tmp_path):
    calls = record_call_intervals(
        spark,
        tmp_path,
        CallPolicy(workers=2, calls_in_flight=8, calls_per_second=16),
        bios=48,
    )
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in calls) for timestamp, _ in calls
    )
    assert 4 <= peak_concurrency <= 16
    # Allow a burst of one call per worker, plus scheduling delay before a thread reads the clock.
    for (i, (earlier, _)), (j, (later, _)) in combinations(enumerate(calls), 2):
        assert j - i + 1 <= 2 + 16 * (later - earlier + 0.15)


def test_calls_in_flight_caps_concurrency_without_rate_limit(spark, tmp_path):
    calls = record_call_intervals(
        spark, tmp_path, CallPolicy(workers=1, calls_in_flight=5), bios=15
    )
    assert (
        max(
            sum(start <= timestamp < end for start, end in calls)
            for timestamp, _ in calls
        )
        == 5
    )


def test_all_threads_respect_retry_after(spark, tmp_path):
    policy = CallPolicy(
        workers=1,
        calls_in_flight=4,
        calls_per_second=3,
        retry_wait=0,
        rate_limit_wait=0,
    )
    (_, throttled_at), (next_start, _), *_ = record_call_intervals(
        spark, tmp_path, policy, bios=4, first_wait="2"
    )
    assert next_start - throttled_at >= 2
