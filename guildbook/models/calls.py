"""Make one call per row from a bounded number of tasks and threads, within the policy's rate limit."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.models.base import CallPolicy
from guildbook.models.throttle import Throttle, retry_after
from guildbook.shipping import ship_library
from guildbook.vocabulary import HTTP_RATE_LIMITED

Caller = Callable[[dict], dict]

_REPLY_SCHEMA = pa.schema(
    {
        "bio_text": pa.string(),
        "tag": pa.string(),
        "http_status": pa.int32(),
        "reply_text": pa.string(),
        "error_text": pa.string(),
        "reply_id": pa.int64(),
        "unrecorded": pa.bool_(),
    }
)


def call_each(
    requests: DataFrame, caller_factory: Callable[[], Caller], policy: CallPolicy
) -> DataFrame:
    """Pass each request to a caller, which is created once per thread and returns fields of ``Model.answer``.

    An exception from a call becomes a failed row with the error message and its ``status`` or ``status_code``,
    if present. Spark retries tasks after an executor loss, so delivery is at-least-once.
    """
    ship_library(requests.sparkSession)
    workers = policy.workers or requests.sparkSession.sparkContext.defaultParallelism

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        throttle = Throttle(policy, workers)
        thread_local = threading.local()

        def send(request: dict) -> dict:
            if not hasattr(thread_local, "caller"):
                thread_local.caller = caller_factory()
            elif policy.pause:
                time.sleep(policy.pause)
            started_at = throttle.admit()
            reply, retry_after_seconds = _attempt(thread_local.caller, request)
            throttle.note(
                started_at,
                reply["http_status"] == HTTP_RATE_LIMITED,
                retry_after_seconds,
            )
            return reply | {"bio_text": request["bio_text"], "tag": request.get("tag")}

        with ThreadPoolExecutor(policy.calls_in_flight) as pool:
            map_fn = pool.map if policy.calls_in_flight > 1 else map
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map_fn(send, batch.to_pylist())), _REPLY_SCHEMA
                )
        throttle.settle()

    return requests.repartition(workers).mapInArrow(
        process_partition, from_arrow_schema(_REPLY_SCHEMA)
    )


def _attempt(caller: Caller, request: dict) -> tuple[dict, float]:
    """Make one call and return its reply fields and ``Retry-After`` delay in seconds."""
    retry_after_seconds = 0.0
    try:
        reply = caller(request)
        if not isinstance(reply["reply_text"], str | None):
            raise TypeError(
                f"the client returned {type(reply['reply_text']).__name__}, not text"
            )
    except Exception as error:
        status = getattr(error, "status", None) or getattr(error, "status_code", None)
        error_text = ": ".join(filter(None, [type(error).__name__, str(error)]))
        reply = {
            "http_status": status if isinstance(status, int) else None,
            "error_text": error_text,
        }
        retry_after_seconds = retry_after(error)
    encoded_fields = {
        name: value.encode(errors="replace")
        for name, value in reply.items()
        if isinstance(value, str)
    }
    return reply | encoded_fields, retry_after_seconds
