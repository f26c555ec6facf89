"""Enrich bios by calling a model, with retries and fallbacks."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    pmod,
    sha2,
    when,
)

from guildbook import vocabulary
from guildbook.functions.json_replies import ANSWER_TYPES
from guildbook.functions.text import fingerprint, strip
from guildbook.models import DEFAULT_PROMPT, CallPolicy, Model, Prompt
from guildbook.models.base import request_key_columns
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.replies import parse_replies
from guildbook.sources import filesystem
from guildbook.sources.scratch import new_scratch_path, stage
from guildbook.sources.tables import Table

logger = logging.getLogger(__name__)

# Fallback reasoning stored when a reply is not valid JSON.
UNPARSED_REASONING = "Failed to parse AI response"

_REQUEST_TYPES = {"bio_key": "binary", "bio_text": "string", "tag": "string"}
_CALL_TYPES = {"attempts": "int", "reply_id": "bigint", "http_status": "int"}
_REPLY_TYPES = {
    "reply_text": "string",
    "outcome": "string",
    "cause": "string",
    "error_message": "string",
}
_JOURNAL = Table("journal", _REQUEST_TYPES | _CALL_TYPES | _REPLY_TYPES | ANSWER_TYPES)

# Optional call metadata that a model may return in addition to the status and reply text.
_DETAIL_TYPES = {
    "tag": "string",
    "error_text": "string",
    "reply_id": "bigint",
    "unrecorded": "boolean",
}


@dataclass(frozen=True)
class Enrichment:
    """Records with a ``bio_key`` and their persisted model calls, where ``is_last`` flags the final attempt."""

    records: DataFrame
    calls: DataFrame
    policy: CallPolicy

    def results(self) -> DataFrame:
        """Join each record to the result of its final attempt; see ``Enricher.enrich``."""
        answers = _with_fallbacks(self.calls.filter("is_last"))
        return skew_aware_join(
            self.records, answers, "bio_key", "left", spread_by="record_id"
        ).drop("bio_key")

    def call_journal(self) -> DataFrame:
        """Return one row per record and attempt, with its outcome's ``cause``, any error and the minimum backoff."""
        rate_limit_wait = when(
            col("cause") == "rate_limited", self.policy.rate_limit_wait
        ).otherwise(0)
        backoff = rate_limit_wait + when(col("is_last"), 0).otherwise(
            self.policy.retry_wait
        )
        calls = self.calls.withColumns(
            {"attempt": col("attempts"), "wait_seconds": ceil(backoff).cast("int")}
        )
        columns = [
            "attempt",
            "reply_id",
            "http_status",
            "cause",
            "error_message",
            "is_last",
            "wait_seconds",
        ]
        joined = skew_aware_join(
            self.records,
            calls.select("bio_key", *columns),
            "bio_key",
            spread_by="record_id",
        )
        return joined.select("record_id", *columns)


@dataclass(frozen=True)
class Enricher:
    """Enriches records using a model, a prompt and a call policy."""

    model: Model
    prompt: Prompt = DEFAULT_PROMPT
    policy: CallPolicy = CallPolicy()

    def enrich(self, records: DataFrame, journal_path: str | None = None) -> DataFrame:
        """Replace ``bio_or_comment`` in rows that have a ``record_id`` by what the model makes of it.

        Adds ``attempts, outcome, persona, confidence_score, skills, reasoning, raw_response``. When all
        attempts fail, the last decides the fallback: ``Unknown`` for invalid JSON, else ``Error``, both
        with no skills and confidence 0. An ``unstorable`` answer is not retried and has a null persona.

        Each distinct bio is asked about once per attempt, however many records share it. The calls are
        made now and written to the folder ``journal``, so reading the result never calls again, and a job
        that restarts with the same journal asks only about the bios that are not in it. A text column ``tag`` goes to
        the model with each request, and records share a call only if their tags are equal too.
        """
        return self.ask(records, journal_path).results()

    def ask(self, records: DataFrame, journal_path: str | None = None) -> Enrichment:
        """Call the model as described in ``enrich`` and return an ``Enrichment`` containing every attempt."""
        journal_path = journal_path or new_scratch_path(records.sparkSession, "replies")
        requests = records.withColumnRenamed("bio_or_comment", "bio_text")
        calls = self._calls(
            requests.select(*request_key_columns(requests)).distinct(), journal_path
        )
        keyed = requests.withColumn("bio_key", _request_key(requests)).drop("bio_text")
        return Enrichment(keyed, calls, self.policy)

    def _calls(self, pending: DataFrame, journal_path: str) -> DataFrame:
        """Call the model for each bio, with retries, and return the parsed replies from all attempts."""
        is_retryable = col("outcome").isin(*vocabulary.RETRYABLE_OUTCOMES)
        is_rate_limited = col("http_status") == vocabulary.HTTP_RATE_LIMITED
        previous_attempts = []
        parsed = self._attempt(pending, 1, journal_path)
        for attempt in range(2, self.policy.attempts + 1):
            num_failed, num_throttled = (
                parsed.filter(is_retryable)
                .agg(count("*"), count_if(is_rate_limited))
                .first()
            )
            if not num_failed:
                break
            logger.info(
                "Attempt %d for %d bios, of which %d were rate-limited",
                attempt,
                num_failed,
                num_throttled,
            )
            sleep(
                self.policy.retry_wait
                + (self.policy.rate_limit_wait if num_throttled else 0)
            )
            previous_attempts.append(parsed.withColumn("is_last", ~is_retryable))
            parsed = self._attempt(
                parsed.filter(is_retryable).select(*pending.columns),
                attempt,
                journal_path,
            )
        return union_all([*previous_attempts, parsed.withColumn("is_last", lit(True))])

    def _attempt(self, bios: DataFrame, attempt: int, journal_path: str) -> DataFrame:
        """Run one attempt: append any missing replies to the journal, then read the parsed replies back."""
        spark = bios.sparkSession
        path = f"{journal_path}/attempt-{attempt}"
        read_journal = partial(
            spark.read.schema(_JOURNAL.schema).parquet, filesystem.escape_glob(path)
        )
        is_restart = filesystem.exists(spark, path)
        keyed = bios.withColumn("bio_key", _request_key(bios))
        pending = (
            keyed.join(read_journal(), "bio_key", "left_anti").drop("bio_key")
            if is_restart
            else bios
        )
        for batch in _iter_batches(pending, self.policy.wave_size):
            replies = _with_failure_cause(
                self.model.answer(self.prompt.requests(batch), attempt, self.policy)
            )
            metadata = {"bio_key": _request_key(bios), "attempts": lit(attempt)}
            _JOURNAL.conform(replies.withColumns(metadata)).write.parquet(
                path, mode="append"
            )
        return (
            read_journal().join(keyed, "bio_key", "left_semi")
            if is_restart
            else read_journal()
        )


def copy_completed_calls(spark: SparkSession, src_path: str, dest_path: str) -> None:
    """Copy all calls for bios that reached a non-retryable outcome from an existing journal to a new one."""
    read = spark.read.schema(_JOURNAL.schema).parquet
    attempts = {
        name: read(filesystem.escape_glob(f"{src_path}/{name}"))
        for name in filesystem.list_directory(spark, src_path)
    }
    completed = union_all(attempts.values()).filter(
        ~col("outcome").isin(*vocabulary.RETRYABLE_OUTCOMES)
    )
    for name, calls in attempts.items():
        calls.join(completed, "bio_key", "left_semi").write.parquet(
            f"{dest_path}/{name}"
        )


def _request_key(requests: DataFrame) -> Column:
    tagged_bio = (
        concat(sha2("tag", 256), "bio_text") if "tag" in requests.columns else lit(None)
    )
    return fingerprint(coalesce(tagged_bio, "bio_text"))


def _iter_batches(bios: DataFrame, batch_size: int | None) -> Iterator[DataFrame]:
    """Yield the bios in batches of approximately ``batch_size`` rows."""
    num_batches = math.ceil(bios.count() / batch_size) if batch_size else 1
    if num_batches <= 1:
        yield bios
        return
    partitioned = bios.withColumn(
        "wave", pmod(F.hash("bio_text"), lit(num_batches))
    ).repartition("wave")
    staged = stage(partitioned, partition_by="wave")
    for batch_id in range(num_batches):
        yield staged.filter(col("wave") == batch_id).drop("wave")


def _with_failure_cause(replies: DataFrame) -> DataFrame:
    """Parse the replies, adding a ``cause`` that classifies failures and an ``error_message`` where applicable."""
    defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in _DETAIL_TYPES.items()
        if name not in replies.columns
    }
    status = col("http_status")
    outcome = col("outcome")
    cause = (
        when(col("unrecorded"), "not_recorded")
        .when(status.isNull(), "timeout")
        .when(status == vocabulary.HTTP_RATE_LIMITED, "rate_limited")
        .when(status != vocabulary.HTTP_OK, "http_error")
        .when(isnull("reply_text"), "no_content")
        .otherwise(outcome)
    )
    error_summary = (
        when(col("unrecorded"), "no such call was recorded")
        .when(status.isNull(), "the model did not answer")
        .when(
            outcome == vocabulary.CALL_FAILED,
            format_string("no usable reply, HTTP status %d", status),
        )
        .when(outcome == vocabulary.INVALID_JSON, "the reply is not valid JSON")
        .when(
            outcome == vocabulary.BAD_SHAPE,
            "the reply is not an object with a numeric confidence_score",
        )
        .otherwise(col("mistyped"))
    )
    message = when(
        outcome != vocabulary.OK, concat_ws(": ", error_summary, "error_text")
    )
    return parse_replies(replies.withColumns(defaults)).withColumns(
        {"cause": cause, "error_message": message}
    )


def _with_fallbacks(answers: DataFrame) -> DataFrame:
    outcome = col("outcome")
    is_unparsed = outcome == vocabulary.INVALID_JSON
    is_error = outcome.isin(vocabulary.CALL_FAILED, vocabulary.BAD_SHAPE)
    reason = concat(lit("Error: "), "error_message")
    return answers.select(
        "bio_key",
        "attempts",
        "outcome",
        when(is_unparsed, vocabulary.UNKNOWN_PERSONA)
        .when(is_error, vocabulary.ERROR_PERSONA)
        .otherwise(col("persona"))
        .alias("persona"),
        when(is_unparsed | is_error, 0.0)
        .otherwise(col("confidence_score"))
        .alias("confidence_score"),
        when(is_unparsed | is_error, array()).otherwise(col("skills")).alias("skills"),
        when(is_unparsed, UNPARSED_REASONING)
        .when(is_error, reason)
        .otherwise(col("reasoning"))
        .alias("reasoning"),
        when(is_error, "").otherwise(strip(col("reply_text"))).alias("raw_response"),
    )
