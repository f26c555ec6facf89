"""Enrich a batch of member bios using rate-limited model calls, without accessing the store."""

from dataclasses import replace

from pyspark.sql import DataFrame

from guildbook.models import DEFAULT_PROMPT, CallPolicy, Model, Prompt, ReplayModel
from guildbook.models.base import LIVE_BATCH_SIZE
from guildbook.operators.enrichment import Enricher
from guildbook.operators.merges import is_storable
from guildbook.parallelism import run_concurrently
from guildbook.sources.scratch import stage

RATE_LIMITED_POLICY = CallPolicy(pause=1.0, wave_size=LIVE_BATCH_SIZE)


def enrich_batch(
    records: DataFrame,
    model: Model,
    output_path: str,
    prompt: Prompt = DEFAULT_PROMPT,
    policy: CallPolicy = RATE_LIMITED_POLICY,
) -> DataFrame:
    """Write enrichment results, with reasoning and raw replies, to a new Parquet directory and read them back.

    Raises ``ModelUnavailable`` before any record is sent. Records whose answer cannot be stored are dropped.
    """
    model.check()
    enriched = Enricher(model, prompt, policy).enrich(
        records.select("record_id", "member_name", "bio_or_comment")
    )
    results = enriched.filter(is_storable()).select(
        "record_id",
        "member_name",
        "skills",
        "persona",
        "confidence_score",
        "reasoning",
        "raw_response",
    )
    return stage(results, output_path)


def journal_calls(
    records: DataFrame,
    model: Model,
    output_path: str,
    prompt: Prompt = DEFAULT_PROMPT,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Enrich records, write the ``results`` and ``calls`` Parquet tables under ``output_path``, and return ``calls``.

    ``calls`` logs the reason for each attempt's outcome. An unthrottled replay reports policy delays without sleeping.
    """
    model.check()
    skip_waits = isinstance(model, ReplayModel) and not policy.is_paced
    enricher = Enricher(
        model,
        prompt,
        replace(policy, retry_wait=0, rate_limit_wait=0) if skip_waits else policy,
    )
    responses = enricher.ask(
        stage(records.select("record_id", "bio_or_comment")), f"{output_path}/replies"
    )
    responses = replace(responses, policy=policy)
    calls, _ = run_concurrently(
        records.sparkSession,
        lambda: stage(responses.call_journal(), f"{output_path}/calls"),
        lambda: stage(responses.results(), f"{output_path}/results"),
    )
    return calls
