"""Queries that render prompts, parse model replies and enrich profiles without updating the store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from guildbook import vocabulary
from guildbook.functions import json_replies
from guildbook.jobs.batch import enrich_batch, journal_calls
from guildbook.models import CallPolicy, KeywordModel
from guildbook.models.base import LIVE_BATCH_SIZE
from guildbook.models.endpoint import get_configured_model
from guildbook.models.prompt import prompt_from_table
from guildbook.operators import agreement, cleaning, merges, replies, sketches
from guildbook.operators.requests import render_requests
from guildbook.plans.setting import (
    NO_WAIT_POLICY,
    create_replay_enricher,
    create_replay_model,
    load_replay_prompt,
    load_submitted_records,
)
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.sources.tables import MODEL_REPLIES, PROMPT_CONFIGS, RAW_PROFILES


def _load_parsed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.parse_replies(
        replies.deduplicate_calls(MODEL_REPLIES.read(spark, data_dir))
    )


def _replay_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_submitted_records(spark, data_dir).select(
        "record_id", "bio_or_comment"
    )
    return create_replay_enricher(spark, data_dir).enrich(records)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a model request for each member and valid prompt version."""
    return render_requests(
        Store.open(spark, data_dir).members, PROMPT_CONFIGS.read(spark, data_dir)
    )


def extract_json_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON text from each answered call, stripping any code fence."""
    reply_col = col("reply_text")
    answered_calls = replies.deduplicate_calls(
        MODEL_REPLIES.read(spark, data_dir).filter(replies.was_answered())
    )
    extracted_cols = {
        "fence_kind": json_replies.fence_kind(reply_col),
        "json_text": json_replies.json_block(reply_col),
    }
    return answered_calls.withColumns(extracted_cols).select(
        "reply_id", *extracted_cols
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each recorded call, with typed answer fields for valid replies."""
    return _load_parsed_calls(spark, data_dir).select(
        "reply_id", "outcome", *replies.ANSWER_FIELDS
    )


def scale_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and scaled confidence scores of each valid reply."""
    valid_replies = _load_parsed_calls(spark, data_dir).filter(
        col("outcome") == vocabulary.OK
    )
    return valid_replies.select("reply_id", "given_score", "confidence_score")


def normalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized skill names in each valid reply."""
    return replies.reply_skills(MODEL_REPLIES.read(spark, data_dir)).drop("model_name")


def reply_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts and failure rates by model, attempt and outcome."""
    return replies.failure_report(MODEL_REPLIES.read(spark, data_dir))


def models_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """List models by provider, with total and answered call counts."""
    return replies.models_by_provider(MODEL_REPLIES.read(spark, data_dir))


def approx_frequent_reply_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent skills in each model's replies."""
    return sketches.frequent_reply_skills(MODEL_REPLIES.read(spark, data_dir))


def enrich_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment result for each valid profile after up to three replayed attempts."""
    return _replay_enrichment(spark, data_dir).select(
        "record_id", "attempts", "outcome", "persona", "confidence_score", "skills"
    )


def enrich_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that exhausted their retries, with their fallback values."""
    fallback_records = _replay_enrichment(spark, data_dir).filter(
        col("outcome").isin(*vocabulary.RETRYABLE_OUTCOMES)
    )
    return fallback_records.select(
        "record_id",
        "outcome",
        "persona",
        "confidence_score",
        "reasoning",
        "raw_response",
    )


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed profiles per stage. Only profiles that pass ingestion reach enrichment."""
    ingestion_counts = cleaning.validate(RAW_PROFILES.read(spark, data_dir)).agg(
        lit(vocabulary.INGESTION), expr("count_if(error IS NULL)"), count("error")
    )
    enrichment_counts = _replay_enrichment(spark, data_dir).agg(
        lit(vocabulary.ENRICHMENT), *merges.outcome_count_columns()
    )
    stage_counts = ingestion_counts.union(enrichment_counts).toDF(
        "processing_stage", "succeeded", "failed"
    )
    return stage_counts.withColumn("total", expr("succeeded + failed"))


def enrich_batch_paced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid profiles with one rate-limited worker per core. Results include reasoning and raw replies."""
    policy = replace(
        NO_WAIT_POLICY, pause=0, workers=spark.sparkContext.defaultParallelism
    )
    records = load_submitted_records(spark, data_dir)
    prompt = load_replay_prompt(spark, data_dir, "v1.0")
    return enrich_batch(
        records,
        create_replay_model(spark, data_dir),
        new_scratch_path(spark, "batch"),
        prompt,
        policy,
    )


def enrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid profiles with the offline keyword model."""
    records = load_submitted_records(spark, data_dir)
    return enrich_batch(
        records, KeywordModel(), new_scratch_path(spark, "batch"), policy=NO_WAIT_POLICY
    )


def enrich_with_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid profiles with the hosted model configured for the session (see ``models.endpoint``).

    Raises ``ModelUnavailable`` if no model is configured, and ``LookupError`` if prompt v1.0 is missing or invalid.
    """
    model = get_configured_model(spark)
    prompt = prompt_from_table(PROMPT_CONFIGS.read(spark, data_dir), "v1.0")
    records = load_submitted_records(spark, data_dir)
    policy = CallPolicy(wave_size=LIVE_BATCH_SIZE)
    return enrich_batch(
        records, model, new_scratch_path(spark, "batch"), prompt, policy
    )


def journal_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of replayed calls for valid profiles, with each call's failure cause and subsequent delay."""
    records = load_submitted_records(spark, data_dir)
    return journal_calls(
        records, create_replay_model(spark, data_dir), new_scratch_path(spark, "calls")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on persona, skills and confidence for the same bios."""
    return agreement.model_agreement(MODEL_REPLIES.read(spark, data_dir))
