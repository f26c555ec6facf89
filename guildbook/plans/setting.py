"""Reference time, inputs and scratch directories shared by the predefined queries."""

import logging
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from guildbook.models import CallPolicy, Prompt, ReplayModel
from guildbook.models.prompt import prompt_from_table
from guildbook.operators.cleaning import clean_profiles
from guildbook.operators.enrichment import Enricher
from guildbook.sources import tables
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store

logger = logging.getLogger(__name__)

REFERENCE_TIME = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)
NO_WAIT_POLICY = CallPolicy(retry_wait=0, rate_limit_wait=0)
# The prompt version used for the recorded calls.
RECORDED_PROMPT = Prompt("v1.0", None, "{bio}")


def load_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_profiles`` and return the cleaned records."""
    return clean_profiles(tables.RAW_PROFILES.read(spark, data_dir), REFERENCE_TIME)


def load_replay_prompt(spark: SparkSession, data_dir: str, version: str) -> Prompt:
    """Load a prompt version from ``prompt_configs``, or a placeholder if missing, since replay sends no requests."""
    try:
        return prompt_from_table(tables.PROMPT_CONFIGS.read(spark, data_dir), version)
    except LookupError as error:
        logger.warning("%s; playing the recorded calls back under its name", error)
        return replace(RECORDED_PROMPT, version=version)


def create_replay_model(spark: SparkSession, data_dir: str) -> ReplayModel:
    """Create a model that replays the calls recorded in ``model_replies``."""
    return ReplayModel(tables.MODEL_REPLIES.read(spark, data_dir))


def create_replay_enricher(
    spark: SparkSession, data_dir: str, prompt_version: str | None = None
) -> Enricher:
    """Create an enricher that replays recorded calls without retry or rate-limit delays."""
    prompt = (
        load_replay_prompt(spark, data_dir, prompt_version)
        if prompt_version
        else RECORDED_PROMPT
    )
    return Enricher(create_replay_model(spark, data_dir), prompt, NO_WAIT_POLICY)


def create_working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Copy the store to a scratch directory so that a query can safely modify it."""
    return Store.open(spark, data_dir).copy_to(new_scratch_path(spark, "store"))
