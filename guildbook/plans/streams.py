"""Queries that run a streaming job over all available rows of a source table and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.operators.profiles import member_overview
from guildbook.plans.setting import (
    REFERENCE_TIME,
    create_replay_enricher,
    create_working_copy,
)
from guildbook.sources import tables
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.streaming import intake, monitors
from guildbook.streaming.sink import run_available_now, read_stream


def _caught_up(
    spark: SparkSession,
    data_dir: str,
    source: tables.Table,
    job: Callable[[DataFrame, str], DataStreamWriter],
    store_path: str | None = None,
) -> Store:
    store_path = store_path or new_scratch_path(spark, "store")
    run_available_now(
        job(read_stream(spark, source, source.path_in(data_dir)), store_path)
    )
    return Store.open(spark, store_path, missing_ok=True)


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed CSV uploads and return the accepted and rejected row counts per file."""
    job = partial(intake.ingest_uploads, now=REFERENCE_TIME)
    return intake.summarize_file_outcomes(
        _caught_up(spark, data_dir, tables.CSV_UPLOADS, job)
    )


def stream_upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed profiles and return each member with the ID of the record that last updated it."""
    job = partial(intake.upsert_members, now=REFERENCE_TIME)
    store = _caught_up(
        spark,
        data_dir,
        tables.RAW_PROFILES,
        job,
        create_working_copy(spark, data_dir).path,
    )
    last_records = store.read(intake.LAST_RECORDS).drop("member_id")
    return store.members.drop("created_at", "updated_at").join(
        last_records, "member_name", "left"
    )


def stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed profiles and return each classified member's latest persona and accumulated skills."""
    job = partial(
        intake.enrich_profiles,
        enricher=create_replay_enricher(spark, data_dir),
        now=REFERENCE_TIME,
    )
    members = member_overview(_caught_up(spark, data_dir, tables.RAW_PROFILES, job))
    return members.filter("persona_rows > 0").drop("bio_or_comment", "last_active_date")


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume and error rate for each processing stage."""
    return _caught_up(
        spark, data_dir, tables.PROCESSING_LOG, monitors.error_rates
    ).read(monitors.DAILY_ERROR_RATES)


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review queue built from streamed classifications."""
    return _caught_up(
        spark, data_dir, tables.MEMBER_PERSONAS, monitors.review_queue
    ).read(monitors.REVIEW_QUEUE)


def stream_enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion-to-enrichment lag per record, or null if it was not enriched within an hour."""
    store = _caught_up(spark, data_dir, tables.PROCESSING_LOG, monitors.enrichment_lag)
    return store.read(monitors.ENRICHMENT_LAG).drop("logged_micros")


def stream_rate_limit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of rate-limited calls for each model."""
    store = _caught_up(
        spark, data_dir, tables.MODEL_REPLIES, monitors.rate_limit_bursts
    )
    return store.read(monitors.RATE_LIMIT_BURSTS)
