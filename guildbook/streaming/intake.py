"""Streaming ingestion of CSV uploads and submitted profiles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count
from pyspark.sql.streaming import DataStreamWriter

from guildbook.functions.dates import resolve_now
from guildbook.jobs.ingest import with_verdict, write_checked_rows
from guildbook.jobs.updates import (
    Update,
    enrich_or_halt,
    with_version_and_record_no,
    with_member_ids,
)
from guildbook.operators import cleaning, merges
from guildbook.operators.enrichment import Enricher
from guildbook.operators.joins import prefilter_by_keys, union_all
from guildbook.parallelism import run_concurrently
from guildbook.sources import tables
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import CLEAN_RECORDS, REJECTED_ROWS, Table
from guildbook.sources.uploads import archive_blocks
from guildbook.streaming.sink import create_store_writer, get_last_batch_key

RECEIVED_FILES = Table(
    "received_files",
    {"file_id": "bigint", "file_name": "string", "readable": "boolean"},
)
REJECTED_PROFILES = Table(
    "rejected_profiles", tables.RAW_PROFILES.columns | {"error": "string"}, "json"
)
LAST_RECORDS = Table(
    "last_records",
    {"member_id": "bigint", "member_name": "string", "last_record_id": "bigint"},
    key=("member_id",),
)


def ingest_uploads(
    uploads: DataFrame, store_path: str, now: datetime | None = None
) -> DataStreamWriter:
    """Parse each incoming ``csv_uploads`` row and append its records to ``CLEAN_RECORDS`` or ``REJECTED_ROWS``."""

    def process_batch(_store: Store, batch_df: DataFrame) -> Changes:
        checked_df = write_checked_rows(archive_blocks(batch_df), now=now)
        files_df = checked_df.select(
            "file_id",
            "file_name",
            (col("verdict") != cleaning.UNREADABLE).alias("readable"),
        )
        return Changes(
            append={
                CLEAN_RECORDS: with_verdict(checked_df, cleaning.ACCEPTED),
                REJECTED_ROWS: with_verdict(checked_df, cleaning.REJECTED),
                RECEIVED_FILES: files_df.distinct(),
            }
        )

    return create_store_writer(uploads, store_path, "uploads", process_batch)


def summarize_file_outcomes(store: Store) -> DataFrame:
    """Count the accepted rows, rejected rows and accepted rows with a date for each file received so far."""
    dfs = [
        store.read(RECEIVED_FILES).select("file_id", "readable"),
        store.read(CLEAN_RECORDS).select("file_id", "row_index", "last_active_date"),
        store.read(REJECTED_ROWS).select("file_id", "error"),
    ]
    return (
        union_all(dfs)
        .groupBy("file_id")
        .agg(
            bool_or("readable").alias("readable"),
            count("row_index").alias("accepted"),
            count("error").alias("rejected"),
            count("last_active_date").alias("dated"),
        )
    )


def upsert_members(
    profiles: DataFrame, store_path: str, now: datetime | None = None
) -> DataStreamWriter:
    """Upsert incoming ``raw_profiles`` rows into the members table. A late record never overwrites a newer one."""

    def process_batch(store: Store, batch_df: DataFrame) -> Changes:
        update = Update(store, resolve_now(now))
        _, changes = _upsert_latest_members(
            update, cleaning.clean_profiles(batch_df, update.now)
        )
        return changes | _quarantine_invalid_profiles(batch_df)

    return create_store_writer(profiles, store_path, "members", process_batch)


def enrich_profiles(
    profiles: DataFrame,
    store_path: str,
    enricher: Enricher,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Enrich incoming ``raw_profiles`` rows into a dedicated store, with one enrichment run per micro-batch.

    ``record_id`` is used as the persona ID, which keeps the history in input order regardless of
    arrival time. For this reason, no other job may add personas to this store.
    """
    enricher.model.check()
    existing_store = Store.open(profiles.sparkSession, store_path, missing_ok=True)
    if (
        existing_store.folders
        and get_last_batch_key("enrichment") not in existing_store.marks
    ):
        raise ValueError(f"{store_path} holds tables that this stream did not write")

    def process_batch(store: Store, batch_df: DataFrame) -> Changes:
        update = Update(store, resolve_now(now))
        records_df = stage(cleaning.clean_profiles(batch_df, update.now))
        return _quarantine_invalid_profiles(batch_df) | (
            Changes()
            if records_df.isEmpty()
            else _build_run_changes(update, records_df, enricher)
        )

    return create_store_writer(profiles, store_path, "enrichment", process_batch)


def _build_run_changes(
    update: Update, records_df: DataFrame, enricher: Enricher
) -> Changes:
    run_id = update.next_run_id
    bios_df = records_df.select("record_id", "member_name", "bio_or_comment")
    enriched_df, (member_ids_df, member_changes) = run_concurrently(
        records_df.sparkSession,
        lambda: enrich_or_halt(update.store, enricher, bios_df, run_id),
        lambda: _upsert_latest_members(update, records_df),
    )
    enriched_df = with_version_and_record_no(
        with_member_ids(enriched_df, records_df, member_ids_df), run_id
    )
    counts_df = enriched_df.groupBy(col("enrichment_version").alias("run_id")).agg(
        *merges.outcome_count_columns()
    )
    open_runs_df = merges.open_runs(
        counts_df.select("run_id"),
        enricher.model.name,
        enricher.prompt.version,
        update.now,
    )
    run_changes = Changes(
        append={tables.ENRICHMENT_RUNS: merges.close_runs(open_runs_df, counts_df)}
    )
    return (
        member_changes
        | update.enrichments(enriched_df, run_id, col("record_id"))
        | update.log(enriched_df)
        | run_changes
    )


def _quarantine_invalid_profiles(profiles: DataFrame) -> Changes:
    return Changes(
        append={
            REJECTED_PROFILES: cleaning.validate(profiles).filter("error IS NOT NULL")
        }
    )


def _upsert_latest_members(
    update: Update, records_df: DataFrame
) -> tuple[DataFrame, Changes]:
    """Upsert the latest record per name unless it is stale. Return IDs for all names in the batch, and the changes."""
    latest_df = stage(merges.latest_per_name(records_df))
    previous_df = prefilter_by_keys(
        update.store.read(LAST_RECORDS), latest_df, "member_name"
    )
    joined_df = stage(latest_df.join(previous_df, "member_name", "left"))
    newer_df = joined_df.filter(
        "last_record_id IS NULL OR record_id > last_record_id"
    ).select(*latest_df.columns)
    upserted_df, changes = update.members(newer_df)
    stale_df = joined_df.filter("record_id <= last_record_id").select(
        "member_name", "member_id"
    )

    last_records_df = upserted_df.join(
        joined_df.drop("member_id"), "member_name"
    ).selectExpr(
        "member_id",
        "member_name",
        "last_record_id IS NULL AS is_new",
        "record_id AS last_record_id",
    )
    return upserted_df.unionByName(stale_df), changes | Changes(
        upsert={LAST_RECORDS: last_records_df}
    )
