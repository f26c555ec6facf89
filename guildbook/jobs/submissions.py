"""Apply submitted profiles to the store one table at a time, for example to backfill or rebuild a table.

``records`` are the cleaned records from ``cleaning.clean_profiles``. Members and skills referenced by
the table are written with it to preserve referential integrity.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from guildbook.functions.dates import resolve_now
from guildbook.functions.text import normalize_skill
from guildbook.jobs.updates import (
    RunHalted,
    Update,
    with_version_and_record_no,
    with_member_ids,
)
from guildbook.operators import merges
from guildbook.operators.enrichment import Enricher
from guildbook.operators.ordering import with_row_number
from guildbook.operators.outages import enrich_until_outage
from guildbook.parallelism import run_concurrently
from guildbook.sources import tables
from guildbook.sources.scratch import new_scratch_path, stage
from guildbook.sources.store import Changes, Store

UPLOAD_RUNS = tables.Table("upload_runs", {"run_id": "bigint", "upload_id": "bigint"})
_LOGGED_RECORDS = tables.Table(
    "logged_records",
    {"record_id": "bigint", "processing_stage": "string"}
    | tables.PROCESSING_LOG.columns,
)


def load_members(
    store: Store, records: DataFrame, now: datetime | None = None
) -> Store:
    """Upsert members from the latest record for each name, without enriching them."""
    _, changes = Update(store, resolve_now(now)).members(
        stage(merges.latest_per_name(records))
    )
    return store.commit(changes)


def add_skills(store: Store, skills: DataFrame, now: datetime | None = None) -> Store:
    """Insert skills (``skill_name``, optional ``category``) into the dictionary. Existing skills are never updated."""
    normalized = skills.withColumn(
        "skill_name", normalize_skill(col("skill_name"))
    ).filter("skill_name != ''")
    _, changes = Update(store, resolve_now(now)).skills(normalized)
    return store.commit(changes)


def extend_dictionary(
    store: Store, records: DataFrame, enricher: Enricher, now: datetime | None = None
) -> Store:
    """Enrich the records and add any new skill names to the dictionary."""
    enricher.model.check()
    enriched = enricher.enrich(stage(records.select("record_id", "bio_or_comment")))
    return add_skills(store, merges.extract_skill_mentions(enriched), now)


def append_history(
    store: Store, records: DataFrame, enricher: Enricher, now: datetime | None = None
) -> Store:
    """Append one persona row per enriched record under the next version, and update the ``is_current`` flags."""
    update = Update(store, resolve_now(now))
    enriched, member_changes = _enrich_members(update, records, enricher)
    return store.commit(member_changes | update.personas(enriched))


def merge_links(
    store: Store, records: DataFrame, enricher: Enricher, now: datetime | None = None
) -> Store:
    """Link members to their extracted skills under the next version. Existing links are retained."""
    update = Update(store, resolve_now(now))
    enriched, member_changes = _enrich_members(update, records, enricher)
    return store.commit(member_changes | update.links(enriched, update.next_run_id))


def append_log(
    store: Store,
    records: DataFrame,
    enricher: Enricher,
    batch_key: str,
    now: datetime | None = None,
) -> DataFrame:
    """Append a batch's audit log entries and return them with their ``record_id``.

    Idempotent per ``batch_key``: a batch that has already been logged appends nothing.
    """
    done_mark = f"log:{batch_key}"
    if done_mark in store.marks:
        return _LOGGED_RECORDS.empty(store.spark)
    update = Update(store, resolve_now(now))
    enriched, member_changes = _enrich_members(update, records, enricher)
    log_changes = update.log(enriched)
    store.commit(member_changes | log_changes | Changes(marks={done_mark: True}))
    return _LOGGED_RECORDS.conform(log_changes.append[tables.PROCESSING_LOG])


def record_upload_runs(
    store: Store, records: DataFrame, enricher: Enricher, now: datetime | None = None
) -> Store:
    """Record one run per upload in the ledger, marked in progress before enrichment and completed afterwards.

    ``UPLOAD_RUNS`` maps uploads to runs, so a restart does not open a duplicate run for an upload.
    """
    enricher.model.check()
    now = resolve_now(now)
    records = stage(records.select("record_id", "upload_id", "bio_or_comment"))
    _, run_changes = prepare_upload_runs(Update(store, now), records, enricher)
    store = store.commit(run_changes)

    enriched = enricher.enrich(records)
    run_counts = (
        enriched.groupBy("upload_id")
        .agg(*merges.outcome_count_columns())
        .join(store.read(UPLOAD_RUNS), "upload_id")
    )
    return store.commit(Update(store, now).ledger(run_counts))


def prepare_upload_runs(
    update: Update, records: DataFrame, enricher: Enricher
) -> tuple[DataFrame, Changes]:
    """Assign a ``run_id`` to each ``upload_id`` without one. Returns the mapping and the changes that open the runs."""
    new_uploads = (
        records.select("upload_id")
        .distinct()
        .join(update.store.read(UPLOAD_RUNS), "upload_id", "left_anti")
    )
    upload_runs = stage(
        with_row_number(new_uploads, ["upload_id"], "run_id", update.next_run_id)
    )
    ledger_rows = merges.open_runs(
        upload_runs, enricher.model.name, enricher.prompt.version, update.now
    )
    return upload_runs, Changes(
        append={tables.ENRICHMENT_RUNS: ledger_rows, UPLOAD_RUNS: upload_runs}
    )


def _enrich_members(
    update: Update, records: DataFrame, enricher: Enricher
) -> tuple[DataFrame, Changes]:
    """Enrich records under the next version and return them with the upsert that assigns their member ids."""
    enricher.model.check()
    records = stage(records.withColumn("run_id", lit(update.next_run_id)))
    model_input = records.select("run_id", "record_id", "member_name", "bio_or_comment")
    (enriched, halts), (member_ids, changes) = run_concurrently(
        records.sparkSession,
        lambda: enrich_until_outage(
            enricher, model_input, new_scratch_path(records.sparkSession, "replies")
        ),
        lambda: update.members(merges.latest_per_name(records)),
    )
    if not halts.isEmpty():
        raise RunHalted(
            "The model kept failing, so nothing has been stored; start the job again when it is back"
        )
    return (
        with_version_and_record_no(
            with_member_ids(enriched, records, member_ids), update.next_run_id
        ),
        changes,
    )
