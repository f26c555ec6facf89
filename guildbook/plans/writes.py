"""Jobs that modify the store. Each runs on a working copy and returns a DataFrame describing what it wrote."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from guildbook.jobs import change_feed, replica, runs, submissions, upkeep
from guildbook.operators import profiles, statistics
from guildbook.operators.enrichment import Enricher
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.plans.setting import (
    REFERENCE_TIME,
    create_replay_enricher,
    load_submitted_records,
    create_working_copy,
)
from guildbook.sources.json_files import write_json
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.sources.tables import CSV_UPLOADS
from guildbook.sources.uploads import read_uploads


def _run_upload_enrichment(
    spark: SparkSession, data_dir: str, store_path: str, load_key: str = "first"
) -> runs.RunReport:
    enricher = create_replay_enricher(spark, data_dir, "v1.0")
    return runs.enrich_uploads(
        spark,
        CSV_UPLOADS.path_in(data_dir),
        store_path,
        enricher,
        REFERENCE_TIME,
        load_key,
    )


def _prepare_submission(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame, Enricher]:
    return (
        create_working_copy(spark, data_dir),
        load_submitted_records(spark, data_dir),
        create_replay_enricher(spark, data_dir),
    )


def _with_member_name(df: DataFrame, store: Store, spread_by: str) -> DataFrame:
    return skew_aware_join(
        df,
        store.members.select("member_id", "member_name"),
        "member_id",
        spread_by=spread_by,
    )


def full_enrichment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the uploads, write the run summary, and return an overview of all members."""
    report = _run_upload_enrichment(
        spark, data_dir, create_working_copy(spark, data_dir).path
    )
    write_json(report.summary(), f"{report.store.path}/summary")
    return profiles.member_overview(report.store)


def first_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into an empty store and return the run summary."""
    return _run_upload_enrichment(
        spark, data_dir, new_scratch_path(spark, "store")
    ).summary()


def rerun_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the same uploads twice and return each table's row count before, between and after the runs."""
    initial_store = create_working_copy(spark, data_dir)
    versions = [
        initial_store,
        *(
            _run_upload_enrichment(spark, data_dir, initial_store.path, key).store
            for key in ("first", "second")
        ),
    ]
    return union_all(
        statistics.count_table_rows(store).selectExpr(f"{after_run} AS after_run", "*")
        for after_run, store in enumerate(versions)
    )


def member_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads in one run per day, compact the store, and return the daily change feed."""
    path = create_working_copy(spark, data_dir).path
    enricher = create_replay_enricher(spark, data_dir, "v1.0")
    updated_store = change_feed.load_daily_uploads(
        spark, CSV_UPLOADS.path_in(data_dir), path, enricher, REFERENCE_TIME
    )
    return change_feed.read_feed(upkeep.compact(updated_store)).drop(
        "member_id", "run_id"
    )


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the profiles, load the uploads, and return the replica after syncing it from the change feed alone."""
    store = change_feed.init_feed(create_working_copy(spark, data_dir))
    replica_path = new_scratch_path(spark, "replica")
    replica.sync_replica(store, replica_path)
    uploads_path = CSV_UPLOADS.path_in(data_dir)
    enricher = create_replay_enricher(spark, data_dir, "v1.0")
    updated_store = runs.enrich_blocks(
        store,
        read_uploads(spark, uploads_path),
        uploads_path,
        enricher,
        REFERENCE_TIME,
        feed_date=REFERENCE_TIME.date(),
    ).store
    return (
        replica.sync_replica(updated_store, replica_path)
        .read(replica.PROFILE_COPIES)
        .drop("member_id")
    )


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted runs and return the results for the members they had left unprocessed."""
    return runs.resume_stopped_runs(
        create_working_copy(spark, data_dir),
        create_replay_enricher(spark, data_dir, "v1.0"),
        REFERENCE_TIME,
    )


def reenrich_low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the review queue with prompt v2.0 and return each member's old and new results."""
    return runs.reenrich_doubtful(
        create_working_copy(spark, data_dir),
        create_replay_enricher(spark, data_dir, "v2.0"),
        now=REFERENCE_TIME,
    )


def upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the submitted profiles by member name and return the members table."""
    members = submissions.load_members(
        create_working_copy(spark, data_dir),
        load_submitted_records(spark, data_dir),
        REFERENCE_TIME,
    ).members
    return members.selectExpr("member_name", "* EXCEPT (member_name)")


def extend_skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new skills from the submitted profiles and return the dictionary with an ``is_new`` flag."""
    initial_store, records, enricher = _prepare_submission(spark, data_dir)
    updated_store = submissions.extend_dictionary(
        initial_store, records, enricher, REFERENCE_TIME
    )
    existing_skills = initial_store.skills.selectExpr("skill_id", "true AS was_known")
    return updated_store.skills.join(existing_skills, "skill_id", "left").selectExpr(
        "skill_name",
        "skill_id",
        "category",
        "created_at",
        "was_known IS NULL AS is_new",
    )


def append_persona_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the submitted profiles and return the full persona history with per-member sequence numbers."""
    store = submissions.append_history(
        *_prepare_submission(spark, data_dir), REFERENCE_TIME
    )
    persona_columns = [
        "persona_type",
        "confidence_score",
        "enrichment_version",
        "is_current",
    ]
    history = _with_member_name(
        store.personas.select("member_id", "persona_id", *persona_columns),
        store,
        "persona_id",
    )
    return with_row_number_per_key(history, "member_id", ["persona_id"], "seq").select(
        "member_name", "seq", *persona_columns
    )


def merge_skill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the submitted profiles' skill links as a new version and return all links with member and skill names."""
    store = submissions.merge_links(
        *_prepare_submission(spark, data_dir), REFERENCE_TIME
    )
    links = _with_member_name(
        profiles.join_skill_names(store.links, store.skills),
        store,
        "enrichment_version",
    )
    return links.select("member_name", "skill_name", "enrichment_version", "confidence")


def append_processing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log rows appended by a run over the submitted profiles."""
    return submissions.append_log(
        *_prepare_submission(spark, data_dir),
        batch_key="raw_profiles",
        now=REFERENCE_TIME,
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one run per upload of submitted profiles and return the run ledger."""
    store = submissions.record_upload_runs(
        *_prepare_submission(spark, data_dir), REFERENCE_TIME
    )
    return store.read(submissions.UPLOAD_RUNS).join(store.runs, "run_id", "right")


def purge_inactive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete members inactive for over two years and return them with their deleted row counts."""
    return upkeep.purge_inactive(
        create_working_copy(spark, data_dir), cutoff=date(2023, 7, 1)
    )


def table_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six tables as a compacted store, reopen it, and return their row counts."""
    compacted_store = upkeep.compact(create_working_copy(spark, data_dir))
    return statistics.count_table_rows(Store.open(spark, compacted_store.path))
