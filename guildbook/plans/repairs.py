"""Data repair jobs. Each runs on a copy of the store."""

from pyspark.sql import DataFrame, SparkSession

from guildbook.functions.dates import DATE_FORMATS
from guildbook.jobs import erasure, recovery, repairs
from guildbook.plans.setting import REFERENCE_TIME, create_working_copy
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.sources.tables import (
    MODEL_REPLIES,
    QUARANTINE_TABLES,
    RAW_PROFILES,
    STORED_TABLES,
)

# Date formats that ingestion does not support, in the order the backfill tries them.
EXTRA_DATE_FORMATS = ("%d/%m/%Y", "%m/%d/%Y", "%m/%d/%y", "%d.%m.%Y", "%b %d, %Y")


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned rows, fix the ``is_current`` flags and return the affected rows."""
    return repairs.repair_store(create_working_copy(spark, data_dir), REFERENCE_TIME)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate member records and return all remaining members."""
    return repairs.merge_duplicate_members(create_working_copy(spark, data_dir))


def consolidate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge misspelled skills into their most frequent spelling and return all resulting member-skill links."""
    return repairs.consolidate_skills(
        create_working_copy(spark, data_dir), MODEL_REPLIES.read(spark, data_dir)
    )


def roll_back_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back runs that used prompt v2.0 and return the before and after state of members with deleted rows."""
    return repairs.roll_back_runs(
        spark, create_working_copy(spark, data_dir).path, "v2.0"
    )


def backfill_activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unparsed activity dates using five additional formats and return the result of each attempt."""
    formats = (*DATE_FORMATS, *EXTRA_DATE_FORMATS)
    return repairs.backfill_activity_dates(
        spark, create_working_copy(spark, data_dir).path, formats
    )


def reattach_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign rows with an incorrect member ID to the member named in the audit log and return the reassignments."""
    return recovery.reattach_misfiled_rows(create_working_copy(spark, data_dir))


def restore_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rows quarantined by earlier repairs where possible and return the outcome for each row."""
    quarantine = Store.open(spark, data_dir, imported=list(QUARANTINE_TABLES.values()))
    quarantine_copy = quarantine.copy_to(new_scratch_path(spark, "quarantine"))
    return recovery.restore_quarantined_rows(
        spark, create_working_copy(spark, data_dir).path, quarantine_copy.path
    )


def erase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all members named in the submitted profiles, including their quarantined rows.

    Returns deleted row counts per table and member.
    """
    source_store = Store.open(
        spark, data_dir, imported=[*STORED_TABLES, *QUARANTINE_TABLES.values()]
    )
    return erasure.erase_members(
        source_store.copy_to(new_scratch_path(spark, "store")),
        RAW_PROFILES.read(spark, data_dir),
        REFERENCE_TIME,
    )
