"""Statistics, audit and history reports for the store."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from guildbook.jobs import exports, upkeep
from guildbook.operators import audits, duplicates, history, sketches, statistics
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store


def store_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store's summary statistics as a single nested JSON record."""
    return exports.export_statistics(
        spark, data_dir, new_scratch_path(spark, "statistics")
    )


def total_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members in the store."""
    return statistics.count_members(Store.open(spark, data_dir))


def persona_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count for each current persona in descending order."""
    persona_counts = statistics.compute_persona_statistics(
        Store.open(spark, data_dir)
    ).select("persona_type", "member_count")
    return persona_counts.orderBy(desc("member_count"), "persona_type")


def average_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean confidence of the current classifications."""
    return statistics.average_confidence(Store.open(spark, data_dir))


def low_confidence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current classifications with confidence below 0.5."""
    return statistics.count_low_confidence(Store.open(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills by member-skill link count."""
    return statistics.top_skills(Store.open(spark, data_dir))


def persona_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count, mean confidence and low-confidence count for each current persona."""
    return statistics.summarize_personas(Store.open(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per persona to help choose thresholds."""
    return sketches.confidence_quantiles(Store.open(spark, data_dir))


def model_prompt_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare enrichment metrics by model and prompt version."""
    return statistics.compare_models_and_prompts(Store.open(spark, data_dir))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members who need enrichment or re-enrichment, with the reason."""
    return audits.enrichment_backlog(Store.open(spark, data_dir))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and incorrect flags, and write out the offending keys."""
    return upkeep.audit_integrity(
        Store.open(spark, data_dir), new_scratch_path(spark, "violations")
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose run record, audit log entries and persona rows do not reconcile."""
    return audits.reconcile_runs(Store.open(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with at least two consecutive enrichment failures."""
    return audits.find_failure_streaks(Store.open(spark, data_dir).log)


def duplicate_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members whose names differ only in case, accents, punctuation or word order."""
    return duplicates.find_duplicate_groups(Store.open(spark, data_dir).members)


def personas_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each member's persona and skills as of 2025-01-01 00:00 UTC."""
    return history.personas_as_of(
        Store.open(spark, data_dir), datetime(2025, 1, 1, tzinfo=timezone.utc)
    )


def persona_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each member's persona was unchanged."""
    return history.persona_periods(Store.open(spark, data_dir).personas)


def persona_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transitions between personas."""
    return history.persona_transitions(Store.open(spark, data_dir).personas)


def persona_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly member counts per persona."""
    return history.persona_trend(Store.open(spark, data_dir).personas)


def skill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills added or dropped in each member's latest enrichment."""
    return history.skill_changes(Store.open(spark, data_dir))
