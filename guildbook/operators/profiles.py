"""Common joins shared by most queries: members with their current persona and skills."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from guildbook.operators.joins import (
    fits_broadcast,
    key_filter,
    skew_aware_join,
    size_in_bytes,
)
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

# Broadcast a skill dictionary up to this size even when other tables are not, to avoid shuffling the bucketed links.
DICTIONARY_SETTING = "spark.guildbook.dictionary.broadcastBytes"
DICTIONARY_BYTES = 8 << 20

_PERSONA_COLUMNS = [
    "persona_type",
    "confidence_score",
    "reasoning",
    "enrichment_version",
]


@dataclass(frozen=True)
class Cohort:
    """A store's profile tables, filtered to a subset of members."""

    members: DataFrame
    flagged_personas: DataFrame
    links: DataFrame
    skills: DataFrame


def restrict_to_candidates(store: Store, candidates: DataFrame) -> Store | Cohort:
    """Return tables containing at least the members in ``candidates``; callers must still apply their own filters.

    If the candidate IDs are small enough to broadcast, other members' rows are filtered or skipped at scan time,
    so a selective search shuffles very little data. Otherwise, or if the store is small, the store is returned
    unfiltered.
    """
    if fits_broadcast(store.members):
        return store
    ids = stage(candidates.select("member_id"))
    if not fits_broadcast(ids):
        return store
    id_filter = key_filter(ids, "member_id")
    prefiltered = (
        df.filter(id_filter)
        for df in (store.members, store.flagged_personas, store.links)
    )
    return Cohort(
        *(df.join(broadcast(ids), "member_id", "left_semi") for df in prefiltered),
        store.skills,
    )


def current_personas(store: Store | Cohort) -> DataFrame:
    """Return the current persona per ``member_id``, keeping the last written if several are flagged as current."""
    return store.flagged_personas.groupBy("member_id").agg(
        expr("max(persona_id) AS persona_id"),
        *(expr(f"max_by({name}, persona_id) AS {name}") for name in _PERSONA_COLUMNS),
        expr("max_by(created_at, persona_id) AS classified_at"),
    )


def classified_members(store: Store | Cohort) -> DataFrame:
    """Join members to their current persona, dropping members without one."""
    return store.members.join(current_personas(store), "member_id")


def join_skill_names(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Inner join ``links`` to ``skills`` to add ``skill_name``."""
    skill_names = skills.select("skill_id", "skill_name")
    if size_in_bytes(skill_names) <= int(
        links.sparkSession.conf.get(DICTIONARY_SETTING, str(DICTIONARY_BYTES))
    ):
        return links.join(broadcast(skill_names), "skill_id")
    return skew_aware_join(links, skill_names, "skill_id", spread_by="member_id")


def skill_sets(
    links: DataFrame, skills: DataFrame, per_version: bool = False
) -> DataFrame:
    """Collect each member's sorted, distinct ``skills``, across all versions or per version."""
    group_keys = ["member_id", "enrichment_version"] if per_version else ["member_id"]
    return (
        join_skill_names(links, skills)
        .groupBy(*group_keys)
        .agg(expr("sort_array(collect_set(skill_name)) AS skills"))
    )


def stored_skill_sets(store: Store) -> DataFrame:
    """Return ``member_id`` and ``skills`` for each stored member with at least one skill in the dictionary."""
    return skill_sets(store.links, store.skills).join(
        store.members.select("member_id"), "member_id"
    )


def with_skills(
    profiles: DataFrame, store: Store | Cohort, per_version: bool = False
) -> DataFrame:
    """Add a ``skills`` array (empty if none) from all versions, or only the profile's version if ``per_version``."""
    member_skills = skill_sets(store.links, store.skills, per_version)
    return profiles.join(member_skills, member_skills.columns[:-1], "left").withColumn(
        "skills", expr("coalesce(skills, array())")
    )


def with_skill_text(profiles: DataFrame, store: Store | Cohort) -> DataFrame:
    """Add ``skills`` as a string listing each skill once per version, and ``skill_count``, the number of entries.

    Duplicates are aggregated into counts before the shuffle and expanded only in the final string.
    """
    skill_counts = (
        join_skill_names(store.links, store.skills)
        .groupBy("member_id", "skill_name")
        .agg(expr("CAST(count(*) AS INT) AS versions"))
        .groupBy("member_id")
        .agg(
            expr("sort_array(collect_list(struct(skill_name, versions))) AS tally"),
            F.sum("versions").alias("links"),
        )
    )
    return profiles.join(skill_counts, "member_id", "left").selectExpr(
        *profiles.columns,
        "concat_ws(', ', flatten(transform(tally, skill -> array_repeat(skill.skill_name, skill.versions)))) AS skills",
        "coalesce(links, 0) AS skill_count",
    )


def full_profiles(store: Store | Cohort) -> DataFrame:
    """Return all members, including unclassified ones, with their current persona and skills."""
    return with_skills(
        store.members.join(current_personas(store), "member_id", "left"), store
    ).select(
        "member_id",
        "member_name",
        "bio_or_comment",
        "last_active_date",
        "persona_type",
        "confidence_score",
        "reasoning",
        "skills",
    )


def member_overview(store: Store) -> DataFrame:
    """Return all members, identified by name, with their current persona, persona history row count and skills."""
    history_counts = store.personas.groupBy("member_id").agg(
        count("*").alias("persona_rows")
    )
    return (
        full_profiles(store)
        .join(history_counts, "member_id", "left")
        .fillna(0, ["persona_rows"])
        .selectExpr("* EXCEPT (member_id, reasoning, skills)", "skills")
    )
