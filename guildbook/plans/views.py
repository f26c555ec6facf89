"""Individual join, filter and scoring steps used by searches, each applied to all members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from guildbook import vocabulary
from guildbook.functions import filters
from guildbook.functions.dates import days_since, whole_days_since
from guildbook.operators import profiles, search
from guildbook.operators.places import find_members_by_place
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources.store import Store


def current_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current classification for each member ID."""
    return profiles.current_personas(Store.open(spark, data_dir))


def join_member_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join members to their current persona, excluding members that were never enriched."""
    return profiles.classified_members(Store.open(spark, data_dir)).select(
        *search.PROFILE_COLUMNS
    )


def persona_confidence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentors classified with a confidence of at least 0.7."""
    return join_member_persona(spark, data_dir).filter(
        filters.has_persona(vocabulary.MENTOR, 0.7)
    )


def location_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members whose bio or name matches the wildcard place ``port%chapter``."""
    matching_members = find_members_by_place(
        Store.open(spark, data_dir), "port%chapter"
    )
    return matching_members.select("member_id", "member_name", "bio_or_comment")


def recency_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members active on or after the date 90 days before the reference time."""
    members = Store.open(spark, data_dir).members
    return members.filter(filters.active_since_day(lit(90), REFERENCE_TIME)).select(
        "member_id", "last_active_date"
    )


def recency_filter_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose last active day began at most 90 days before the exact reference time."""
    members = Store.open(spark, data_dir).members
    return members.filter(filters.active_since_instant(90, REFERENCE_TIME)).select(
        "member_id", "last_active_date"
    )


def days_since_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractional and whole days since each member was last active."""
    last_active = col("last_active_date")
    return Store.open(spark, data_dir).members.select(
        "member_id",
        days_since(last_active, REFERENCE_TIME).alias("days_since_active"),
        whole_days_since(last_active, REFERENCE_TIME).alias("whole_days"),
    )


def member_skill_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's distinct skills as an array."""
    store = Store.open(spark, data_dir)
    return profiles.with_skills(store.members.select("member_id"), store)


def member_skill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's skills as dashboard text, listing each skill once per enrichment version."""
    store = Store.open(spark, data_dir)
    return profiles.with_skill_text(store.members.select("member_id"), store)


def left_join_member_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and skill; members without skills get one row with a null skill name."""
    return member_skill_set(spark, data_dir).select(
        "member_id", explode_outer("skills").alias("skill_name")
    )


def join_matching_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member-skill links for Python or SQL across all enrichment versions."""
    store = Store.open(spark, data_dir)
    skill_links = search.find_skill_links(store, ["Python", "SQL"])
    return skill_links.select("member_id", "skill_name", "enrichment_version")


def required_skills_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with both Python and mentoring skills, matching on the full skill name."""
    required_skills = filters.normalize_requested_skills(lit(["Python", "Mentoring"]))
    return member_skill_set(spark, data_dir).filter(
        filters.has_all_skills(required_skills)
    )


def required_skills_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose skill text contains both ``python`` and ``mentor`` as substrings."""
    terms = filters.split_terms("Python, mentor")
    return member_skill_text(spark, data_dir).filter(
        filters.contains_all_terms(col("skills"), terms)
    )


def ranking_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mentor ranking score for every classified member, regardless of persona."""
    store = Store.open(spark, data_dir)
    members_with_skills = profiles.with_skills(
        profiles.classified_members(store), store
    )
    return search.with_ranking_score(members_with_skills, REFERENCE_TIME).select(
        "member_id", "persona_type", "ranking_score"
    )
