"""Member queries: mentor search, dashboard, lookups by name, date, location, persona and skill, and exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from guildbook import vocabulary
from guildbook.jobs import exports, submissions, upkeep
from guildbook.operators import search, statistics
from guildbook.operators.lookups import look_up_members
from guildbook.operators.places import find_members_by_place
from guildbook.operators.saved_searches import run_saved_searches
from guildbook.plans.setting import (
    REFERENCE_TIME,
    load_submitted_records,
    create_working_copy,
)
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store
from guildbook.sources.tables import RAW_PROFILES, SAVED_SEARCHES


def find_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mentors with Python and mentoring skills and a confidence of at least 0.7, and export them as JSON."""
    output_path = new_scratch_path(spark, "mentors")
    skills = ["python", "mentoring"]
    return exports.export_mentors(
        spark,
        data_dir,
        output_path,
        min_confidence=0.7,
        required_skills=skills,
        now=REFERENCE_TIME,
    )


def rank_all_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current mentors."""
    return search.find_mentors(Store.open(spark, data_dir), now=REFERENCE_TIME)


def find_mentors_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mentors active in the last 180 days whose profile mentions Velmora."""
    return search.find_mentors(
        Store.open(spark, data_dir),
        location="Velmora",
        recency_days=180,
        now=REFERENCE_TIME,
    )


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked mentors for each saved search."""
    return run_saved_searches(
        Store.open(spark, data_dir),
        SAVED_SEARCHES.read(spark, data_dir),
        REFERENCE_TIME,
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dashboard tables using the default settings and return the mentor ranking."""
    return exports.refresh_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard"), REFERENCE_TIME
    )


def mentor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard ranking filtered by activity in the last 180 days and two free-text skill terms."""
    store = Store.open(spark, data_dir)
    return search.mentor_leaderboard(
        store, recency_days=180, skill_terms="Python, mentor,", now=REFERENCE_TIME
    )


def dashboard_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentors matching each combination of dashboard filters."""
    return statistics.compute_dashboard_filter_counts(
        Store.open(spark, data_dir), REFERENCE_TIME
    )


def members_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten expert contributors by confidence score."""
    return search.members_by_persona(
        Store.open(spark, data_dir), vocabulary.EXPERT, limit=10
    )


def members_with_all_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with both Python and SQL skills."""
    return search.find_members_by_skills(Store.open(spark, data_dir), ["Python", "SQL"])


def members_with_any_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members who know derivatives, options or machine learning, best match first."""
    skills = ["Derivatives", "options", "Machine Learning"]
    return search.find_members_by_skills(
        Store.open(spark, data_dir), skills, match_all=False
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classifications with a confidence below 0.5, lowest first."""
    return search.review_queue(Store.open(spark, data_dir))


def look_up_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification history for each submitted name, with each run's model, prompt and skills."""
    return look_up_members(spark, data_dir, RAW_PROFILES.read(spark, data_dir))


def look_up_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification history of members last active in the first week of June 2025."""
    return look_up_members(
        spark, data_dir, active_from=date(2025, 6, 1), active_to=date(2025, 6, 7)
    )


def rank_mentors_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the store, bucketing by member, and rank all mentors using shuffle-free joins."""
    return search.find_mentors(
        upkeep.compact(create_working_copy(spark, data_dir)), now=REFERENCE_TIME
    )


def find_place_by_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a copy of the store, load the submitted profiles on top, and find who now mentions ``port%chapter``."""
    indexed_store = upkeep.index_places(create_working_copy(spark, data_dir))
    updated_store = submissions.load_members(
        indexed_store, load_submitted_records(spark, data_dir), REFERENCE_TIME
    )
    return find_members_by_place(updated_store, "port%chapter").select(
        "member_id", "member_name", "bio_or_comment"
    )


def export_profiles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all members with their persona and skills to JSON and read the export back."""
    return exports.export_profiles(spark, data_dir, new_scratch_path(spark, "profiles"))
