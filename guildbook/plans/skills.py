"""Queries for member skills, skill co-occurrence and mentor matching."""

from pyspark.sql import DataFrame, SparkSession

from guildbook.operators import (
    matching,
    similarity,
    sketches,
    skill_dictionary,
    skill_reports,
    tagging,
)
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources.store import Store
from guildbook.sources.tables import MODEL_REPLIES


def tag_skills_in_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the dictionary skills mentioned in each bio and flag those that enrichment also found."""
    return tagging.tag_members(Store.open(spark, data_dir))


def top_skills_per_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common skills for each persona."""
    return skill_reports.top_skills_per_persona(Store.open(spark, data_dir))


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seeker and mentor counts for each skill."""
    return skill_reports.supply_and_demand(
        Store.open(spark, data_dir), now=REFERENCE_TIME
    )


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs for search query expansion."""
    return skill_reports.cooccurrence(Store.open(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four skills for planning study tracks."""
    return skill_reports.frequent_skill_sets(Store.open(spark, data_dir))


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct member count for each skill, per month and overall."""
    return sketches.skill_reach(Store.open(spark, data_dir))


def skill_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each skill name to its most frequent spelling variant."""
    return skill_dictionary.cluster_spellings(
        Store.open(spark, data_dir), MODEL_REPLIES.read(spark, data_dir)
    )


def spread_skill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized skill using label propagation."""
    return skill_dictionary.suggest_categories(Store.open(spark, data_dir))


def suggest_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three mentors with a shared skill for each member who needs guidance."""
    return matching.suggest_mentors(Store.open(spark, data_dir), now=REFERENCE_TIME)


def assign_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match seekers to mentors one-to-one while suitable mentors remain available."""
    return matching.assign_mentors(Store.open(spark, data_dir))


def similar_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five other mentors with similar skills for each mentor."""
    return similarity.find_similar_mentors(Store.open(spark, data_dir))
