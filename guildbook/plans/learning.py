"""Queries that train ML models on the store and score all of its members."""

from pyspark.sql import DataFrame, SparkSession

from guildbook.learning import personas, recommender, segments, tagger
from guildbook.sources.scratch import new_scratch_path
from guildbook.sources.store import Store


def learn_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on bios and return each member's predicted and stored persona."""
    return personas.train_persona_classifier(
        Store.open(spark, data_dir), new_scratch_path(spark, "persona-model")
    )


def learn_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor and return the predicted and stored confidence for each bio."""
    return personas.train_confidence_regressor(Store.open(spark, data_dir))


def learn_skill_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger for the 20 most common skills and return each bio's predictions with the stored skill links."""
    return tagger.train_skill_tagger(Store.open(spark, data_dir))


def recommend_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional skills per member, holding some known skills out of training."""
    return recommender.recommend_skills(
        recommender.build_holdout_skill_sets(Store.open(spark, data_dir))
    )


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into ten segments by skill similarity."""
    return segments.segment_members(Store.open(spark, data_dir))
