"""Export search results and statistics for downstream systems. Each job also returns the data it wrote."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from guildbook.operators import profiles, search, statistics
from guildbook.parallelism import run_concurrently
from guildbook.sources.json_files import export_json, write_json
from guildbook.sources.store import Store


def export_mentors(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    location: str | None = None,
    min_confidence: float = 0.0,
    recency_days: int | None = None,
    required_skills: Sequence[str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write the result of ``search.find_mentors`` to a new JSON folder."""
    store = Store.open(spark, store_path)
    ranked_mentors = search.find_mentors(
        store, location, min_confidence, recency_days, required_skills, now
    )
    write_json(ranked_mentors, output_path)
    return ranked_mentors


def export_profiles(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Write every member with their current persona and skills to a new JSON folder."""
    return export_json(
        profiles.full_profiles(Store.open(spark, store_path)), output_path
    )


def export_statistics(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Write the store's summary statistics to a new JSON folder."""
    return export_json(
        statistics.compute_store_statistics(Store.open(spark, store_path)), output_path
    )


def refresh_dashboard(
    spark: SparkSession, store_path: str, output_path: str, now: datetime | None = None
) -> DataFrame:
    """Write the dashboard's ``ranking`` and ``review`` tables from one store snapshot and return the ranking."""
    store = Store.open(spark, store_path)

    def write_table(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_path}/{name}")
        return df

    ranking, _ = run_concurrently(
        spark,
        lambda: write_table(search.mentor_leaderboard(store, now=now), "ranking"),
        lambda: write_table(
            search.review_queue(store, with_bios=False).drop("member_id"), "review"
        ),
    )
    return ranking
