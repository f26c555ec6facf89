"""Evaluate a table of saved mentor searches in a single pass over the mentors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
)

from guildbook.functions import filters
from guildbook.functions.dates import resolve_now
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.operators.search import ranking_order, score_mentors
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

_CONFIDENCE_BUCKETS = 20
_MENTOR_COLUMNS = [
    "member_id",
    "confidence_score",
    "last_active_date",
    "skills",
    "ranking_score",
]


def run_saved_searches(
    store: Store, searches: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return one row per ``saved_searches`` row and matching mentor, ranked within each search.

    Searches with required skills are indexed by the longest skill name, which tends to be the most selective.
    Other searches are indexed by every confidence bucket they can match (all buckets if there is no minimum).
    Mentors are joined to searches on their skills and bucket, producing each pair once, without free-text columns.
    Location filters run last, once per remaining distinct pair of mentor and location.
    """
    now = resolve_now(now)
    scored = stage(score_mentors(store, now).select(*_MENTOR_COLUMNS))
    index_keys = array_append(
        transform("skills", _skill_index_key),
        _bucket_index_key(_confidence_bucket(col("confidence_score"))),
    )
    mentors = scored.withColumn("entry", explode(index_keys))
    candidates = skew_aware_join(
        mentors, stage(_index_searches(searches)), "entry", spread_by="member_id"
    ).filter(
        expr("min_confidence IS NULL OR confidence_score >= min_confidence")
        & filters.active_since_day(col("recency_days"), now)
        & filters.has_all_skills(col("wanted"))
    )
    candidates = stage(
        candidates.select("search_id", "member_id", "ranking_score", "place")
    )
    with_location = candidates.filter("place IS NOT NULL")
    location_matches = with_location.join(
        _filter_place_mentions(store.members, with_location),
        ["member_id", "place"],
        "left_semi",
    )
    matches = (
        candidates.filter("place IS NULL").unionByName(location_matches).drop("place")
    )
    return with_row_number_per_key(matches, "search_id", ranking_order())


def _filter_place_mentions(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate (``member_id``, ``place``) pairs where the member's profile mentions the location."""
    locations = candidates.groupBy("member_id").agg(
        collect_set("place").alias("places")
    )
    lowercased = array(
        struct(
            *(lower(column).alias(column) for column in filters.LOCATION_SEARCH_COLUMNS)
        )
    )
    matched_locations = transform(
        lowercased,
        lambda texts: F.filter(
            "places", lambda pattern: filters.matches_location(pattern, texts)
        ),
    )
    return members.join(locations, "member_id").select(
        "member_id", explode(matched_locations[0]).alias("place")
    )


def _index_searches(searches: DataFrame) -> DataFrame:
    normalized = searches.select(
        "search_id",
        "min_confidence",
        "recency_days",
        filters.build_location_pattern(col("location_text")).alias("place"),
        filters.normalize_requested_skills(col("required_skills")).alias("wanted"),
    )
    longest_skill = expr(
        "array_max(transform(wanted, name -> struct(length(name) AS size, name AS name))).name"
    )
    bucket_keys = transform(
        sequence(_confidence_bucket(col("min_confidence")), lit(_CONFIDENCE_BUCKETS)),
        _bucket_index_key,
    )
    index_keys = when(longest_skill.isNull(), bucket_keys).otherwise(
        array(_skill_index_key(longest_skill))
    )
    return normalized.withColumn("entry", explode(index_keys))


def _confidence_bucket(confidence: Column) -> Column:
    """Map a confidence score to a bucket from 0 to ``_CONFIDENCE_BUCKETS``. Null maps to 0."""
    return (least(lit(1.0), greatest(lit(0.0), confidence)) * _CONFIDENCE_BUCKETS).cast(
        "int"
    )


def _bucket_index_key(band: Column) -> Column:
    return concat(lit("band "), band.cast("string"))


def _skill_index_key(name: Column) -> Column:
    return concat(lit("skill "), name)
