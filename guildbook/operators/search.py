"""Search queries over the store. Results are sorted and include a ``position``; ties are broken by lowest member id."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, asc, col, desc, expr, lit

from guildbook import vocabulary
from guildbook.functions import filters
from guildbook.functions.dates import days_since, resolve_now, whole_days_since
from guildbook.functions.ranking import ScoreWeights, ranking_score
from guildbook.operators.joins import fits_broadcast, push_down_key_filter
from guildbook.operators.ordering import with_row_number
from guildbook.operators.places import find_members_by_place
from guildbook.operators.profiles import (
    Cohort,
    classified_members,
    join_skill_names,
    restrict_to_candidates,
    with_skill_text,
    with_skills,
)
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

PROFILE_COLUMNS = [
    "member_id",
    "member_name",
    "bio_or_comment",
    "last_active_date",
    "persona_type",
    "confidence_score",
]
DASHBOARD_MIN_CONFIDENCE = 0.6


def ranking_order() -> list[Column]:
    """Return the sort order shared by all mentor rankings."""
    return [desc("ranking_score"), asc("member_id")]


def with_ranking_score(
    profiles: DataFrame, now: datetime | None, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Add ``days_since_active`` and ``ranking_score`` to classified members. Requires a ``skills`` column."""
    days_since_active = days_since(col("last_active_date"), resolve_now(now))
    score = ranking_score(
        col("confidence_score"), days_since_active, array_size("skills"), weights
    )
    return profiles.withColumns(
        {"days_since_active": days_since_active, "ranking_score": score}
    )


def score_mentors(
    store: Store | Cohort,
    now: datetime | None = None,
    current_skills_only: bool = False,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Return all current mentor profiles with ``skills``, ``days_since_active`` and ``ranking_score``, unsorted."""
    mentors = classified_members(store).filter(
        filters.has_persona(vocabulary.MENTOR, 0.0)
    )
    profiles = with_skills(mentors, store, per_version=current_skills_only).select(
        *PROFILE_COLUMNS, "reasoning", "skills"
    )
    return with_ranking_score(profiles, now, weights)


def _restrict_to_persona(store: Store, persona_condition: Column) -> Store | Cohort:
    """Restrict the store to members with at least one persona row flagged as current that matches the condition."""
    return restrict_to_candidates(
        store,
        store.flagged_personas.filter(persona_condition).select("member_id").distinct(),
    )


def find_mentors(
    store: Store,
    location: str | None = None,
    min_confidence: float = 0.0,
    recency_days: int | None = None,
    required_skills: Sequence[str] | None = None,
    now: datetime | None = None,
    current_skills_only: bool = False,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Rank the mentors matching all given filters by confidence, recent activity and skill count.

    ``location`` is matched against the bio and the name, with ``%`` and ``_`` as wildcards.
    ``recency_days`` is in calendar days, and 0 disables the filter. Skills must match whole names; they
    accumulate over all enrichments unless ``current_skills_only`` is set.
    """
    now = resolve_now(now)
    matches_location = (
        filters.matches_location(filters.build_location_pattern(lit(location)))
        if location
        else lit(True)
    )
    is_recent = (
        filters.active_since_day(lit(recency_days), now) if recency_days else lit(True)
    )
    if required_skills:
        store = restrict_to_candidates(
            store, _skill_matches(store, required_skills, match_all=True)
        )
    elif location or recency_days:
        store = restrict_to_candidates(
            store,
            (
                find_members_by_place(store, location) if location else store.members
            ).filter(is_recent),
        )
    else:
        store = _restrict_to_persona(
            store, filters.has_persona(vocabulary.MENTOR, min_confidence)
        )

    mentors = score_mentors(store, now, current_skills_only, weights)
    mentors = mentors.filter(
        (col("confidence_score") >= min_confidence) & is_recent & matches_location
    )
    if required_skills:
        mentors = mentors.filter(
            filters.has_all_skills(
                filters.normalize_requested_skills(lit(list(required_skills)))
            )
        )
    return with_row_number(mentors, ranking_order())


def mentor_leaderboard(
    store: Store,
    min_confidence: float = DASHBOARD_MIN_CONFIDENCE,
    recency_days: int | None = None,
    skill_terms: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the mentor ranking formatted for the dashboard.

    It differs from ``find_mentors`` in four ways: days are whole days, a skill counts once per version,
    ``recency_days`` is measured from the exact ``now`` timestamp, and ``skill_terms`` is a comma-separated
    string whose terms are matched as substrings of skill names.
    """
    now = resolve_now(now)
    is_mentor = filters.has_persona(vocabulary.MENTOR, min_confidence)
    cohort = _restrict_to_persona(store, is_mentor)
    mentors = classified_members(cohort).filter(is_mentor)
    if recency_days is not None:
        mentors = mentors.filter(filters.active_since_instant(recency_days, now))
    days_since_active = whole_days_since(col("last_active_date"), now)
    ranked = (
        with_skill_text(mentors, cohort)
        .filter(
            filters.contains_all_terms(col("skills"), filters.split_terms(skill_terms))
        )
        .select(
            "member_id",
            "member_name",
            "confidence_score",
            ranking_score(
                col("confidence_score"), days_since_active, col("skill_count")
            ).alias("ranking_score"),
            col("last_active_date").cast("string"),
            "skills",
        )
    )
    return with_row_number(ranked, ranking_order())


def members_by_persona(store: Store, persona: str, limit: int = 10) -> DataFrame:
    """Return a persona's top members by confidence, with their skills. A negative limit returns all of them."""
    order = [desc("confidence_score"), "member_id"]

    def select_top_members(source: Store | Cohort) -> DataFrame:
        members = (
            classified_members(source)
            .filter(filters.has_persona(persona))
            .select(*PROFILE_COLUMNS, "reasoning")
        )
        return members if limit < 0 else members.orderBy(*order).limit(limit)

    cohort = restrict_to_candidates(store, select_top_members(store))
    return with_row_number(with_skills(select_top_members(cohort), cohort), order)


def find_skill_links(store: Store, skill_names: Sequence[str]) -> DataFrame:
    """Return the links to the requested skills, with their ``skill_name``. Names are lowercased but not trimmed.

    The skill id filter is pushed down to the scan, so a compacted store skips the row groups of all other skills.
    """
    requested_skills = store.skills.filter(
        col("skill_name").isin([name.lower() for name in skill_names])
    )
    return join_skill_names(
        push_down_key_filter(store.links, requested_skills, "skill_id"),
        requested_skills,
    )


def _skill_matches(
    store: Store, skill_names: Sequence[str], match_all: bool
) -> DataFrame:
    """Return each ``member_id`` with any or all of the requested skills, and the ``skills`` that matched."""
    matches = (
        find_skill_links(store, skill_names)
        .groupBy("member_id")
        .agg(expr("sort_array(collect_set(skill_name)) AS skills"))
    )
    return (
        matches.filter(
            array_size("skills") == len({name.lower() for name in skill_names})
        )
        if match_all
        else matches
    )


def find_members_by_skills(
    store: Store, skills: Sequence[str], match_all: bool = True
) -> DataFrame:
    """Return the classified members with all, or any, of the skills, listing only the skills that matched.

    Results are sorted in descending order: by confidence with ``match_all``, otherwise by ``matching_skills`` first.
    """
    matches = _skill_matches(store, skills, match_all)
    matches = matches if fits_broadcast(store.members) else stage(matches)
    matched_members = (
        classified_members(restrict_to_candidates(store, matches))
        .select(*PROFILE_COLUMNS)
        .join(matches, "member_id")
    )
    order = [desc("confidence_score"), "member_id"]
    if match_all:
        return with_row_number(matched_members, order)
    members_with_counts = matched_members.withColumn(
        "matching_skills", array_size("skills").cast("bigint")
    )
    return with_row_number(members_with_counts, [desc("matching_skills"), *order])


def find_low_confidence_members(
    store: Store, threshold: float = vocabulary.REVIEW_THRESHOLD
) -> DataFrame:
    """Return the members whose current persona has a confidence strictly below the threshold, unsorted."""
    is_below_threshold = col("confidence_score") < threshold
    low_confidence_members = classified_members(
        _restrict_to_persona(store, is_below_threshold)
    ).filter(is_below_threshold)
    return low_confidence_members.select(*PROFILE_COLUMNS, "reasoning").drop(
        "last_active_date"
    )


def review_queue(
    store: Store, threshold: float = vocabulary.REVIEW_THRESHOLD, with_bios: bool = True
) -> DataFrame:
    """Return the low-confidence classifications for manual review, lowest confidence first."""
    low_confidence_members = find_low_confidence_members(store, threshold)
    return with_row_number(
        (
            low_confidence_members
            if with_bios
            else low_confidence_members.drop("bio_or_comment")
        ),
        ["confidence_score", "member_id"],
    )
