"""Skill reports: counts by persona, supply and demand, co-occurrence and frequent itemsets."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from guildbook import vocabulary
from guildbook.functions import filters
from guildbook.functions.dates import resolve_now
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import top_per_key
from guildbook.operators.profiles import (
    classified_members,
    skill_sets,
    stored_skill_sets,
    with_skills,
)
from guildbook.sources.scratch import checkpoint, stage
from guildbook.sources.store import Store

_SHORT_SUFFIX_LENGTH = 16


def top_skills_per_persona(store: Store, limit: int = 10) -> DataFrame:
    """Return the most common skills of each persona, using only each member's current version."""
    # Append a null skill to every member so that the same aggregation also counts each persona's members.
    counts = checkpoint(
        with_skills(classified_members(store), store, per_version=True)
        .selectExpr(
            "persona_type",
            "explode(array_append(skills, CAST(NULL AS STRING))) AS skill_name",
        )
        .groupBy("persona_type", "skill_name")
        .agg(count("*").alias("member_count"))
    )
    persona_sizes = counts.filter("skill_name IS NULL").selectExpr(
        "persona_type", "member_count AS persona_size"
    )
    order = [desc("member_count"), "skill_name"]
    return (
        top_per_key(
            counts.filter("skill_name IS NOT NULL"), ["persona_type"], order, limit
        )
        .join(persona_sizes, "persona_type")
        .selectExpr(
            "persona_type",
            "skill_name",
            "member_count",
            "member_count / persona_size AS share",
            "CAST(position AS BIGINT) AS position",
        )
    )


def supply_and_demand(
    store: Store, active_days: int = 180, now: datetime | None = None
) -> DataFrame:
    """Count the mentors, recently active mentors and seekers per skill, with the ratio of seekers to active mentors."""
    is_mentor = filters.has_persona(vocabulary.MENTOR)
    is_seeker = filters.has_persona(vocabulary.SEEKER)
    is_active = filters.active_since_day(lit(active_days), resolve_now(now))
    return (
        classified_members(store)
        .filter(is_mentor | is_seeker)
        .join(skill_sets(store.links, store.skills), "member_id")
        .withColumn("skill_name", explode("skills"))
        .groupBy("skill_name")
        .agg(
            count_if(is_mentor).alias("mentors"),
            count_if(is_mentor & is_active).alias("active_mentors"),
            count_if(is_seeker).alias("seekers"),
        )
        .withColumn("seekers_per_mentor", try_divide("seekers", "active_mentors"))
    )


def count_members_per_skill(member_sets: DataFrame) -> DataFrame:
    """Return the member count (``holders``) of each ``skill_name`` in the skill sets, as a staged table."""
    member_skills = member_sets.select(explode("skills").alias("skill_name"))
    return stage(member_skills.groupBy("skill_name").agg(count("*").alias("holders")))


def mine_frequent_itemsets(
    member_sets: DataFrame, member_counts: DataFrame, min_members: float, max_size: int
) -> Iterator[DataFrame]:
    """For each size from 2, yield the sorted ``skills`` itemsets with a ``member_count`` of at least ``min_members``.

    Itemsets are extended one skill at a time (pattern growth; Han, Pei and Yin, SIGMOD 2000), and only by
    skills that were frequent in the previous step. A set is never fully expanded in one task: it is split into
    *projections*, each a prefix (``stem``) and the suffix of skills that may follow it (``rest``). Identical
    projections are merged across members and shuffled before they are counted.
    """
    member_skills = member_sets.select(
        "member_id", explode("skills").alias("skill_name")
    )
    frequent_skills = member_counts.filter(col("holders") >= min_members).select(
        "skill_name"
    )
    projections = (
        skew_aware_join(
            member_skills,
            frequent_skills,
            "skill_name",
            "left_semi",
            spread_by="member_id",
        )
        .groupBy("member_id")
        .agg(expr("sort_array(collect_list(skill_name)) AS rest"))
        .selectExpr("CAST(array() AS array<string>) AS stem", "rest", "1L AS members")
    )
    for size in range(2, max_size + 1):
        projections = _extend_prefixes(projections)
        if size < max_size:
            projections = checkpoint(projections)
        frequent_itemsets = stage(
            projections.withColumn("next", explode("rest"))
            .groupBy("stem", "next")
            .agg(F.sum("members").alias("member_count"))
            .filter(col("member_count") >= min_members)
        )
        yield frequent_itemsets.selectExpr(
            "array_append(stem, next) AS skills", "member_count"
        )
        if size < max_size:
            extensions = frequent_itemsets.groupBy("stem").agg(
                collect_list("next").alias("frequent")
            )
            projections = skew_aware_join(
                projections, extensions, "stem", spread_by="rest"
            ).selectExpr("stem", "array_intersect(rest, frequent) AS rest", "members")


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each prefix (``stem``) by each skill in its suffix (``rest``), keeping the later skills as the new suffix.

    A suffix of k skills produces k^2/2 names, so a long one is first split across about sqrt(k) tasks,
    each handling sqrt(k) positions.
    """
    stride = f"greatest({_SHORT_SUFFIX_LENGTH}, int(sqrt(size(rest))))"
    chunks = (
        projections.filter("size(rest) > 1")
        .selectExpr(
            "*", f"explode(sequence(0, size(rest) - 2, {stride})) AS first_place"
        )
        .groupBy("stem", "rest", "first_place")
        .agg(F.sum("members").alias("members"))
    )
    positions_expr = f"explode(sequence(first_place, least(first_place + {stride} - 1, size(rest) - 2))) AS place"
    return (
        chunks.selectExpr("*", positions_expr)
        .selectExpr(
            "array_append(stem, rest[place]) AS stem",
            "slice(rest, place + 2, size(rest)) AS rest",
            "members",
        )
        .groupBy("stem", "rest")
        .agg(F.sum("members").alias("members"))
    )


def cooccurrence(store: Store, min_members: int = 2) -> DataFrame:
    """Return co-occurring skill pairs with their lift and Jaccard similarity."""
    member_sets = checkpoint(stored_skill_sets(store))
    member_counts = count_members_per_skill(member_sets)
    (pairs,) = mine_frequent_itemsets(
        member_sets, member_counts, min_members, max_size=2
    )
    pairs = pairs.selectExpr(
        "skills[0] AS skill_a", "skills[1] AS skill_b", "member_count"
    )
    pairs = skew_aware_join(
        pairs, member_counts.toDF("skill_a", "with_a"), "skill_a", spread_by="skill_b"
    )
    pairs = skew_aware_join(
        pairs, member_counts.toDF("skill_b", "with_b"), "skill_b", spread_by="skill_a"
    )
    return pairs.selectExpr(
        "skill_a",
        "skill_b",
        "member_count",
        f"double(member_count) * {member_sets.count()} / (double(with_a) * with_b) AS lift",
        "member_count / (with_a + with_b - member_count) AS jaccard",
    )


def frequent_skill_sets(
    store: Store,
    min_members: int = 5,
    support_denominator: int = 500,
    max_size: int = 4,
) -> DataFrame:
    """Return the skill itemsets shared by at least ``min_members`` members.

    An itemset also needs a support of at least ``1 / support_denominator`` among members with any skill.
    """
    member_sets = checkpoint(stored_skill_sets(store))
    num_members = member_sets.count()
    itemsets = mine_frequent_itemsets(
        member_sets,
        count_members_per_skill(member_sets),
        max(min_members, num_members / support_denominator),
        max_size,
    )
    return union_all(itemsets).selectExpr(
        "skills",
        "array_size(skills) AS set_size",
        "member_count",
        f"member_count / {num_members} AS support",
    )
