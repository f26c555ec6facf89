"""Match members seeking guidance with mentors who share a skill.

A common skill makes the candidate pairs approach a cross join, so the full set is never materialized.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from guildbook import vocabulary
from guildbook.functions.filters import has_persona
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import top_per_key
from guildbook.operators.profiles import classified_members, with_skills
from guildbook.operators.search import with_ranking_score
from guildbook.sources.scratch import checkpoint, stage
from guildbook.sources.store import Store

_QUEUE_LENGTH = 1_000


def _participants(store: Store) -> DataFrame:
    """Return seekers and mentors with their skills and an ``is_mentor`` flag."""
    is_mentor = has_persona(vocabulary.MENTOR)
    members = classified_members(store).filter(
        is_mentor | has_persona(vocabulary.SEEKER)
    )
    return with_skills(members, store).withColumn("is_mentor", is_mentor)


def suggest_mentors(
    store: Store, per_seeker: int = 3, now: datetime | None = None
) -> DataFrame:
    """Return the top-ranked mentors who share a skill with each seeker.

    A mentor in a seeker's top N is also in the top N for every skill they share. Keeping only the top
    ``per_seeker`` mentors per skill therefore gives the exact result, including all shared skills.
    """
    scored = with_ranking_score(_participants(store), now)
    participants = checkpoint(
        scored.select("member_id", "is_mentor", "skills", "ranking_score")
    )
    member_skills = participants.withColumn("skill_name", explode("skills"))
    mentor_skills = member_skills.filter("is_mentor").selectExpr(
        "skill_name", "member_id AS mentor_id", "ranking_score"
    )
    seeker_skills = member_skills.filter("NOT is_mentor").selectExpr(
        "skill_name", "member_id AS seeker_id"
    )

    sort_order = [desc("ranking_score"), "mentor_id"]
    top_mentors = stage(
        top_per_key(mentor_skills, ["skill_name"], sort_order, per_seeker).drop(
            "position"
        )
    )
    candidates = (
        skew_aware_join(seeker_skills, top_mentors, "skill_name", spread_by="seeker_id")
        .repartition("seeker_id")
        .groupBy("seeker_id", "mentor_id", "ranking_score")
        .agg(sort_array(collect_list("skill_name")).alias("shared_skills"))
    )
    suggestions = top_per_key(candidates, ["seeker_id"], sort_order, per_seeker)
    return suggestions.withColumn("position", col("position").cast("bigint"))


def assign_mentors(store: Store) -> DataFrame:
    """Compute a maximal one-to-one matching between seekers and mentors who share a skill.

    Returns every seeker, with a null ``mentor_id`` if unmatched. Pairing is based on hashes of
    the IDs, so the result is deterministic for a given store.
    """
    participants = checkpoint(
        _participants(store).select("member_id", "is_mentor", "skills")
    )
    seekers = participants.filter("NOT is_mentor").selectExpr(
        "member_id AS seeker_id", "skills"
    )
    mentors = participants.filter("is_mentor").selectExpr(
        "member_id AS mentor_id", "skills AS offered"
    )
    pairs = _maximal_matching(
        participants.selectExpr(
            "member_id", "is_mentor", "explode(skills) AS skill_name"
        )
    )
    shared_count_expr = (
        "coalesce(array_size(array_intersect(skills, offered)), 0L) AS shared_skills"
    )
    assignments = seekers.join(pairs.join(mentors, "mentor_id"), "seeker_id", "left")
    return assignments.selectExpr("seeker_id", "mentor_id", shared_count_expr)


def _maximal_matching(unmatched: DataFrame) -> DataFrame:
    """Match members in rounds until no skill has both an unmatched seeker and an unmatched mentor."""
    pairs = [
        unmatched.selectExpr("member_id AS seeker_id", "member_id AS mentor_id").limit(
            0
        )
    ]
    for seed in count():
        matchable_skills = stage(
            unmatched.groupBy("skill_name")
            .agg(
                count_if("is_mentor").alias("mentors"),
                expr("count_if(NOT is_mentor) AS seekers"),
            )
            .filter("mentors > 0 AND seekers > 0")
            .selectExpr("skill_name", "greatest(mentors, seekers) AS crowd")
        )
        if matchable_skills.isEmpty():
            return union_all(pairs)
        unmatched = checkpoint(
            skew_aware_join(
                unmatched, matchable_skills, "skill_name", spread_by="member_id"
            )
        )
        pairs.append(stage(_match_one_round(unmatched, seed)))
        matched_ids = pairs[-1].selectExpr(
            "explode(array(seeker_id, mentor_id)) AS member_id"
        )
        unmatched = unmatched.drop("crowd").join(matched_ids, "member_id", "left_anti")


def _match_one_round(unmatched: DataFrame, seed: int) -> DataFrame:
    """Return new pairs of unmatched members, with each member in at most one pair.

    For each skill, seekers and mentors are ranked by a seeded hash and equal ranks form candidate pairs;
    a common skill is split into multiple buckets. A member with several candidates keeps the one for the rarest skill.
    """
    seeded_hash = xxhash64(lit(seed), "skill_name", "member_id")
    bucketed = unmatched.withColumn(
        "queue", pmod(seeded_hash, ceil(col("crowd") / _QUEUE_LENGTH))
    )
    window = Window.partitionBy("skill_name", "queue", "is_mentor").orderBy(
        seeded_hash, "member_id"
    )
    return (
        bucketed.repartition("skill_name", "queue")
        .withColumn("place", row_number().over(window))
        .groupBy("skill_name", "queue", "place", "crowd")
        .agg(
            expr("max(if(is_mentor, NULL, member_id)) AS seeker_id"),
            expr("max(if(is_mentor, member_id, NULL)) AS mentor_id"),
        )
        .filter("seeker_id IS NOT NULL AND mentor_id IS NOT NULL")
        .groupBy("seeker_id")
        .agg(expr("min(struct(crowd, mentor_id)) AS choice"))
        .groupBy("choice.mentor_id")
        .agg(expr("min(struct(choice.crowd, seeker_id)).seeker_id AS seeker_id"))
    )
