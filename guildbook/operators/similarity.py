"""Approximate nearest neighbor search over mentors' skill sets, by Jaccard similarity.

For a given intersection, the smallest sets have the highest similarity. Skill combinations are therefore
used as blocking keys, and a mentor is compared only with the few smallest sets in each of their blocks.
As in MinHash, the keys are prefixes of the mentor's skills under random permutations, which similar
mentors are likely to share. Each permutation costs two rows per member skill, regardless of set size
or block size.

A sample of a few hundred mentors, the *probes*, is also compared with everyone who shares a skill with them.
This ground truth is used to estimate search quality, and permutations are added until the target is met.
"""

import math
from itertools import count
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import top_per_key
from guildbook.operators.search import score_mentors
from guildbook.parallelism import get_shuffle_partitions, ensure_min_partitions
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

_STANDARD_ERRORS = 4


def find_similar_mentors(
    store: Store, neighbors_per_mentor: int = 5, quality: float = 0.9
) -> DataFrame:
    """Run ``find_nearest_neighbors`` on the current mentors who have at least one skill."""
    skill_sets = (
        score_mentors(store)
        .filter("array_size(skills) > 0")
        .select("member_id", "skills")
    )
    return find_nearest_neighbors(skill_sets, neighbors_per_mentor, quality)


def find_nearest_neighbors(
    skill_sets: DataFrame, limit: int, quality: float, probes: int = 256
) -> DataFrame:
    """Return up to ``limit`` neighbors for each ``member_id``, with the exact ``similarity`` of their ``skills``.

    The similarities sum to at least ``quality`` times the optimal sum, as estimated on a sample of ``probes``
    members with a margin of four standard errors. The sampled members get their exact nearest neighbors.
    """
    members = stage(
        skill_sets.selectExpr(
            "member_id",
            "sort_array(transform(skills, name -> xxhash64(name))) AS skills",
        )
    )
    probe_members = stage(
        _drop_isolated_members(members).orderBy(xxhash64("member_id")).limit(probes)
    )
    exact_neighbors = stage(_find_exact_neighbors(probe_members, members, limit))
    if probe_members.count() < probes:
        return exact_neighbors

    exact_sums = _collect_similarity_sums(exact_neighbors)
    previous_pairs = []
    for iteration in count(1):
        blocking_keys = stage(
            _build_blocking_keys(
                members, orders=range(2**iteration, 2 ** (iteration + 1))
            )
        )
        neighbors = stage(
            _rank_candidate_pairs(
                union_all(
                    [*previous_pairs, _generate_candidate_pairs(blocking_keys, limit)]
                ),
                members,
                limit,
            )
        )
        previous_pairs = [neighbors.select("member_id", "other_id")]
        if _meets_quality_target(
            _collect_similarity_sums(
                neighbors.join(probe_members, "member_id", "left_semi")
            ),
            exact_sums,
            quality,
        ):
            return neighbors.join(probe_members, "member_id", "left_anti").unionByName(
                exact_neighbors
            )


def _meets_quality_target(
    approx_sums: dict[int, float], exact_sums: dict[int, float], quality: float
) -> bool:
    """Check that the lower confidence bound on the probes' approximate-to-exact similarity ratio reaches ``quality``."""
    ratio = sum(approx_sums.values()) / sum(exact_sums.values())
    residual_stddev = pstdev(
        approx_sums.get(member_id, 0) - ratio * exact_sum
        for member_id, exact_sum in exact_sums.items()
    )
    standard_error = (
        residual_stddev / fmean(exact_sums.values()) / math.sqrt(len(exact_sums))
    )
    return ratio - _STANDARD_ERRORS * standard_error >= quality - 1e-9


def _drop_isolated_members(members: DataFrame) -> DataFrame:
    """Drop members who share no skill with anyone. They have no neighbors and would be useless as probes."""
    member_skills = members.select("member_id", explode("skills").alias("skill"))
    shared_skills = stage(member_skills.groupBy("skill").count().filter("count > 1"))
    return members.join(
        skew_aware_join(
            member_skills, shared_skills, "skill", "left_semi", spread_by="member_id"
        ),
        "member_id",
        "left_semi",
    )


def _build_blocking_keys(members: DataFrame, orders: range) -> DataFrame:
    """Hash each member's single skills and all prefixes, up to the full set, of each permutation seeded by ``orders``."""
    permuted_skills = "sort_array(transform(skills, skill -> (xxhash64(draw, skill) AS rank, skill AS skill))).skill"
    prefix_hashes = f"aggregate({permuted_skills}, array(0L), (so_far, skill) -> array_prepend(so_far, so_far[0] ^ skill))"
    return (
        ensure_min_partitions(members)
        .withColumn("draw", explode(sequence(lit(orders.start), lit(orders.stop - 1))))
        .selectExpr(
            "member_id",
            "size(skills) AS size",
            f"explode(skills || array_remove({prefix_hashes}, 0L)) AS combination",
        )
        .distinct()
    )


def _generate_candidate_pairs(blocking_keys: DataFrame, limit: int) -> DataFrame:
    """Pair each member with the smallest sets in each block: ``limit + 1`` of them, as one may be the member's own."""
    smallest_sets = top_per_key(
        blocking_keys,
        ["combination"],
        ["size", xxhash64("combination", "member_id")],
        limit + 1,
    )
    block_candidates = smallest_sets.groupBy("combination").agg(
        collect_list("member_id").alias("leaders")
    )
    member_candidates = skew_aware_join(
        blocking_keys,
        stage(block_candidates.filter("size(leaders) > 1")),
        "combination",
        spread_by="member_id",
    )
    return member_candidates.selectExpr(
        "member_id", "explode(array_remove(leaders, member_id)) AS other_id"
    )


def _rank_candidate_pairs(
    pairs: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Compute the exact similarity of each distinct pair and keep the top ``limit`` per member."""
    pairs = stage(
        pairs.repartition(get_shuffle_partitions(pairs), "member_id").distinct()
    )
    pairs_with_other_skills = skew_aware_join(
        pairs,
        members.toDF("other_id", "other_skills"),
        "other_id",
        spread_by="member_id",
    )
    overlaps = skew_aware_join(
        pairs_with_other_skills, members, "member_id", spread_by="other_id", keys=pairs
    ).selectExpr(
        "member_id",
        "other_id",
        "size(array_intersect(skills, other_skills)) AS shared",
        "size(skills) + size(other_skills) AS sizes",
    )
    return _top_k_by_similarity(overlaps, limit)


def _find_exact_neighbors(
    probe_members: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Find the exact nearest neighbors of a small sample of members, in one pass over all members' skills."""
    probe_skills = stage(
        probe_members.selectExpr(
            "member_id", "size(skills) AS size", "explode(skills) AS skill"
        )
    )
    member_skills = ensure_min_partitions(members).selectExpr(
        "member_id AS other_id",
        "size(skills) AS other_size",
        "explode(skills) AS skill",
    )
    skill_matches = skew_aware_join(
        member_skills, probe_skills, "skill", spread_by="other_id"
    ).filter("member_id != other_id")
    pairs = skill_matches.groupBy(
        "member_id", "other_id", expr("size + other_size AS sizes")
    )
    return _top_k_by_similarity(pairs.agg(F.count("*").alias("shared")), limit)


def _top_k_by_similarity(pairs: DataFrame, limit: int) -> DataFrame:
    scored_pairs = pairs.selectExpr(
        "member_id", "other_id", "shared / (sizes - shared) AS similarity"
    )
    return top_per_key(
        scored_pairs, ["member_id"], [desc("similarity"), "other_id"], limit
    )


def _collect_similarity_sums(probe_neighbors: DataFrame) -> dict[int, float]:
    return dict(probe_neighbors.groupBy("member_id").agg(F.sum("similarity")).collect())
