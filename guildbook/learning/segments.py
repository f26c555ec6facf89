"""Cluster members by skill similarity, as a starting point for study circles.

Implements k-means on sparse vectors. Centroids are stored as a table with one row per skill, so the number of skills
is unbounded. Sums use decimals and integers so that assignments do not depend on summation order.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from guildbook.operators.joins import skew_aware_join
from guildbook.operators.profiles import stored_skill_sets
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

_SEED_CANDIDATES_PER_SEGMENT = 50
_FIXED_POINT_SCALE = 2**48


def segment_members(
    store: Store, segments: int = 10, seed: int = 1, min_stable_ratio: float = 0.96
) -> DataFrame:
    """Assign each member with skills to a ``segment`` and return the squared ``distance`` to its centroid.

    Each member is a unit vector with equal weight on each of their skills. Identical skill sets are
    deduplicated and weighted by member count. Iteration stops once no segment is empty and at least
    ``min_stable_ratio`` of the members are already assigned to their nearest centroid.
    """
    members = stage(stored_skill_sets(store))
    sets = stage(
        members.groupBy("skills").agg(
            F.min("member_id").alias("set_id"), count("*").alias("members")
        )
    )
    seed_ids = _select_seed_sets(sets, segments, seed)
    segments = max(len(seed_ids), 1)
    seed_distances = _compute_centroid_distances(
        sets.withColumn("segment", _segment_of(seed_ids, range(segments))), segments
    )
    distances = _compute_centroid_distances(
        _reassign_segments(seed_distances, deserted=[]), segments
    )
    stable_count_expr = expr("sum(IF(segment = nearest, members, 0)) AS staying")
    while True:
        stats = (
            distances.groupBy("nearest")
            .agg(F.sum("members").alias("members"), stable_count_expr)
            .collect()
        )
        stable_counts = [row.staying for row in stats if row.staying]
        if len(stable_counts) == len(seed_ids) and sum(
            stable_counts
        ) >= min_stable_ratio * sum(row.members for row in stats):
            break
        empty_segments = sorted(set(range(segments)) - {row.nearest for row in stats})
        distances = _compute_centroid_distances(
            _reassign_segments(distances, empty_segments), segments
        )
    return skew_aware_join(
        members, distances, "skills", spread_by="member_id"
    ).selectExpr(
        "member_id",
        "bigint(size(skills)) AS skill_count",
        "segment",
        "greatest(0D, distances[segment]) AS distance",
    )


def _select_seed_sets(sets: DataFrame, segments: int, seed: int) -> list[int]:
    """Greedily select seed set ids from a weighted sample, maximising total cosine similarity to the nearest seed."""
    sample_key = -log(
        (pmod(xxhash64(lit(seed), "skills"), lit(_FIXED_POINT_SCALE)) + 1)
        / _FIXED_POINT_SCALE
    ) / col("members")
    candidates = sets.orderBy(sample_key, "set_id").take(
        _SEED_CANDIDATES_PER_SEGMENT * segments
    )
    skill_sets = [set(row.skills) for row in candidates]
    similarities = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in skill_sets]
            for a in skill_sets
        ]
    )
    selected = []
    while len(selected) < min(segments, len(candidates)):
        coverage = np.maximum(
            similarities, similarities[selected].max(axis=0, initial=0)
        ).sum(axis=1)
        coverage[selected] = -1
        selected.append(int(coverage.argmax()))
    return [candidates[index].set_id for index in selected]


def _segment_of(set_ids: list[int], segments: range | list[int]) -> Column:
    """Build a column that maps each of ``set_ids`` to the matching entry of ``segments``, and other sets to null."""
    cases = (
        when(col("set_id") == set_id, segment)
        for set_id, segment in zip(set_ids, segments)
    )
    return coalesce(*cases, lit(None).cast("int"))


def _compute_centroid_distances(assignments: DataFrame, segments: int) -> DataFrame:
    """Add each set's squared ``distances`` to all centroids and its ``nearest`` segment. Ties keep the current segment.

    For a unit vector x and centroid c, the squared distance is 1 - 2 * dot(x, c) + |c|^2, so only the set's own skills
    need to be joined.
    """
    assignments = assignments.select("set_id", "skills", "members", "segment")
    segment_ids = range(segments)
    sizes = dict(assignments.groupBy("segment").agg(F.sum("members")).collect())
    weight_expr = "CAST(members / sqrt(size(skills)) AS DECIMAL(28, 14)) AS weight"
    set_skills = assignments.selectExpr(
        "set_id", "segment", weight_expr, "explode(skills) AS name"
    )
    mean_sql = "coalesce(double(sum(weight) FILTER (WHERE segment = {0})) / {1}, 0) AS mean_{0}"
    centroids = stage(
        set_skills.groupBy("name").agg(
            *(expr(mean_sql.format(i, sizes.get(i, 1))) for i in segment_ids)
        )
    )
    squared_norm_exprs = (
        f"coalesce(sum(bigint(pow(mean_{i}, 2) * {_FIXED_POINT_SCALE})), 0)"
        for i in segment_ids
    )
    squared_norms = centroids.selectExpr(*squared_norm_exprs).first()

    sum_exprs = (
        expr(f"sum(bigint(mean_{i} * {_FIXED_POINT_SCALE})) AS sum_{i}")
        for i in segment_ids
    )
    dot_products = (
        skew_aware_join(set_skills, centroids, "name", spread_by="set_id")
        .groupBy("set_id")
        .agg(*sum_exprs)
    )
    distances_sql = ", ".join(
        f"1 + ({squared_norms[i]} - 2 * sum_{i} / sqrt(size(skills))) / {_FIXED_POINT_SCALE}"
        for i in segment_ids
    )
    is_stable = "distances[segment] <= array_min(distances) + 1e-12"
    return stage(
        assignments.join(dot_products, "set_id")
        .selectExpr(*assignments.columns, f"array({distances_sql}) AS distances")
        .selectExpr(
            "*",
            f"IF({is_stable}, segment, int(array_position(distances, array_min(distances))) - 1) AS nearest",
        )
    )


def _reassign_segments(distances: DataFrame, deserted: list[int]) -> DataFrame:
    """Assign each set to its nearest centroid, reseeding the empty segments in ``deserted`` with the farthest sets."""
    farthest_first = distances.orderBy(desc(array_min("distances")), "set_id").select(
        "set_id"
    )
    outliers = farthest_first.take(len(deserted)) if deserted else []
    return distances.withColumn(
        "segment",
        coalesce(_segment_of([row.set_id for row in outliers], deserted), "nearest"),
    )
