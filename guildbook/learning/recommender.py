"""Recommend skills that a member is likely to have, based on skill co-occurrence among other members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nth_value,
    row_number,
    struct,
    when,
)

from guildbook.learning.features import HOLDOUT_STRIDE, is_held_out
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import (
    top_per_key,
    with_row_number,
    with_row_number_per_key,
)
from guildbook.operators.profiles import join_skill_names
from guildbook.operators.skill_reports import (
    mine_frequent_itemsets,
    count_members_per_skill,
)
from guildbook.parallelism import get_shuffle_partitions, get_target_parallelism
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

# Smoothing term added to the denominator of rule confidence, to down-weight chance co-occurrences of rare skills.
_DOUBT = 10
# Fixed-point scale. Scores are summed as integers so that rankings do not depend on summation order.
_POINTS = 10**9
_DEEPENING = 8


def build_holdout_skill_sets(store: Store) -> DataFrame:
    """Return each stored member's ``skills``, with one skill masked for held-out members who have at least three.

    The recommender is evaluated by its recall of the masked skills.
    """
    member_skills = (
        join_skill_names(store.links, store.skills)
        .groupBy("member_id")
        .agg(
            expr(
                "sort_array(collect_set(struct(skill_id, skill_name))).skill_name AS skills"
            )
        )
        .join(store.members.select("member_id"), "member_id")
    )
    skill_index = expr(f"pmod(member_id DIV {HOLDOUT_STRIDE}, array_size(skills))")
    masked_index = when(
        is_held_out() & (array_size("skills") >= 3), skill_index
    ).otherwise(-1)
    return member_skills.select(
        "member_id",
        F.filter("skills", lambda _, index: index != masked_index).alias("skills"),
    )


def recommend_skills(sets: DataFrame, per_member: int = 5) -> DataFrame:
    """Return the top ``per_member`` new skills for each member in ``sets``, ranked by descending score.

    The model is a table of pairwise association rules. A rule's confidence is the fraction of members with the
    antecedent skill who also have the consequent. A candidate's score is the summed confidence of the rules from the
    member's skills to that candidate. Popularity breaks ties and fills any remaining slots.

    Scores are exact, but the threshold algorithm (Fagin, Lotem and Naor, PODS 2001) avoids scanning most rules. Only
    the top rules of each skill are summed, and the scan depth grows until the unscanned rules cannot move an unseen
    skill into the top k. The remaining rules are then looked up only for candidates that can still reach the top k.
    """
    sets = stage(sets)
    skills = stage(
        with_row_number(
            count_members_per_skill(sets), [desc("holders"), "skill_name"], "rank"
        )
    )
    rules = stage(
        with_row_number_per_key(
            _build_association_rules(sets, skills),
            "given",
            [desc("points"), "rank"],
            "depth",
        )
    )
    distinct_sets = stage(
        sets.groupBy("skills").agg(F.min("member_id").alias("set_id"))
    )
    set_skills = distinct_sets.select("set_id", explode("skills").alias("skill_name"))
    ranked = skew_aware_join(set_skills, skills, "skill_name", spread_by="set_id")
    encoded_sets = stage(
        ranked.groupBy("set_id").agg(collect_list("rank").alias("owned"))
    )

    final_candidates = []
    pending_sets = encoded_sets
    depth = 3 * per_member
    skill_count = skills.count()
    while not final_candidates or not pending_sets.isEmpty():
        candidates = stage(
            _generate_candidates(pending_sets, rules, depth, per_member, skill_count)
        )
        final_candidates.append(candidates.filter("is_settled"))
        pending_sets = stage(
            pending_sets.join(
                candidates.filter("NOT is_settled"), "set_id", "left_semi"
            )
        )
        depth *= _DEEPENING

    scored = _scored(union_all(final_candidates), encoded_sets, rules, skill_count)
    top_k = top_per_key(scored, ["set_id"], [desc("points"), "rank"], per_member)
    top_k_with_names = stage(
        skew_aware_join(stage(top_k), skills, "rank", spread_by="set_id")
    )
    members = skew_aware_join(sets, distinct_sets, "skills", spread_by="member_id")
    recommendations = skew_aware_join(
        members, top_k_with_names, "set_id", spread_by="member_id"
    )
    return recommendations.selectExpr(
        "member_id", "position", "skill_name", f"points / {_POINTS} AS score"
    )


def _build_association_rules(sets: DataFrame, skills: DataFrame) -> DataFrame:
    """Build rules with an antecedent rank (``given``), a consequent ``rank`` and a scaled confidence (``points``)."""
    (pairs,) = mine_frequent_itemsets(sets, skills, min_members=1, max_size=2)
    stack_expr = (
        "stack(2, skills[0], skills[1], skills[1], skills[0]) AS (held, skill_name)"
    )
    directed_pairs = pairs.selectExpr(stack_expr, "member_count")
    antecedents = skills.selectExpr("skill_name AS held", "holders", "rank AS given")
    joined = skew_aware_join(
        directed_pairs, antecedents, "held", spread_by="skill_name"
    )
    return skew_aware_join(
        joined,
        skills.drop("holders"),
        "skill_name",
        spread_by="given",
        keys=directed_pairs,
    ).selectExpr(
        "given",
        "rank",
        f"ceil(member_count / (holders + {_DOUBT}) * {_POINTS}) AS points",
    )


def _generate_candidates(
    sets: DataFrame, rules: DataFrame, depth: int, limit: int, skill_count: int
) -> DataFrame:
    """Generate candidates for each set's top ``limit`` from the first ``depth`` rules of each skill in the set.

    ``points`` is the partial score from those rules, and ``unread`` is an upper bound on what the rest can add.
    ``is_settled`` is true if no other skill can reach the top ``limit``; otherwise the set has a single row.
    """
    within_depth = col("depth") <= depth
    top_rules = (
        rules.filter(col("depth") <= depth + 1)
        .groupBy("given")
        .agg(
            collect_list(when(within_depth, struct("rank", "points"))).alias("read"),
            F.max(when(within_depth, 0).otherwise(col("points"))).alias("next_points"),
        )
    )
    set_skills = sets.select("set_id", explode("owned").alias("given"))
    set_rules = skew_aware_join(
        set_skills, stage(top_rules), "given", spread_by="set_id"
    )
    # Null points mark a skill that is already in the set. The most popular other skills are fallbacks with score 0.
    marker = "array_append(read, struct(given AS rank, bigint(NULL) AS points)) AS read"
    popular = f"slice(array_except(sequence(1L, least(size(owned) + {limit}, {skill_count})), owned), 1, {limit})"
    fallbacks = f"transform({popular}, rank -> named_struct('rank', rank, 'points', 0L)) AS read"
    rule_lists = set_rules.selectExpr("set_id", "next_points", marker).union(
        sets.selectExpr("set_id", "0L", fallbacks)
    )

    rank_window = Window.partitionBy("set_id").orderBy(
        "is_owned", desc("points"), "rank"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_score = nth_value(expr("IF(is_owned, 0, points)"), limit).over(full_window)
    return (
        rule_lists.repartition(
            max(get_target_parallelism(sets), get_shuffle_partitions(sets)), "set_id"
        )
        .select("set_id", "next_points", inline("read"))
        .groupBy("set_id", "rank")
        .agg(
            bool_or(isnull("points")).alias("is_owned"),
            F.sum("points").alias("points"),
            F.sum("next_points").alias("ruled_out"),
            F.sum(expr("IF(points IS NULL, next_points, 0)")).alias("own_next_points"),
        )
        .withColumn("unseen_points", F.sum("own_next_points").over(full_window))
        .withColumns(
            {
                "needed": coalesce(kth_score, lit(0)),
                "place": row_number().over(rank_window),
            }
        )
        .selectExpr(
            "*",
            "unseen_points - ruled_out AS unread",
            "unseen_points < greatest(needed, 1) AS is_settled",
        )
        .filter("NOT is_owned AND IF(is_settled, points + unread >= needed, place = 1)")
        .select("set_id", "rank", "points", "unread", "is_settled")
    )


def _scored(
    contenders: DataFrame, sets: DataFrame, rules: DataFrame, skill_count: int
) -> DataFrame:
    """Compute each candidate's exact score (``points``) using all rules."""
    partially_scored = contenders.filter("unread > 0").join(sets, "set_id")
    lookups = partially_scored.select("set_id", "rank", explode("owned").alias("given"))
    join_key = expr(f"given * {skill_count} + rank AS rule")
    matched = skew_aware_join(
        lookups.select("*", join_key),
        rules.select(join_key, "points"),
        "rule",
        spread_by="set_id",
    )
    exact_scores = matched.groupBy("set_id", "rank").agg(
        F.sum("points").alias("points")
    )
    return exact_scores.unionByName(
        contenders.filter("unread = 0").select(*exact_scores.columns)
    )
