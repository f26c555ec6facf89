"""Skill dictionary cleanup: cluster spelling variants and suggest categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length, min_by

from guildbook.functions.text import fingerprint
from guildbook.operators.components import with_component
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import with_row_number
from guildbook.operators.profiles import stored_skill_sets
from guildbook.operators.replies import reply_skills
from guildbook.parallelism import get_target_parallelism
from guildbook.sources.scratch import checkpoint, stage
from guildbook.sources.store import Store

_CATEGORIES_PER_PAGE = 16
_TIE_TOLERANCE = 1e-9


def cluster_spellings(
    store: Store, replies: DataFrame, min_length: int = 6
) -> DataFrame:
    """Cluster the skill names in the dictionary and replies into connected components at edit distance 1.

    The most used name in a cluster is its canonical name. Names shorter than ``min_length`` remain
    singletons, since one edit turns them into different words.
    """
    link_counts = store.links.groupBy("skill_id").count()
    usage_counts = (
        store.skills.join(link_counts, "skill_id", "left")
        .selectExpr("skill_name", "coalesce(count, 0) AS uses")
        .union(reply_skills(replies).selectExpr("skill_name", "1L"))
        .groupBy("skill_name")
        .agg(F.sum("uses").alias("uses"))
    )
    nodes = with_row_number(usage_counts, [desc("uses"), "skill_name"], "node")
    clustered = stage(
        with_component(
            nodes,
            _build_single_edit_edges(nodes.filter(length("skill_name") >= min_length)),
        )
    )
    clusters = clustered.groupBy("component").agg(
        min_by("skill_name", "node").alias("canonical_name"),
        count("*").alias("cluster_size"),
    )
    labeled_nodes = skew_aware_join(clustered, clusters, "component", spread_by="node")
    return labeled_nodes.select("skill_name", "uses", "canonical_name", "cluster_size")


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without pairwise comparison.

    Names that differ by a substitution are equal once that position is deleted, and each is linked to the
    lowest node id in the group. When names differ by an insertion, the shorter is a deletion variant of the longer.
    """
    deletion_variant = expr(
        "concat(left(skill_name, place - 1), substr(skill_name, place + 1))"
    )
    deletions = nodes.withColumn(
        "place", expr("explode(sequence(1, length(skill_name)))")
    ).select(
        col("node").alias("a"), "place", fingerprint(deletion_variant).alias("rest")
    )
    # Names in a window partition differ in a single character, so its size is bounded by the alphabet size.
    substitution_edges = deletions.select(
        "a", F.min("a").over(Window.partitionBy("rest", "place")).alias("b")
    )
    name_fingerprints = nodes.select(
        col("node").alias("b"), fingerprint(col("skill_name")).alias("rest")
    )
    return substitution_edges.union(
        deletions.join(name_fingerprints, "rest").select("a", "b")
    )


def suggest_categories(store: Store, num_iterations: int = 10) -> DataFrame:
    """Suggest a category for every uncategorized skill, by label propagation over the member-skill graph.

    A categorized skill always scores 1 for its own category. In each iteration every member takes the mean
    scores of their skills, and every uncategorized skill then takes the mean scores of its members.
    """
    categorized_skills = store.skills.filter("category IS NOT NULL").select(
        "skill_name", "category"
    )
    uncategorized_skills = store.skills.filter("category IS NULL").select("skill_name")
    scores = _propagate_labels(
        stored_skill_sets(store), categorized_skills, num_iterations
    ).filter("score > 0")
    suggestions = (
        scores.withColumn("best", F.max("score").over(Window.partitionBy("skill_name")))
        .filter(col("best") - col("score") <= col("best") * _TIE_TOLERANCE)
        .groupBy("skill_name")
        .agg(
            F.min("category").alias("suggested_category"), F.max("score").alias("score")
        )
    )
    return uncategorized_skills.join(suggestions, "skill_name", "left").fillna(
        0.0, ["score"]
    )


def _propagate_labels(
    member_sets: DataFrame, categorized_skills: DataFrame, num_iterations: int
) -> DataFrame:
    """Run label propagation and return ``skill_name, category, score``.

    Categories are batched into *pages*, with one score column per category in the page. The edges stay cached
    and partitioned by skill set, so an iteration shuffles only the partial sums of each skill.
    """
    categories = with_row_number(
        categorized_skills.select("category").distinct(),
        ["category"],
        "number",
        first=0,
    )
    num_categories = max(categories.count(), 1)
    page_size = min(num_categories, _CATEGORIES_PER_PAGE)
    score_columns = [f"score_{slot}" for slot in range(page_size)]
    one_hot_exprs = (
        f"double(pmod(number, {page_size}) = {slot}) AS {name}"
        for slot, name in enumerate(score_columns)
    )
    key_expr = f"struct(skill_name, number DIV {page_size} AS page) AS key"
    scores = seeds = stage(
        categorized_skills.join(categories, "category").selectExpr(
            key_expr, *one_hot_exprs
        )
    )

    distinct_sets = member_sets.groupBy("skills").agg(
        F.min("member_id").alias("set_id"), count("*").alias("members")
    )
    distinct_sets = checkpoint(distinct_sets)
    edges = (
        _build_weighted_edges(distinct_sets, categorized_skills)
        .selectExpr(
            "*", f"explode(sequence(0L, {(num_categories - 1) // page_size})) AS page"
        )
        .selectExpr("set_id", "page", "struct(skill_name, page) AS key", "weight")
        .repartition(get_target_parallelism(distinct_sets), "set_id")
        .persist()
    )
    contribution_exprs = [
        f"weight * sum({name}) OVER (PARTITION BY set_id, page) AS {name}"
        for name in score_columns
    ]
    score_sums = [F.sum(name).alias(name) for name in score_columns]
    try:
        for _ in range(num_iterations):
            contributions = skew_aware_join(
                edges, scores, "key", "left", spread_by="set_id"
            ).selectExpr("key", "weight", *contribution_exprs)
            scores = seeds.union(
                stage(
                    contributions.filter("weight IS NOT NULL")
                    .groupBy("key")
                    .agg(*score_sums)
                )
            )
    finally:
        edges.unpersist()
    unpivoted_scores = scores.selectExpr(
        "key.*", f"posexplode(array({', '.join(score_columns)})) AS (slot, score)"
    )
    unpivoted_scores = unpivoted_scores.selectExpr(
        "skill_name", f"page * {page_size} + slot AS number", "score"
    )
    return skew_aware_join(
        unpivoted_scores, categories, "number", spread_by="skill_name"
    ).drop("number")


def _build_weighted_edges(
    distinct_sets: DataFrame, categorized_skills: DataFrame
) -> DataFrame:
    """Build one edge per distinct set and skill. ``weight`` combines both averaging steps and is null for categorized skills."""
    edges = distinct_sets.selectExpr("*", "explode(skills) AS skill_name")
    member_counts = (
        edges.groupBy("skill_name")
        .agg(F.sum("members").alias("holders"))
        .join(categorized_skills, "skill_name", "left_anti")
    )
    return skew_aware_join(
        edges, stage(member_counts), "skill_name", "left", spread_by="set_id"
    ).selectExpr(
        "set_id", "skill_name", "members / array_size(skills) / holders AS weight"
    )
