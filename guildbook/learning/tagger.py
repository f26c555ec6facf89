"""Train a tagger on earlier enrichments to predict the most common skills from the terms in a bio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    transform,
)

from guildbook.learning.features import extract_bio_terms
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.profiles import skill_sets
from guildbook.sources.scratch import checkpoint, stage
from guildbook.sources.store import Store

# Pseudo-count of negative examples per term, so that a rare term cannot reach the precision threshold by chance.
_PRECISION_SMOOTHING = 4


def train_skill_tagger(
    store: Store, targets: int = 20, min_precision: float = 0.6
) -> DataFrame:
    """Return, per member and target skill, whether the skill is linked (``label``) and ``predicted`` from the bio.

    A unigram or bigram is predictive of a skill if its smoothed precision on the training members is at
    least ``min_precision``. A skill is predicted if the bio contains any of its predictive terms. All
    targets are trained in a single aggregation.
    """
    examples = checkpoint(
        extract_bio_terms(store.members).join(
            skill_sets(store.links, store.skills), "member_id", "left"
        )
    )
    training = examples.filter("skills IS NOT NULL AND NOT held_out")
    skill_counts = (
        training.selectExpr("explode(skills) AS name")
        .groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
    )
    target_skills = lit([row.name for row in skill_counts.take(targets)]).cast(
        "array<string>"
    )

    predictive_terms = stage(
        training.select(
            "terms",
            transform(target_skills, lambda name: array_contains("skills", name)).alias(
                "has"
            ),
        )
        .selectExpr("explode(terms) AS term", "has")
        .groupBy("term")
        .agg(
            count("*").alias("users"),
            expr(
                f"array({', '.join(f'count_if(get(has, {i}))' for i in range(targets))}) AS hits"
            ),
        )
        .withColumn("needed", (col("users") + _PRECISION_SMOOTHING) * min_precision)
        .filter("array_max(hits) >= needed")
        .select(
            "term",
            F.filter(target_skills, lambda _, i: get("hits", i) >= col("needed")).alias(
                "signals"
            ),
        )
    )
    predictions = (
        skew_aware_join(
            examples.selectExpr("member_id", "explode(terms) AS term"),
            predictive_terms,
            "term",
            spread_by="member_id",
        )
        .selectExpr("member_id", "explode(signals) AS name")
        .groupBy("member_id")
        .agg(collect_set("name").alias("suggested"))
    )
    return (
        examples.join(predictions, "member_id", "left")
        .withColumn("skill_name", explode(target_skills))
        .selectExpr(
            "member_id",
            "skill_name",
            "held_out",
            "array_contains(skills, skill_name) AS label",
            "coalesce(array_contains(suggested, skill_name), false) AS predicted",
        )
    )
