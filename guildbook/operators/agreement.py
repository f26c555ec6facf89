"""Measure agreement between models on the same bios, to evaluate switching from one to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from guildbook import vocabulary
from guildbook.functions.text import fingerprint, normalize_skills
from guildbook.operators.replies import parse_replies, was_answered
from guildbook.parallelism import ensure_min_partitions
from guildbook.sources.scratch import stage

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]


def model_agreement(replies: DataFrame) -> DataFrame:
    """Compute agreement metrics for each model pair from their first valid answers to the ``bios`` both answered.

    ``same_persona`` counts matching personas and ``kappa`` is Cohen's kappa, null if the chance agreement is 1.
    ``skill_overlap`` is the mean Jaccard index of the skills, and ``confidence_gap`` the mean absolute difference.
    """
    answers = stage(_first_answers(replies))
    pairs = answers.toDF("bio_key", "model_a", "a").join(
        answers.toDF("bio_key", "model_b", "b"), "bio_key"
    )
    jaccard_expr = "try_divide(size(array_intersect(a.skills, b.skills)), size(array_union(a.skills, b.skills)))"
    confusion_matrix = stage(
        pairs.filter("model_a < model_b")
        .groupBy(
            *_MODEL_PAIR_COLUMNS,
            col("a.persona").alias("persona_a"),
            col("b.persona").alias("persona_b"),
        )
        .agg(
            count("*").alias("bios"),
            expr(f"sum(coalesce({jaccard_expr}, 1)) AS overlap"),
            expr("sum(abs(a.confidence_score - b.confidence_score)) AS gap"),
        )
    )
    chance_agreement = (
        confusion_matrix.selectExpr(
            *_MODEL_PAIR_COLUMNS,
            "stack(2, persona_a, bios, 0L, persona_b, 0L, bios) AS (persona, by_a, by_b)",
        )
        .groupBy(*_MODEL_PAIR_COLUMNS, "persona")
        .agg(expr("double(sum(by_a)) * sum(by_b) AS product"))
        .groupBy(*_MODEL_PAIR_COLUMNS)
        .agg(F.sum("product").alias("by_chance"))
    )
    totals = confusion_matrix.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("bios", "overlap", "gap")),
        expr("sum(IF(persona_a = persona_b, bios, 0)) AS same_persona"),
    )
    return totals.join(chance_agreement, _MODEL_PAIR_COLUMNS).selectExpr(
        *_MODEL_PAIR_COLUMNS,
        "bios",
        "same_persona",
        "try_divide(double(bios) * same_persona - by_chance, double(bios) * bios - by_chance) AS kappa",
        "overlap / bios AS skill_overlap",
        "gap / bios AS confidence_gap",
    )


def _first_answers(replies: DataFrame) -> DataFrame:
    """Keep the first valid ``answer`` per bio and model, so frequently requested bios do not skew the self-join."""
    calls = ensure_min_partitions(replies.filter(was_answered())).select(
        fingerprint(col("bio_text")).alias("bio_key"),
        "model_name",
        "reply_id",
        "http_status",
        "reply_text",
    )
    answer = struct(
        "reply_id",
        "persona",
        "confidence_score",
        normalize_skills(col("skills")).alias("skills"),
    )
    valid_replies = parse_replies(calls).filter(col("outcome") == vocabulary.OK)
    return valid_replies.groupBy("bio_key", "model_name").agg(
        F.min(answer).alias("answer")
    )
