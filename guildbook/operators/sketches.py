"""Approximate aggregations using mergeable sketches: fixed memory per group, and no shuffle of the raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from guildbook.functions.dates import utc_month
from guildbook.operators.replies import reply_skills
from guildbook.sources.store import Store

_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_SKILLS = 1_000_000


def skill_reach(store: Store) -> DataFrame:
    """Return exact link counts and approximate distinct members per skill, for each month and for the period ``all``.

    The all-time estimate merges the monthly HyperLogLog sketches. Its standard error is below 1%.
    """
    monthly_sketches = store.links.groupBy(
        "skill_id", utc_month(col("created_at")).alias("month")
    ).agg(
        count("*").alias("links"),
        hll_sketch_agg("member_id", _HLL_BITS).alias("members"),
    )
    return (
        monthly_sketches.join(store.skills, "skill_id")
        .withColumn(
            "period",
            expr(
                "explode(array(substring_index(CAST(month AS STRING), '-', 2), 'all'))"
            ),
        )
        .groupBy("skill_name", "period")
        .agg(
            F.sum("links").alias("links"),
            hll_sketch_estimate(hll_union_agg("members")).alias("estimate"),
        )
        .selectExpr(
            "skill_name", "period", "links", "least(estimate, links) AS approx_members"
        )
    )


def confidence_quantiles(
    store: Store, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Return approximate confidence percentiles for each current persona, with a rank error of at most 0.01%."""
    quantiles = percentile_approx(
        "confidence_score",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        store.flagged_personas.groupBy("persona_type")
        .agg(count("*").alias("row_count"), quantiles.alias("confidence"))
        .withColumn("percent", lit(list(percentiles)))
        .selectExpr(
            "persona_type", "row_count", "inline(arrays_zip(percent, confidence))"
        )
        .select("persona_type", "percent", "row_count", "confidence")
    )


def frequent_reply_skills(replies: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find the skills with at least ``min_share`` of a model's skill mentions, using a frequent-items sketch.

    The sketch is sized to keep the estimation error below an eighth of ``min_share``. The default therefore
    returns every skill with a share of at least 1% and none below 0.5%.
    """
    if not 32 / _MAX_TRACKED_SKILLS <= min_share <= 1:
        raise ValueError(
            f"A sketch finds shares from {32 / _MAX_TRACKED_SKILLS:g} to 1; count smaller ones exactly"
        )
    num_candidates = int(2 / min_share)
    max_items_tracked = int(32 / min_share)
    return (
        reply_skills(replies)
        .groupBy("model_name")
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k(skill_name, {num_candidates}, {max_items_tracked}) AS top"
            ),
        )
        .selectExpr(
            "model_name", "inline(top) AS (skill_name, approx_replies)", "total"
        )
        .filter(col("approx_replies") >= col("total") * min_share)
    )
