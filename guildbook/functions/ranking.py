"""Scoring for mentor rankings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when


@dataclass(frozen=True)
class ScoreWeights:
    """Recency decay and skill breadth parameters for the ranking score."""

    decay_days: float = 365.0
    recency_floor: float = 0.1
    recency_without_date: float = 0.5
    breadth_base: float = 0.5
    breadth_per_skill: float = 0.1


def ranking_score(
    confidence: Column,
    inactive_days: Column,
    skill_count: Column,
    weights: ScoreWeights = ScoreWeights(),
) -> Column:
    """Return the product of confidence, recency and skill breadth. Recency exceeds 1 for a future date."""
    decayed = greatest(
        lit(weights.recency_floor), 1.0 - inactive_days / weights.decay_days
    )
    recency = when(inactive_days.isNull(), weights.recency_without_date).otherwise(
        decayed
    )
    breadth = least(
        lit(1.0), weights.breadth_base + weights.breadth_per_skill * skill_count
    )
    return confidence * recency * breadth
