"""Bio term extraction and the train/holdout split shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_extract_all

from guildbook.parallelism import ensure_min_partitions

HOLDOUT_STRIDE = 5

# Tokens exclude digits, which are mostly years and ids, but keep the symbols that distinguish C++ from C#.
_WORD = r"\p{L}[\p{L}\p{M}+#&]*"


def is_held_out() -> Column:
    """Flag every fifth member as holdout: scored but excluded from training, so that accuracy can be measured."""
    return col("member_id") % HOLDOUT_STRIDE == 0


def extract_bio_terms(members: DataFrame) -> DataFrame:
    """Return ``member_id``, ``held_out`` and ``terms``, the distinct unigrams and bigrams of the full bio."""
    tokens = regexp_extract_all(lower("bio_or_comment"), lit(_WORD), 0)
    bigrams_expr = (
        "transform(words, (word, place) -> concat_ws(' ', word, get(words, place + 1)))"
    )
    return (
        ensure_min_partitions(members.select("member_id", "bio_or_comment"))
        .select("member_id", is_held_out().alias("held_out"), tokens.alias("words"))
        .selectExpr(
            "member_id", "held_out", f"array_union(words, {bigrams_expr}) AS terms"
        )
    )
