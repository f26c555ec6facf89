"""Tag bios with skills by dictionary matching, without calling a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
)

from guildbook.functions.text import LETTER_OR_DIGIT
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.profiles import join_skill_names
from guildbook.parallelism import ensure_min_partitions
from guildbook.sources.store import Store


def _split_into_segments(text: Column) -> Column:
    """Split the text after every non-alphanumeric character; a space is appended to terminate the last word."""
    return regexp_extract_all(
        concat(text, lit(" ")), lit(f"(?s){LETTER_OR_DIGIT}*+."), 0
    )


def _drop_last_character(text: Column) -> Column:
    return left(text, length(text) - 1)


def find_skill_mentions(members: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one row per occurrence of a skill name in a lowercased bio, with no letter or digit on either side.

    A match is an n-gram of whole segments without its last character. Each word of a bio is therefore
    joined to the segment counts of the names that start with it, and the n-grams of those lengths are joined
    to the names. The cost scales with the text and the matches, not with the size of the dictionary.
    """
    skill_names = skills.filter("skill_name != ''").select("skill_name")
    skill_segments = skill_names.select(
        _split_into_segments(col("skill_name")).alias("segments")
    )
    lengths_by_first_word = skill_segments.groupBy(
        _drop_last_character(col("segments")[0]).alias("word")
    ).agg(collect_set(array_size("segments")).alias("lengths"))
    max_segments = skill_segments.agg(F.max(array_size("segments"))).scalar()
    bio_tokens = (
        ensure_min_partitions(members.select("member_id", "bio_or_comment"))
        .select(
            "member_id", _split_into_segments(lower("bio_or_comment")).alias("segments")
        )
        # With a non-outer explode, Spark infers a filter on the array, which would tokenize every bio again.
        .select("*", posexplode_outer("segments").alias("place", "segment"))
        .select(
            "member_id",
            _drop_last_character(col("segment")).alias("word"),
            F.slice("segments", col("place") + 1, max_segments).alias("ahead"),
        )
    )
    ngram = _drop_last_character(expr("array_join(slice(ahead, 1, length), '')"))
    candidate_ngrams = (
        skew_aware_join(
            bio_tokens, lengths_by_first_word, "word", spread_by="member_id"
        )
        .withColumn("length", explode("lengths"))
        .select("member_id", ngram.alias("skill_name"))
    )
    return skew_aware_join(
        candidate_ngrams, skill_names, "skill_name", "left_semi", spread_by="member_id"
    )


def tag_members(store: Store) -> DataFrame:
    """Return one row per member and skill mentioned in their bio; ``linked`` is false if enrichment missed it."""
    mentions = find_skill_mentions(store.members, store.skills).selectExpr(
        "member_id", "skill_name", "false AS is_link"
    )
    links = join_skill_names(store.links, store.skills).selectExpr(
        "member_id", "skill_name", "true AS is_link"
    )
    return (
        mentions.union(links)
        .groupBy("member_id", "skill_name")
        .agg(
            bool_or("is_link").alias("linked"), bool_and("is_link").alias("only_linked")
        )
        .filter("NOT only_linked")
        .drop("only_linked")
    )
