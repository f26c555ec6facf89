"""Find duplicate members stored under different spellings of the same name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    length,
    octet_length,
    pandas_udf,
    regexp_replace,
    sort_array,
    when,
)

from guildbook.functions.text import words
from guildbook.operators.joins import skew_aware_join
from guildbook.sources.scratch import stage


def match_key(name: Column) -> Column:
    """Build a match key from a name's sorted words, ignoring case, accents and punctuation."""

    # Spark has no built-in Unicode decomposition, so non-ASCII names go through a pandas UDF.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    decomposed = coalesce(
        decompose(when(octet_length(name) > length(name), name)), name
    )
    return array_join(sort_array(words(regexp_replace(decomposed, r"\p{M}", ""))), " ")


def find_duplicate_groups(members: DataFrame) -> DataFrame:
    """Return members that share a non-empty match key, with each group's size and lowest member ID."""
    keyed = stage(
        members.select(
            "member_id", "member_name", match_key(col("member_name")).alias("match_key")
        )
    )
    groups = (
        keyed.where("match_key != ''")
        .groupBy("match_key")
        .agg(
            count("*").alias("group_size"), F.min("member_id").alias("first_member_id")
        )
        .where("group_size > 1")
    )
    duplicates = skew_aware_join(keyed, groups, "match_key", spread_by="member_id")
    return duplicates.select(
        "member_id", "member_name", "match_key", "group_size", "first_member_id"
    )
