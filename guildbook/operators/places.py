"""Find members who mention a location using a trigram index instead of scanning every bio.

The inverted index maps each trigram to the members whose bio or name contains it. A match must contain all of the
location's trigrams, so only those candidates are read and checked. Members written after the index
was built are always candidates, so results remain exact even when the index is stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from guildbook.functions import filters
from guildbook.operators.joins import prefilter_by_keys, push_down_key_filter
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store
from guildbook.sources.tables import MEMBERS, Table

PLACE_TRIGRAMS = Table("place_trigrams", {"trigram": "string", "member_id": "bigint"})
# Key in ``Store.marks`` that lists the member folders covered by the index.
INDEXED_FOLDERS = "place_trigram_folders"


def build_trigram_postings(members: DataFrame) -> DataFrame:
    """Build the ``PLACE_TRIGRAMS`` rows for the given members."""
    trigrams = array_union(
        *(_trigrams(col(name)) for name in filters.LOCATION_SEARCH_COLUMNS)
    )
    return members.select(explode(trigrams).alias("trigram"), "member_id")


def find_place_candidates(store: Store, location: str) -> DataFrame | None:
    """Return each ``member_id`` that may match ``location``, or None if there is no index or no usable trigram."""
    if INDEXED_FOLDERS not in store.marks:
        return None
    (query_trigrams,) = (
        store.spark.range(1, numPartitions=1).select(_trigrams(lit(location))).first()
    )
    if not (
        required := {
            trigram for trigram in query_trigrams if not {"%", "_"} & set(trigram)
        }
    ):
        return None
    match_counts = (
        store.read(PLACE_TRIGRAMS)
        .filter(col("trigram").isin(sorted(required)))
        .groupBy("member_id")
        .count()
    )
    unindexed = store.read_except(MEMBERS, set(store.marks[INDEXED_FOLDERS])).select(
        "member_id"
    )
    candidates = (
        match_counts.filter(col("count") == len(required))
        .select("member_id")
        .union(unindexed)
        .distinct()
    )
    return stage(candidates.withColumn("is_candidate", lit(True)))


def find_members_by_place(store: Store, location: str) -> DataFrame:
    """Return members whose bio or name contains ``location``, ignoring case, with ``%`` and ``_`` as wildcards."""
    members = store.members
    is_match = filters.matches_location(filters.build_location_pattern(lit(location)))
    candidates = find_place_candidates(store, location)
    if candidates is None:
        return members.filter(is_match)
    prefiltered = prefilter_by_keys(
        push_down_key_filter(members, candidates, "member_id"), candidates, "member_id"
    )
    # Reference both sides so the predicate runs after the key match; Spark would push a plain filter below the join.
    join_condition = (col("member_id") == col("candidate")) & is_match.eqNullSafe(
        col("is_candidate")
    )
    return prefiltered.join(
        candidates.withColumnRenamed("member_id", "candidate"),
        join_condition,
        "left_semi",
    )


def _trigrams(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit("(?s)(?=(...))."), 1)
