"""Look up members by name or activity date, with their full classification history and its lineage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct

from guildbook.functions.text import normalize_name, value_of
from guildbook.operators.joins import (
    skew_aware_join,
    prefilter_by_keys,
    push_down_key_filter,
)
from guildbook.operators.merges import deduplicate_by_name
from guildbook.operators.ordering import with_row_number_per_key
from guildbook.operators.profiles import skill_sets
from guildbook.parallelism import run_concurrently
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store


def look_up_members(
    spark: SparkSession,
    store_path: str,
    names: DataFrame | Sequence[str] | None = None,
    active_from: date | None = None,
    active_to: date | None = None,
) -> DataFrame:
    """Return the history of members matching ``names``, an inclusive range of last active dates, or both.

    ``names`` is a list, or a DataFrame of any size with a ``member_name`` column. Names are normalized as during
    ingestion, so duplicates, case and padding are ignored. On a compacted store, lookups of a few names or dates
    avoid a full scan.

    Returns one row per name and persona ever stored for that member, numbered by ``seq``. Each row shows whether the
    persona is current (``in_force``), the model and prompt that produced it, and the ``skills`` from the same run.
    An unmatched name, or a member without personas, gets a single row with ``seq`` 0.
    """
    if names is None and not (active_from or active_to):
        raise ValueError("Give names, a range of days, or both")
    store = Store.open(spark, store_path)
    members = store.members
    members = (
        members.filter(col("last_active_date") >= active_from)
        if active_from
        else members
    )
    members = (
        members.filter(col("last_active_date") <= active_to) if active_to else members
    )
    if names is None:
        return _build_histories(store, deduplicate_by_name(members, "last_active_date"))

    requested = normalize_requested_names(spark, names)
    filtered = prefilter_by_keys(
        push_down_key_filter(members, requested, "member_name"),
        requested,
        "member_name",
    )
    return _build_histories(
        store,
        requested.join(
            deduplicate_by_name(filtered, "last_active_date"), "member_name", "left"
        ),
    )


def normalize_requested_names(
    spark: SparkSession, names: DataFrame | Sequence[str]
) -> DataFrame:
    """Normalize and deduplicate ``names``, returning a staged table with a ``member_name`` column."""
    if not isinstance(names, DataFrame):
        exploded_names = explode(lit(list(names)).cast("array<string>"))
        names = spark.range(1, numPartitions=1).select(
            exploded_names.alias("member_name")
        )
    return stage(
        names.select(normalize_name(value_of(col("member_name"))).alias("member_name"))
        .dropna()
        .distinct()
    )


def _build_histories(store: Store, members: DataFrame) -> DataFrame:
    """Build the lookup result from rows of ``member_name``, ``member_id`` and ``last_active_date``."""
    members = stage(members)
    matched = members.filter("member_id IS NOT NULL")
    version_key = struct("member_id", "enrichment_version").alias("in_version")

    def filter_matched(df: DataFrame, spread_by: str) -> DataFrame:
        ids = matched.select("member_id")
        return skew_aware_join(
            push_down_key_filter(df, ids, "member_id"),
            ids,
            "member_id",
            "left_semi",
            spread_by=spread_by,
        )

    personas, skills = run_concurrently(
        store.spark,
        lambda: stage(
            with_row_number_per_key(
                filter_matched(store.personas, "persona_id"),
                "member_id",
                ["persona_id"],
                "seq",
            )
        ),
        lambda: stage(
            skill_sets(
                filter_matched(store.links, "enrichment_version"),
                store.skills,
                per_version=True,
            )
        ),
    )
    current_ids = personas.groupBy("member_id").agg(
        expr("max(persona_id) FILTER (WHERE is_current) AS current_id")
    )
    classified = stage(matched.join(current_ids, "member_id"))
    runs = store.runs.selectExpr(
        "run_id AS enrichment_version", "model_name", "prompt_version"
    )

    history = keyed = personas.select("*", version_key)
    lookups = {
        "member_id": classified,
        "enrichment_version": runs,
        "in_version": skills.select(version_key, "skills"),
    }
    for join_key, table in lookups.items():
        history = skew_aware_join(
            history, table, join_key, "left", spread_by="persona_id", keys=keyed
        )
    unclassified = members.join(classified, "member_name", "left_anti")
    return history.unionByName(unclassified, allowMissingColumns=True).selectExpr(
        "member_name",
        "bigint(coalesce(seq, 0)) AS seq",
        "member_id",
        "last_active_date",
        "persona_id",
        "persona_type",
        "confidence_score",
        "reasoning",
        "enrichment_version",
        "coalesce(persona_id = current_id, false) AS in_force",
        "model_name",
        "prompt_version",
        "coalesce(skills, array()) AS skills",
    )
