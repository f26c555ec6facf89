"""Jobs that repair existing data in the store. Each is idempotent and makes a single commit."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
)

from guildbook import vocabulary
from guildbook.functions.dates import normalize_date, resolve_now
from guildbook.functions.text import value_of
from guildbook.jobs.updates import Update
from guildbook.operators import audits, profiles
from guildbook.operators.duplicates import find_duplicate_groups
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.merges import LINK_KEY
from guildbook.operators.skill_dictionary import cluster_spellings
from guildbook.parallelism import run_concurrently
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import (
    ENRICHMENT_RUNS,
    MEMBER_PERSONAS,
    MEMBER_SKILLS,
    MEMBERS,
    PROCESSING_LOG,
    QUARANTINE_TABLES,
    SKILLS,
    Table,
)

logger = logging.getLogger(__name__)

# Key columns of each table whose rows belong to a member.
ROW_KEYS = {
    table: list(table.key) for table in (MEMBER_PERSONAS, MEMBER_SKILLS, PROCESSING_LOG)
}

LINK_MERGES = Table("link_merges", dict.fromkeys([*LINK_KEY, "source_links"], "bigint"))


def repair_store(store: Store, now: datetime | None = None) -> DataFrame:
    """Move rows that reference a missing member, skill or run to ``QUARANTINE_TABLES``, and fix ``is_current`` flags.

    Each member's latest remaining persona becomes the current one. Returns one row per quarantined or updated row, and
    logs any integrity violations that remain after the commit.
    """
    checks = (
        partial(with_reasons, store, table, store.read(table)) for table in ROW_KEYS
    )
    *checked_rows, id_watermarks = run_concurrently(
        store.spark, *checks, lambda: noted_ids(store)
    )
    checked_rows = dict(zip(ROW_KEYS, checked_rows))
    orphaned_rows = {
        table: df.filter("size(reasons) > 0") for table, df in checked_rows.items()
    }
    valid_rows = {
        table: df.filter("size(reasons) = 0") for table, df in checked_rows.items()
    }

    personas = with_is_latest(
        valid_rows[MEMBER_PERSONAS], of_members=valid_rows[MEMBER_PERSONAS]
    )
    has_wrong_flag = col("is_last") != col("is_current").eqNullSafe(True)
    corrected_flag = when(has_wrong_flag, col("is_last")).otherwise(col("is_current"))
    valid_rows[MEMBER_PERSONAS] = personas.withColumn("is_current", corrected_flag)
    quarantined = {
        QUARANTINE_TABLES[table]: _add_quarantine_metadata(store, table, df, now)
        for table, df in orphaned_rows.items()
    }
    updated_store = store.commit(
        Changes(replace=valid_rows, append=quarantined) | id_watermarks
    )
    remaining_violations = audits.count_violations(
        audits.find_integrity_violations(updated_store)
    ).filter("violations > 0")
    logger.info(
        "After the repair the audit finds %s",
        dict(remaining_violations.collect()) or "nothing",
    )

    def build_report(table: Table, df: DataFrame, action: Column) -> DataFrame:
        return df.select(
            *row_identifier_columns(table),
            "member_id",
            action.alias("action"),
            "reasons",
        )

    reflagged = personas.filter(has_wrong_flag).withColumn(
        "reasons", lit(["wrong_current_flag"])
    )
    flag_changes = build_report(
        MEMBER_PERSONAS, reflagged, expr("IF(is_last, 'flag_set', 'flag_cleared')")
    )
    return union_all(
        [
            *(
                build_report(table, df, lit("quarantined"))
                for table, df in orphaned_rows.items()
            ),
            flag_changes,
        ]
    )


def merge_duplicate_members(store: Store) -> DataFrame:
    """Merge each group from ``find_duplicate_groups`` into its first member, reassigning personas, links and log rows.

    The surviving record keeps its name and creation time and takes the group's most recently updated profile.
    Returns every member of the updated store with the ``merged_ids`` merged into them and their row counts.
    """
    survivors = stage(
        find_duplicate_groups(store.members).selectExpr(
            "member_id", "first_member_id AS survivor"
        )
    )
    members = store.members.join(survivors, "member_id", "left")
    merged = (
        members.filter("survivor IS NOT NULL")
        .groupBy("survivor")
        .agg(
            expr("min(struct(member_id, member_name, created_at)) AS first"),
            expr(
                "max(struct(updated_at, member_id AS tie, bio_or_comment, last_active_date, raw_date)) AS latest"
            ),
        )
        .select("first.*", "latest.*")
    )
    replacements = {
        table: _remap_to_survivors(store.read(table), table, survivors)
        for table in ROW_KEYS
    }
    replacements[MEMBER_PERSONAS] = _reset_current_flags(
        replacements[MEMBER_PERSONAS],
        replacements[MEMBER_PERSONAS].filter("survivor IS NOT NULL"),
    )
    replacements[MEMBER_SKILLS] = _deduplicate_links(replacements[MEMBER_SKILLS])
    replacements[MEMBERS] = union_all([members.filter("survivor IS NULL"), merged])
    updated_store = store.commit(Changes(replace=replacements) | noted_ids(store))

    related_rows = union_all(
        [
            survivors.filter("member_id != survivor").selectExpr(
                "survivor AS member_id", "member_id AS merged_id"
            ),
            updated_store.personas.select("member_id", "persona_id", "is_current"),
            updated_store.links.select("member_id", "skill_id"),
            updated_store.log.select("member_id", "log_id"),
        ]
    )
    count_columns = {
        "persona_rows": "persona_id",
        "link_rows": "skill_id",
        "log_rows": "log_id",
    }
    member_stats = related_rows.groupBy("member_id").agg(
        sort_array(collect_list("merged_id")).alias("merged_ids"),
        expr("max(persona_id) FILTER (WHERE is_current) AS current_persona_id"),
        *(count(column).alias(name) for name, column in count_columns.items()),
    )
    report = updated_store.members.join(member_stats, "member_id", "left").fillna(
        0, list(count_columns)
    )
    return report.withColumn("merged_ids", coalesce("merged_ids", array()))


def consolidate_skills(store: Store, replies: DataFrame) -> DataFrame:
    """Merge the dictionary skills in each ``cluster_spellings`` cluster into the most used one, and remap their links.

    Returns the committed links with their ``skill_name`` and ``source_links``, the number of original links merged
    into each. Counts greater than one are stored in ``LINK_MERGES``.
    """
    clusters = stage(cluster_spellings(store, replies))
    clustered_skills = store.skills.join(clusters, "skill_name")
    canonical_skills = clustered_skills.groupBy("canonical_name").agg(
        expr("min((-uses, skill_name, skill_id)).skill_id AS survivor"),
        count("*").alias("size"),
    )
    survivors = skew_aware_join(
        clustered_skills,
        stage(canonical_skills.filter("size > 1")),
        "canonical_name",
        spread_by="skill_id",
    )
    survivors = stage(survivors.select("skill_id", "survivor"))

    links = _deduplicate_links(
        _remap_to_survivors(store.links, MEMBER_SKILLS, survivors)
    )
    skills = store.skills.join(
        survivors.filter("skill_id != survivor"), "skill_id", "left_anti"
    )
    changes = Changes(
        replace={
            SKILLS: skills,
            MEMBER_SKILLS: links,
            LINK_MERGES: links.filter("source_links > 1"),
        }
    )
    updated_store = store.commit(changes | noted_ids(store))

    skill_names = updated_store.skills.select("skill_id", "skill_name")
    links_with_names = skew_aware_join(
        updated_store.links, skill_names, "skill_id", "left", spread_by="member_id"
    )
    links_with_counts = links_with_names.join(
        updated_store.read(LINK_MERGES), LINK_KEY, "left"
    ).fillna(1, ["source_links"])
    return links_with_counts.select(
        *LINK_KEY, "skill_name", "confidence", "source_links"
    )


def roll_back_runs(
    spark: SparkSession, store_path: str, prompt_version: str
) -> DataFrame:
    """Roll back all runs of a prompt version: delete their personas and links, and mark them in ``ENRICHMENT_RUNS``.

    A member who loses a persona reverts to their latest remaining one. Returns each member who had rows deleted, with
    their old and new persona and their remaining skills.
    """
    store = Store.open(spark, store_path)
    is_target_run = col("prompt_version") == prompt_version
    versions = stage(
        store.runs.filter(is_target_run).selectExpr("run_id AS enrichment_version")
    )

    def join_versions(df: DataFrame, how: str) -> DataFrame:
        return skew_aware_join(
            df, versions, "enrichment_version", how, spread_by="member_id"
        )

    removed_by_member = union_all(
        join_versions(df, "left_semi") for df in (store.personas, store.links)
    ).groupBy("member_id")
    removal_counts = stage(
        removed_by_member.agg(
            count("persona_id").alias("personas_removed"),
            count("skill_id").alias("links_removed"),
        )
    )
    personas = join_versions(store.personas, "left_anti")
    reverted_members = removal_counts.filter("personas_removed > 0")
    status = when(is_target_run, vocabulary.ROLLED_BACK).otherwise(col("status"))
    changes = Changes(
        replace={
            MEMBER_PERSONAS: _reset_current_flags(
                personas,
                skew_aware_join(
                    personas, reverted_members, "member_id", spread_by="persona_id"
                ),
            ),
            MEMBER_SKILLS: join_versions(store.links, "left_anti"),
            ENRICHMENT_RUNS: store.runs.withColumn("status", status),
        }
    )
    updated_store = store.commit(changes | noted_ids(store))

    old_personas = profiles.current_personas(store).selectExpr(
        "member_id", "persona_type AS old_persona"
    )
    new_personas = profiles.current_personas(updated_store).selectExpr(
        "member_id",
        "persona_type AS new_persona",
        "confidence_score AS new_confidence",
        "enrichment_version AS new_version",
    )
    return profiles.with_skills(
        removal_counts.join(old_personas, "member_id", "left").join(
            new_personas, "member_id", "left"
        ),
        updated_store,
    )


def backfill_activity_dates(
    spark: SparkSession, store_path: str, formats: Sequence[str]
) -> DataFrame:
    """Backfill ``last_active_date`` by trying ``formats`` on the raw dates that earlier loads could not parse.

    Returns each member who had a raw date but no parsed date, with the parsed date and the 1-based position of the
    matching format; both are null if no format matched. No other member columns are changed.
    """
    store = Store.open(spark, store_path)
    unparsed = store.members.filter(
        isnull("last_active_date") & value_of(col("raw_date")).isNotNull()
    )
    candidate_dates = array(
        *(normalize_date(col("raw_date"), [fmt]) for fmt in formats)
    )
    parse_results = stage(
        unparsed.select(
            "member_id", "raw_date", candidate_dates.alias("days")
        ).selectExpr(
            "member_id",
            "raw_date",
            "get(array_compact(days), 0) AS last_active_date",
            "int(array_position(days, get(array_compact(days), 0))) AS format_position",
        )
    )
    recovered = parse_results.filter("last_active_date IS NOT NULL").selectExpr(
        "member_id", "last_active_date AS recovered"
    )
    if not recovered.isEmpty():
        backfilled = store.members.join(recovered, "member_id").withColumn(
            "last_active_date", col("recovered")
        )
        store.commit(Changes(upsert={MEMBERS: backfilled}))
    return parse_results


def noted_ids(store: Store) -> Changes:
    """Return a change set that records the id high-water marks, so the ids of deleted rows are not reused."""
    return Update(store, resolve_now(None)).noted_ids()


def row_identifier_columns(table: Table) -> list[Column]:
    """Return the ``table_name`` and slash-separated ``row_key`` columns that identify a row in reports."""
    return [
        lit(table.name).alias("table_name"),
        concat_ws("/", *table.key).alias("row_key"),
    ]


def with_reasons(store: Store, table: Table, given: DataFrame) -> DataFrame:
    """Run the foreign key checks for ``table`` on ``given`` and stage the rows, listing failures in ``reasons``."""
    members = store.members.select("member_id")
    runs = store.runs.selectExpr("run_id AS enrichment_version")
    parents_by_reason = {
        MEMBER_PERSONAS: {
            "persona_without_member": members,
            "persona_without_run": runs,
        },
        MEMBER_SKILLS: {
            "link_without_member": members,
            "link_without_skill": store.skills,
        },
        PROCESSING_LOG: {"log_without_member": members},
    }[table]
    df = keyed_df = given.withColumn("row", xxhash64(*table.key, given.columns[0]))
    for reason, parent_df in parents_by_reason.items():
        join_key = parent_df.columns[0]
        joined_df = skew_aware_join(
            df,
            parent_df.select(join_key, lit(True).alias(reason)),
            join_key,
            "left",
            spread_by="row",
            keys=keyed_df,
        )
        df = joined_df.withColumn(
            reason, when(col(join_key).isNotNull() & isnull(reason), reason)
        )
    return stage(
        df.select(
            *given.columns,
            array_compact(array(*sorted(parents_by_reason))).alias("reasons"),
        )
    )


def _add_quarantine_metadata(
    store: Store, table: Table, orphaned_rows: DataFrame, now: datetime | None
) -> DataFrame:
    """Add ``quarantined_at`` and a ``quarantine_id`` greater than any already in the quarantine table."""
    max_id = (
        store.read(QUARANTINE_TABLES[table]).agg(F.max("quarantine_id")).first()[0] or 0
    )
    quarantine_id = monotonically_increasing_id() + max_id + 1
    return orphaned_rows.withColumns(
        {"quarantine_id": quarantine_id, "quarantined_at": lit(resolve_now(now))}
    )


def with_is_latest(personas: DataFrame, of_members: DataFrame) -> DataFrame:
    """Add ``is_last`` to flag each member's latest persona; it is null for members with no rows in ``of_members``."""
    latest_ids = stage(
        of_members.groupBy("member_id").agg(F.max("persona_id").alias("last_id"))
    )
    joined_df = skew_aware_join(
        personas, latest_ids, "member_id", "left", spread_by="persona_id"
    )
    return joined_df.withColumn("is_last", col("persona_id") == col("last_id"))


def _reset_current_flags(personas: DataFrame, of_members: DataFrame) -> DataFrame:
    """Mark only the latest persona as current for each member whose personas are in ``of_members``."""
    return with_is_latest(personas, of_members).withColumn(
        "is_current", coalesce("is_last", "is_current")
    )


def _remap_to_survivors(df: DataFrame, table: Table, survivors: DataFrame) -> DataFrame:
    """Map each id in the first column of ``survivors`` to its ``survivor``, keeping the original as ``former_id``."""
    join_key = survivors.columns[0]
    joined_df = skew_aware_join(
        df.withColumn("row", xxhash64(*ROW_KEYS[table])),
        survivors,
        join_key,
        "left",
        spread_by="row",
    )
    return joined_df.withColumns(
        {"former_id": col(join_key), join_key: coalesce("survivor", join_key)}
    )


def _deduplicate_links(remapped_links: DataFrame) -> DataFrame:
    """Keep the latest link per key, breaking ties by highest ``former_id``, and add a ``source_links`` count."""
    deduplicated = (
        remapped_links.filter("survivor IS NOT NULL")
        .groupBy(*LINK_KEY)
        .agg(
            expr("max(struct(created_at, former_id, confidence)) AS newest"),
            count("*").alias("source_links"),
        )
        .select(*LINK_KEY, "newest.confidence", "newest.created_at", "source_links")
    )
    return union_all(
        [
            remapped_links.filter("survivor IS NULL").withColumn(
                "source_links", lit(1)
            ),
            deduplicated,
        ]
    )
