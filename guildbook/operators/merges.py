"""Build the rows that a run inserts or updates in each stored table.

*Records* are cleaned profiles with a ``record_id`` of any orderable type that defines their input order.
*Enriched records* also have the columns from ``Enricher.enrich``, a ``member_id``, an
``enrichment_version``, and a unique ``record_no`` that increases in input order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from guildbook import vocabulary
from guildbook.functions.text import normalize_skills
from guildbook.operators.joins import (
    skew_aware_join,
    prefilter_by_keys,
    push_down_key_filter,
)
from guildbook.operators.ordering import with_row_number
from guildbook.sources.scratch import stage
from guildbook.sources.tables import MEMBER_SKILLS, SKILLS

LINK_KEY = list(MEMBER_SKILLS.key)

# Notes template for a completed run, formatted with its enriched and failed record counts.
RUN_NOTES = "Successfully enriched %d records, %d failures"
UNSTORABLE_MESSAGE = (
    "The reply's persona is not a string, or its skills are not a list of strings"
)


def is_storable() -> Column:
    """Return a predicate for records that count as enriched, including fallbacks."""
    return col("outcome") != vocabulary.UNSTORABLE


def outcome_count_columns() -> list[Column]:
    """Return aggregates that count ``enriched`` and ``failed`` records."""
    return [
        count_if(is_storable()).alias("enriched"),
        count_if(~is_storable()).alias("failed"),
    ]


def logged_count_columns() -> list[Column]:
    """Return aggregates that count ``enriched`` and ``failed`` records from a run's ``build_log_entries`` output."""
    is_enrichment = col("processing_stage") == vocabulary.ENRICHMENT
    succeeded = col("status") == vocabulary.SUCCESS
    return [
        count_if(is_enrichment & succeeded).alias("enriched"),
        count_if(~succeeded).alias("failed"),
    ]


def latest_per_name(records: DataFrame) -> DataFrame:
    """Return each name's last record by input order (not date), with ``first_record_id`` and ``record_count``."""
    return (
        records.groupBy("member_name")
        .agg(
            expr(
                "max(struct(record_id, bio_or_comment, last_active_date, raw_date)) AS latest"
            ),
            F.min("record_id").alias("first_record_id"),
            count("*").alias("record_count"),
        )
        .select("member_name", "latest.*", "first_record_id", "record_count")
    )


def deduplicate_by_name(members: DataFrame, *columns: str) -> DataFrame:
    """Return ``member_id`` and ``columns`` per name, keeping the lowest ID if imported tables contain duplicates."""
    return members.groupBy("member_name").agg(
        F.min("member_id").alias("member_id"),
        *(min_by(name, "member_id").alias(name) for name in columns),
    )


def preview_upsert(members: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each name as insert, update or unchanged, and flag those where a load would overwrite a newer date."""
    renames = {"bio_or_comment": "old_bio", "last_active_date": "old_date"}
    existing = deduplicate_by_name(
        prefilter_by_keys(members, records, "member_name"), *renames
    ).withColumnsRenamed(renames)
    return (
        latest_per_name(records)
        .join(existing, "member_name", "left")
        .selectExpr(
            "member_name",
            "member_id",
            "record_id",
            "record_count",
            """CASE WHEN member_id IS NULL THEN 'insert'
                    WHEN bio_or_comment <=> old_bio AND last_active_date <=> old_date THEN 'unchanged'
                    ELSE 'update' END AS change""",
            "old_date IS NOT NULL AND (last_active_date IS NULL OR last_active_date < old_date) AS loses_date",
        )
    )


def assign_member_ids(
    members: DataFrame, latest: DataFrame, max_id: int, now: datetime
) -> DataFrame:
    """Assign ``member_id`` and ``created_at`` to each ``member_name`` in the output of ``latest_per_name``.

    Existing names keep both values. New names get IDs above ``max_id`` in order of first appearance.
    """
    names = latest.select("member_name", "first_record_id")
    candidates = prefilter_by_keys(
        push_down_key_filter(members, names, "member_name"), names, "member_name"
    )
    matched = names.join(
        deduplicate_by_name(candidates, "created_at"), "member_name", "left"
    )
    numbered = with_row_number(
        matched, [asc_nulls_first("member_id"), "first_record_id"], "new_id", max_id + 1
    )
    return numbered.select(
        "member_name",
        coalesce("member_id", "new_id").alias("member_id"),
        coalesce("created_at", lit(now)).alias("created_at"),
    )


def extract_skill_mentions(enriched: DataFrame) -> DataFrame:
    """Explode each record into one row per normalized ``skill_name``."""
    return enriched.withColumn("skill_name", explode(normalize_skills(col("skills"))))


def build_new_skills(
    skills: DataFrame, mentions: DataFrame, max_id: int, now: datetime
) -> DataFrame:
    """Build a dictionary row for each mentioned ``skill_name`` not in ``skills``, with its ``category`` if provided."""
    category = F.min("category") if "category" in mentions.columns else lit(None)
    new_names = (
        mentions.groupBy("skill_name")
        .agg(category.alias("category"))
        .join(skills, "skill_name", "left_anti")
    )
    numbered = with_row_number(new_names, ["skill_name"], "skill_id", max_id + 1)
    return SKILLS.conform(numbered.withColumn("created_at", lit(now)))


def build_skill_links(
    enriched: DataFrame, skills: DataFrame, now: datetime
) -> DataFrame:
    """Build one link per member, skill and version, using the confidence of the last record mentioning the skill."""
    skill_ids = skills.groupBy("skill_name").agg(F.min("skill_id").alias("skill_id"))
    return (
        skew_aware_join(
            extract_skill_mentions(enriched),
            skill_ids,
            "skill_name",
            spread_by="record_no",
        )
        .groupBy(*LINK_KEY)
        .agg(
            max_by("confidence_score", "record_no").alias("confidence"),
            lit(now).alias("created_at"),
        )
    )


def classifications(
    enriched: DataFrame, persona_id: Column, now: datetime
) -> DataFrame:
    """Build one persona row per storable enriched record, without the ``is_current`` flag."""
    return enriched.filter(is_storable()).select(
        persona_id.alias("persona_id"),
        "member_id",
        col("persona").alias("persona_type"),
        "confidence_score",
        "reasoning",
        "enrichment_version",
        lit(now).alias("created_at"),
    )


def build_history_changes(live_history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the new rows (marked ``is_new``) and the ``live_history`` rows they supersede, with updated flags.

    For each member with a new row, only the highest ``persona_id`` is current.
    """
    # Only late-arriving records can be superseded by an existing row; otherwise this filter skips every file.
    newer_rows = live_history.filter(
        col("is_current")
        & (col("persona_id") > new_rows.agg(F.min("persona_id")).scalar())
    )
    latest_ids = stage(
        new_rows.selectExpr("member_id", "persona_id", "true AS is_added")
        .union(newer_rows.selectExpr("member_id", "persona_id", "false"))
        .groupBy("member_id")
        .agg(
            F.max("persona_id").alias("newest_id"),
            bool_or("is_added").alias("is_touched"),
        )
        .filter("is_touched")
    )
    existing = push_down_key_filter(live_history, latest_ids, "member_id").withColumn(
        "is_new", lit(False)
    )
    combined = existing.unionByName(
        new_rows.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return (
        skew_aware_join(combined, latest_ids, "member_id", spread_by="persona_id")
        .withColumn("is_current", expr("persona_id = newest_id"))
        .filter("is_new OR NOT is_current")
        .select(*existing.columns)
    )


def build_log_entries(
    enriched: DataFrame, stages: Sequence[str], max_id: int, now: datetime
) -> DataFrame:
    """Build one audit row per record and stage, with its ``record_id``. Only unstorable enrichments are errors."""
    failed = (col("processing_stage") == vocabulary.ENRICHMENT) & ~is_storable()
    return enriched.select(
        "*", posexplode(lit(list(stages))).alias("step", "processing_stage")
    ).select(
        "record_id",
        "processing_stage",
        expr(f"{max_id} + (record_no - 1) * {len(stages)} + step + 1 AS log_id"),
        "member_id",
        "member_name",
        when(failed, vocabulary.ERROR).otherwise(vocabulary.SUCCESS).alias("status"),
        when(failed, UNSTORABLE_MESSAGE).alias("error_message"),
        lit(now).alias("logged_at"),
    )


def open_runs(
    run_ids: DataFrame, model_name: str, prompt_version: str, now: datetime
) -> DataFrame:
    """Build an in-progress ledger row for each ``run_id``."""
    return run_ids.withColumns(
        {
            "run_timestamp": lit(now),
            "model_name": lit(model_name),
            "prompt_version": lit(prompt_version),
            "records_processed": lit(None).cast("bigint"),
            "status": lit(vocabulary.IN_PROGRESS),
            "notes": lit(None).cast("string"),
        }
    )


def close_runs(runs: DataFrame, run_counts: DataFrame) -> DataFrame:
    """Return the ledger rows for the runs in ``run_counts`` (``run_id, enriched, failed``), marked as completed."""
    updates = {
        "records_processed": col("enriched"),
        "status": lit(vocabulary.COMPLETED),
        "notes": format_string(RUN_NOTES, "enriched", "failed"),
    }
    return runs.join(run_counts, "run_id").withColumns(updates).select(*runs.columns)
