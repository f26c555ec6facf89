"""Build the per-table change sets for a batch of records.

Every write job composes these steps and commits the combined changes atomically.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from guildbook import vocabulary
from guildbook.models import ModelUnavailable
from guildbook.operators import merges
from guildbook.operators.enrichment import Enricher, copy_completed_calls
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import with_row_number
from guildbook.operators.outages import enrich_until_outage
from guildbook.parallelism import run_concurrently
from guildbook.sources import tables
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store

BOTH_STAGES = (vocabulary.INGESTION, vocabulary.ENRICHMENT)
_HIGHEST_IDS = "highest_ids"
_JOURNALS = "journals"
_ID_COLUMNS = [
    "member_id",
    "skill_id",
    "persona_id",
    "log_id",
    "run_id",
    "enrichment_version",
]


class RunHalted(ModelUnavailable):
    """The circuit breaker halted a run before it modified any member. The run can be resumed or restarted."""


def highest_ids(store: Store) -> Row:
    """Return the high-water mark of each id column across all tables, or 0 if it has no values.

    Ids used only by orphaned or purged rows are included, so they are never reused.
    Folders already recorded by an earlier job (see ``Update.noted_ids``) are not rescanned.
    """
    cached = store.marks.get(_HIGHEST_IDS, {"ids": {}, "folders": []})
    unscanned_dfs = [
        store.read_except(table, set(cached["folders"]))
        for table in tables.STORED_TABLES
    ]
    ids = union_all(
        df.select(*(name for name in df.columns if name in _ID_COLUMNS))
        for df in unscanned_dfs
    )
    max_id_exprs = (
        greatest(F.max(name), lit(cached["ids"].get(name))).alias(name)
        for name in _ID_COLUMNS
    )
    return ids.agg(*max_id_exprs).fillna(0).first()


def with_member_ids(
    enriched: DataFrame, records: DataFrame, member_ids: DataFrame
) -> DataFrame:
    """Add ``member_id`` to the enriched form of ``records`` by joining on ``member_name``."""
    return skew_aware_join(
        enriched, member_ids, "member_name", spread_by="record_id", keys=records
    )


def with_version_and_record_no(enriched: DataFrame, version: int | Column) -> DataFrame:
    """Materialize enriched records for storage, adding ``enrichment_version`` and ``record_no``."""
    versioned = enriched.drop("raw_response").withColumn(
        "enrichment_version", lit(version).cast("bigint")
    )
    return with_row_number(versioned, ["record_id"], "record_no")


def reply_journal_path(store: Store, name: str) -> str:
    """Return the path where a job caches model replies, so a restart with the same name does not repeat paid calls."""
    return f"{store.path}/replies/{name}"


def create_retry_journal(store: Store, name: str) -> str:
    """Copy a journal's completed calls to a new journal, so that failed calls are retried. Returns the new name."""
    new_name = f"after-outage-{uuid.uuid4().hex[:12]}"
    copy_completed_calls(
        store.spark,
        reply_journal_path(store, name),
        reply_journal_path(store, new_name),
    )
    return new_name


def enrich_or_halt(
    store: Store, enricher: Enricher, records: DataFrame, run_id: int
) -> DataFrame:
    """Enrich one run's records. If the circuit breaker trips, save a retry journal and raise ``RunHalted``."""
    journals = store.marks.get(_JOURNALS, {})
    journal = journals.get(str(run_id), f"run-{run_id}")
    records = records.withColumn("run_id", lit(run_id))
    enriched, halts = enrich_until_outage(
        enricher, records, reply_journal_path(store, journal)
    )
    if halts.isEmpty():
        return enriched.drop("run_id")
    store.commit(
        Changes(
            marks={
                _JOURNALS: journals
                | {str(run_id): create_retry_journal(store, journal)}
            }
        )
    )
    raise RunHalted(
        f"Run {run_id} has halted because the model kept failing; resume it when the model is back"
    )


@dataclass(frozen=True)
class Update:
    """Builds change sets against one store version at the run timestamp ``now``, without committing them."""

    store: Store
    now: datetime

    @cached_property
    def highest(self) -> Row:
        return highest_ids(self.store)

    @property
    def next_run_id(self) -> int:
        return self.highest.run_id + 1

    def noted_ids(self, **reserved: int) -> Changes:
        """Record this version's id high-water marks, or higher ``reserved`` values, and the folders they cover."""
        folders = [
            folder
            for table_folders in self.store.folders.values()
            for folder in table_folders
        ]
        return Changes(
            marks={
                _HIGHEST_IDS: {
                    "ids": self.highest.asDict() | reserved,
                    "folders": folders,
                }
            }
        )

    def members(self, latest_records: DataFrame) -> tuple[DataFrame, Changes]:
        """Upsert the output of ``merges.latest_per_name``. Also returns the affected names and ids.

        Only affected members are written. The ids are materialized so that small batches get accurate size estimates.
        """
        ids = stage(
            merges.assign_member_ids(
                self.store.members, latest_records, self.highest.member_id, self.now
            )
        )
        metadata_columns = {
            "updated_at": lit(self.now),
            "is_new": col("member_id") > self.highest.member_id,
        }
        upsert_rows = latest_records.join(ids, "member_name").withColumns(
            metadata_columns
        )
        return (
            ids.drop("created_at"),
            Changes(upsert={tables.MEMBERS: upsert_rows}) | self.noted_ids(),
        )

    def skills(self, mentions: DataFrame) -> tuple[DataFrame, Changes]:
        """Append the mentioned skills that are missing from the dictionary. Also returns the extended dictionary."""
        new_skills = stage(
            merges.build_new_skills(
                self.store.skills, mentions, self.highest.skill_id, self.now
            )
        )
        return self.store.skills.unionByName(new_skills), Changes(
            append={tables.SKILLS: new_skills}
        )

    def links(self, enriched: DataFrame, min_version: int) -> Changes:
        """Add the records' skill links and any new skills.

        ``min_version`` is the records' lowest enrichment version. If it is new, keys cannot conflict and the links
        are appended. Otherwise they are upserted, replacing existing links with the same key.
        """
        dictionary, skill_changes = self.skills(merges.extract_skill_mentions(enriched))
        links = merges.build_skill_links(enriched, dictionary, self.now)
        if min_version > self.highest.enrichment_version:
            return skill_changes | Changes(append={tables.MEMBER_SKILLS: links})
        existing_links = self.store.links.filter(
            col("enrichment_version") >= min_version
        )
        joined = links.join(
            existing_links.selectExpr(*merges.LINK_KEY, "true AS is_stored"),
            merges.LINK_KEY,
            "left",
        )
        return skill_changes | Changes(
            upsert={
                tables.MEMBER_SKILLS: joined.withColumn("is_new", isnull("is_stored"))
            }
        )

    def personas(
        self, enriched: DataFrame, persona_id: Column | None = None
    ) -> Changes:
        """Add the records' classifications and update the ``is_current`` flags, writing only new and changed rows.

        Unless ``persona_id`` is given, new ids continue from the high-water mark in record order.
        """
        if persona_id is None:
            persona_id = col("record_no") + self.highest.persona_id
        new_rows = merges.classifications(enriched, persona_id, self.now)
        return Changes(
            upsert={
                tables.MEMBER_PERSONAS: merges.build_history_changes(
                    self.store.live_personas, new_rows
                )
            }
        )

    def log(
        self,
        enriched: DataFrame,
        stages: Sequence[str] = BOTH_STAGES,
        observation: Observation | None = None,
    ) -> Changes:
        """Append one audit row per record and stage. ``observation`` collects outcome counts during the write."""
        entries = merges.build_log_entries(
            enriched, stages, self.highest.log_id, self.now
        )
        observed = (
            entries.observe(observation, *merges.logged_count_columns())
            if observation
            else entries
        )
        return Changes(append={tables.PROCESSING_LOG: observed})

    def enrichments(
        self, enriched: DataFrame, min_version: int, persona_id: Column | None = None
    ) -> Changes:
        """Build the persona, skill and link changes for a run's enriched records."""
        high_water_marks = self.noted_ids()
        persona_changes, link_changes = run_concurrently(
            self.store.spark,
            lambda: self.personas(enriched, persona_id),
            lambda: self.links(enriched, min_version),
        )
        return persona_changes | link_changes | high_water_marks

    def ledger(self, run_counts: DataFrame) -> Changes:
        """Mark the runs in ``run_counts`` (``run_id, enriched, failed``) as completed."""
        return Changes(
            upsert={
                tables.ENRICHMENT_RUNS: merges.close_runs(self.store.runs, run_counts)
            }
        )
