"""Enrichment jobs: load new uploads, re-enrich low-confidence members and resume interrupted runs.

A run commits twice. The first commit only opens it in the run ledger; the second writes all its rows and
closes it. A restarted or resumed run reuses its ledger row, its run timestamp and its cached model replies,
so no call is paid for twice. A run halted by the circuit breaker is left in the same resumable state.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from guildbook import vocabulary
from guildbook.functions.dates import resolve_now
from guildbook.jobs.ingest import ingest_blocks, saved_records
from guildbook.jobs.submissions import UPLOAD_RUNS
from guildbook.jobs.updates import (
    BOTH_STAGES,
    Update,
    enrich_or_halt,
    with_version_and_record_no,
    reply_journal_path,
    with_member_ids,
)
from guildbook.operators import audits, merges, search, statistics
from guildbook.operators.enrichment import Enricher
from guildbook.operators.joins import union_all
from guildbook.operators.member_changes import (
    PROCESSED_FILES,
    MEMBER_CHANGES,
    member_changes,
)
from guildbook.operators.outages import enrich_until_outage
from guildbook.parallelism import run_concurrently
from guildbook.sources import tables
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.uploads import CSV_NAMES, read_uploads

logger = logging.getLogger(__name__)

_OPEN_RUNS = "open_runs"


@dataclass(frozen=True)
class RunReport:
    """A run's resulting store and record counts. ``run_id`` is None if there was nothing to enrich."""

    store: Store
    run_id: int | None = None
    enriched: int = 0
    failed: int = 0

    def summary(self) -> DataFrame:
        """Return the run's counts, followed by the resulting store's personas, top skills and review queue size."""
        return statistics.summarize_run(self.store, self.enriched, self.failed)


@dataclass(frozen=True)
class _RunSpec:
    """A run's input: the cleaned records in the store's ``load`` folder, or members with confidence below ``threshold``.

    If ``feed_date`` is set, the run's changes are also written to the change feed.
    """

    purpose: str
    load: str | None = None
    done_mark: str | None = None
    threshold: float | None = None
    feed_date: str | None = None


@dataclass(frozen=True)
class _OpenRun:
    """A run that is in progress in the ledger. The store's marks hold all the state needed to finish it."""

    run_id: int
    task: _RunSpec
    update: Update

    @classmethod
    def start(
        cls, store: Store, spec: _RunSpec, enricher: Enricher, now: datetime
    ) -> _OpenRun:
        """Open a new run, or resume the latest one if it is still open with the same purpose, model and prompt."""
        enricher.model.check()
        last_id, last_status = store.runs.selectExpr(
            "coalesce(max(run_id), 0)", "max_by(status, run_id)"
        ).first()
        run_states = store.marks.get(_OPEN_RUNS, {})
        model_config = [enricher.model.name, enricher.prompt.version]
        last_state = (
            run_states.get(str(last_id))
            if last_status == vocabulary.IN_PROGRESS
            else None
        )
        if last_state and (last_state["task"]["purpose"], last_state["asked"]) == (
            spec.purpose,
            model_config,
        ):
            logger.info("Taking up run %d, which stopped", last_id)
            run_id = last_id
            now = datetime.fromisoformat(last_state["started_at"])
            appends = {}
        else:
            run_id = last_id + 1
            appends = {
                tables.ENRICHMENT_RUNS: merges.open_runs(
                    _run_id_row(store.spark, run_id), *model_config, now
                )
            }
        run_states = run_states | {
            str(run_id): {
                "task": asdict(spec),
                "asked": model_config,
                "started_at": now.isoformat(),
            }
        }
        return cls(
            run_id,
            spec,
            Update(
                store.commit(Changes(append=appends, marks={_OPEN_RUNS: run_states})),
                now,
            ),
        )

    @classmethod
    def reopen(cls, store: Store, run_id: int, enricher: Enricher) -> _OpenRun:
        """Restore an interrupted run. Raises ``ValueError`` if ``enricher`` uses a different model or prompt."""
        state = store.marks[_OPEN_RUNS][str(run_id)]
        if state["asked"] != [enricher.model.name, enricher.prompt.version]:
            raise ValueError(
                "Run {} must be finished with model {} and prompt {}".format(
                    run_id, *state["asked"]
                )
            )
        return cls(
            run_id,
            _RunSpec(**state["task"]),
            Update(store, datetime.fromisoformat(state["started_at"])),
        )

    def finish(self, enricher: Enricher) -> tuple[RunReport, DataFrame]:
        """Execute the run and commit its rows with the closed ledger row. Returns the report and enriched records."""
        store = self.update.store
        enriched, stages, member_upsert = (
            self._load if self.task.load else self._review
        )(enricher)
        enriched = with_version_and_record_no(enriched, self.run_id)
        observation = Observation()
        changes = self.update.enrichments(enriched, self.run_id) | self.update.log(
            enriched, stages, observation
        )
        draft_store = store.draft(member_upsert | changes)

        counts = observation.get
        counts_df = _run_id_row(store.spark, self.run_id).withColumns(
            {name: lit(counts[name]) for name in counts}
        )
        counts["run_id"] = self.run_id
        still_open = {
            key: state
            for key, state in store.marks[_OPEN_RUNS].items()
            if key != str(self.run_id)
        }
        marks = Changes(
            marks={_OPEN_RUNS: still_open}
            | ({self.task.done_mark: counts} if self.task.done_mark else {})
        )
        feed_changes = (
            self._feed(draft_store, enriched) if self.task.feed_date else Changes()
        )
        report = RunReport(
            draft_store.commit(self.update.ledger(counts_df) | feed_changes | marks),
            **counts,
        )
        logger.info(
            "Run %d enriched %d records; %d failed",
            report.run_id,
            report.enriched,
            report.failed,
        )
        return report, enriched

    def _records(self) -> DataFrame:
        records = saved_records(
            self.update.store.spark, f"{self.update.store.path}/{self.task.load}"
        )
        return records.withColumn("record_id", struct("file_id", "row_index"))

    def _load(self, enricher: Enricher) -> tuple[DataFrame, Sequence[str], Changes]:
        records = self._records()
        enriched, (member_ids, member_upsert) = run_concurrently(
            records.sparkSession,
            lambda: self._enrich(
                enricher, records.select("record_id", "member_name", "bio_or_comment")
            ),
            lambda: self.update.members(merges.latest_per_name(records)),
        )
        return (
            with_member_ids(enriched, records, member_ids),
            BOTH_STAGES,
            member_upsert,
        )

    def _review(self, enricher: Enricher) -> tuple[DataFrame, Sequence[str], Changes]:
        review_queue = search.find_low_confidence_members(
            self.update.store, self.task.threshold
        ).selectExpr(
            "member_id AS record_id",
            "member_id",
            "member_name",
            "bio_or_comment",
            "persona_type AS old_persona",
            "confidence_score AS old_confidence",
        )
        return (
            self._enrich(enricher, stage(review_queue)),
            [vocabulary.ENRICHMENT],
            Changes(),
        )

    def _enrich(self, enricher: Enricher, records: DataFrame) -> DataFrame:
        return enrich_or_halt(self.update.store, enricher, records, self.run_id)

    def _feed(self, draft_store: Store, enriched: DataFrame) -> Changes:
        changes = member_changes(
            self.update.store,
            draft_store,
            stage(enriched.select("member_id").distinct()),
        )
        feed_rows = changes.withColumns(
            {"load_date": lit(self.task.feed_date), "run_id": lit(self.run_id)}
        )
        return Changes(
            append={
                MEMBER_CHANGES: feed_rows,
                PROCESSED_FILES: self._records().select("file_id").distinct(),
            }
        )


def _run_id_row(spark: SparkSession, run_id: int) -> DataFrame:
    return spark.range(run_id, run_id + 1, numPartitions=1).toDF("run_id")


def enrich_uploads(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    enricher: Enricher,
    now: datetime | None = None,
    load_key: str | None = None,
    names: str = CSV_NAMES,
    encoding: str | None = None,
) -> RunReport:
    """Run the main job: clean CSV uploads, upsert members by name, enrich every bio and store the results.

    The store is created if missing, and rejected rows are saved under its ``loads`` folder. No table is modified
    if the input is missing, no row is valid or the model cannot be initialized. Reloading the same files
    creates a new run, unless a completed run has already used the idempotency key ``load_key``.
    ``names`` selects the files in a folder and ``encoding`` sets their encoding, as in ``read_uploads``.
    """
    store = Store.open(spark, store_path, missing_ok=True)
    done_mark = f"load:{load_key}" if load_key else None
    if done_mark in store.marks:
        return RunReport(store, **store.marks[done_mark])
    blocks = read_uploads(spark, input_path, names=names, encoding=encoding)
    return enrich_blocks(store, blocks, input_path, enricher, now, done_mark)


def enrich_blocks(
    store: Store,
    blocks: DataFrame,
    source: str,
    enricher: Enricher,
    now: datetime | None = None,
    done_mark: str | None = None,
    feed_date: date | None = None,
) -> RunReport:
    """Ingest and enrich upload blocks in a single run, resuming an interrupted run with the same ``source``."""
    now = resolve_now(now)
    load_folder = f"loads/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    if not ingest_blocks(blocks, f"{store.path}/{load_folder}", now).accepted:
        logger.warning("%s holds no valid record; the store is unchanged", source)
        return RunReport(store)
    spec = _RunSpec(
        f"load {source}",
        load_folder,
        done_mark,
        feed_date=feed_date and feed_date.isoformat(),
    )
    report, _ = _OpenRun.start(store, spec, enricher, now).finish(enricher)
    return report


def reenrich_doubtful(
    store: Store,
    enricher: Enricher,
    threshold: float = vocabulary.REVIEW_THRESHOLD,
    now: datetime | None = None,
) -> DataFrame:
    """Re-enrich low-confidence members in a new run and return their old and new classifications.

    The new result becomes current even if its confidence is lower, unless it cannot be stored.
    """
    spec = _RunSpec(f"below {threshold}", threshold=threshold)
    _, enriched = _OpenRun.start(store, spec, enricher, resolve_now(now)).finish(
        enricher
    )
    return enriched.selectExpr(
        "member_id",
        "old_persona",
        "old_confidence",
        "outcome",
        "coalesce(persona, old_persona) AS new_persona",
        "coalesce(confidence_score, old_confidence) AS new_confidence",
    ).withColumn("still_low", col("new_confidence") < threshold)


def resume_stopped_runs(
    store: Store, enricher: Enricher, now: datetime | None = None
) -> DataFrame:
    """Finish the in-progress runs, each under its own version. Returns one row per enriched member.

    A run opened by this library resumes from its saved records and replies, as if it had never been interrupted; this
    requires the same model and prompt. An imported run has only its audit log, so the members it loaded but never
    processed are enriched. Per-upload runs are skipped because their own jobs resume them.
    """
    enricher.model.check()
    open_run_ids = [int(run_id) for run_id in store.marks.get(_OPEN_RUNS, {})]
    results = []
    for (run_id,) in sorted(
        _get_stopped_runs(store).filter(col("run_id").isin(open_run_ids)).collect()
    ):
        report, enriched = _OpenRun.reopen(store, run_id, enricher).finish(enricher)
        store, results = report.store, [*results, enriched]
    results.append(_resume_from_log(store, enricher, now))

    result_fields = "enrichment_version AS run_id, record_no, outcome, persona AS persona_type, confidence_score"
    all_results = union_all(
        df.selectExpr("member_id", f"struct({result_fields}) AS result")
        for df in results
    )
    latest = all_results.groupBy("member_id").agg(F.max("result").alias("result"))
    return latest.select("member_id", "result.*").drop("record_no")


def _get_stopped_runs(store: Store) -> DataFrame:
    in_progress_runs = store.runs.filter(
        col("status") == vocabulary.IN_PROGRESS
    ).select("run_id")
    return in_progress_runs.join(store.read(UPLOAD_RUNS), "run_id", "left_anti")


def _resume_from_log(
    store: Store, enricher: Enricher, now: datetime | None
) -> DataFrame:
    """Enrich members logged as loaded but not yet processed, and close the runs that do not halt."""
    stopped_runs = _get_stopped_runs(store)
    pending = (
        audits.find_unenriched_members(store)
        .join(stopped_runs, "run_id")
        .selectExpr("*", "member_id AS record_id")
    )
    journal_path = reply_journal_path(store, f"resume-{store.version}")
    enriched, halts = enrich_until_outage(enricher, stage(pending), journal_path)
    enriched = with_version_and_record_no(enriched, col("run_id"))
    min_run_id = stopped_runs.agg(F.min("run_id")).first()[0]
    if min_run_id is not None:
        update = Update(store, resolve_now(now))
        enrichment_changes, ledger_changes = run_concurrently(
            store.spark,
            lambda: update.enrichments(enriched, min_run_id)
            | update.log(enriched, [vocabulary.ENRICHMENT]),
            lambda: update.ledger(
                _compute_final_counts(
                    store, stopped_runs.join(halts, "run_id", "left_anti"), enriched
                )
            ),
        )
        store.commit(enrichment_changes | ledger_changes)
    return enriched


def _compute_final_counts(
    store: Store, stopped_runs: DataFrame, resumed_records: DataFrame
) -> DataFrame:
    """Sum each run's enriched and failed counts from before and after its interruption."""
    error_counts = audits.count_logged_enrichments(
        store.log.filter(col("status") == vocabulary.ERROR), store.runs
    )
    return (
        stopped_runs.join(
            audits.count_personas_per_run(store.personas), "run_id", "left"
        )
        .join(error_counts, "run_id", "left")
        .join(
            resumed_records.groupBy("run_id").agg(*merges.outcome_count_columns()),
            "run_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "run_id",
            "persona_rows + enriched AS enriched",
            "logged_errors + failed AS failed",
        )
    )
