"""Enrich submitted profiles in concurrent runs, one per upload, so that an outage halts only the affected runs.

``open_runs`` loads the members and queues the records. ``finish_runs`` enriches the queue and commits each run
atomically. A halted run stays in progress and queued; call ``finish_runs`` again once the model is available.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, min_by

from guildbook import vocabulary
from guildbook.functions.dates import resolve_now
from guildbook.jobs.submissions import UPLOAD_RUNS, prepare_upload_runs
from guildbook.jobs.updates import (
    Update,
    create_retry_journal,
    reply_journal_path,
    with_member_ids,
)
from guildbook.operators import merges
from guildbook.operators.enrichment import Enricher
from guildbook.operators.joins import skew_aware_join
from guildbook.operators.ordering import with_row_number
from guildbook.operators.outages import enrich_until_outage
from guildbook.parallelism import run_concurrently
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import Table

logger = logging.getLogger(__name__)

# Maps each record to its run and its reserved persona id.
RUN_RECORDS = Table(
    "run_records",
    dict.fromkeys(["record_id", "upload_id", "run_id", "persona_id"], "bigint"),
)
QUEUED_RECORDS = Table(
    "queued_records",
    RUN_RECORDS.columns
    | {"record_no": "bigint", "member_id": "bigint"}
    | dict.fromkeys(["member_name", "bio_or_comment", "tag"], "string"),
)
RUN_HALTS = Table(
    "run_halts", {"run_id": "bigint", "halted_at": "bigint", "noticed_at": "timestamp"}
)

_JOURNAL_MARK = "upload_journal"


def open_runs(
    store: Store, records: DataFrame, enricher: Enricher, now: datetime | None = None
) -> Store:
    """Open a run for each new upload in the cleaned ``records``, load its members and queue its records.

    Persona ids are reserved up front in record order, so a run that finishes late never supersedes the persona of a
    later record, and the final state is the same as without an outage.
    """
    update = Update(store, resolve_now(now))
    records = (
        records
        if "tag" in records.columns
        else records.withColumn("tag", lit(None).cast("string"))
    )
    records = stage(
        skew_aware_join(
            records,
            store.read(UPLOAD_RUNS),
            "upload_id",
            "left_anti",
            spread_by="record_id",
        )
    )
    if not (record_count := records.count()):
        return store
    (runs, run_changes), (member_ids, member_changes) = run_concurrently(
        store.spark,
        lambda: prepare_upload_runs(update, records, enricher),
        lambda: update.members(merges.latest_per_name(records)),
    )
    run_records = skew_aware_join(records, runs, "upload_id", spread_by="record_id")
    queued = with_row_number(
        with_member_ids(run_records, records, member_ids), ["record_id"], "record_no"
    )
    queued = queued.withColumn(
        "persona_id", col("record_no") + update.highest.persona_id
    )
    log_changes = update.log(
        queued.withColumn("outcome", lit(vocabulary.OK)), [vocabulary.INGESTION]
    )
    high_water_marks = update.noted_ids(
        persona_id=update.highest.persona_id + record_count
    )
    queue_changes = Changes(append={RUN_RECORDS: queued, QUEUED_RECORDS: queued})
    return store.commit(
        run_changes | member_changes | log_changes | queue_changes | high_water_marks
    )


def finish_runs(store: Store, enricher: Enricher, now: datetime | None = None) -> Store:
    """Enrich the queued records, then commit and close every run not halted by the policy's circuit breaker.

    A halted run writes no personas or links and is recorded in ``RUN_HALTS``. Its completed model calls are reused
    when it resumes. This is a no-op if the queue is empty. Raises ``ValueError`` unless ``enricher`` uses the model
    and prompt the runs were opened with.
    """
    queued = store.read(QUEUED_RECORDS)
    update = Update(store, resolve_now(now))
    queued_runs = store.runs.join(queued.select("run_id").distinct(), "run_id")
    min_run_id, model_configs = queued_runs.agg(
        F.min("run_id"), collect_set(array("model_name", "prompt_version"))
    ).first()
    if min_run_id is None:
        return store
    if model_configs != [[enricher.model.name, enricher.prompt.version]]:
        raise ValueError(
            f"The queued runs must be finished with the model and prompt {model_configs}"
        )
    enricher.model.check()

    journal = store.marks.get(_JOURNAL_MARK) or f"uploads-{store.version}"
    enriched, halts = enrich_until_outage(
        enricher, queued, reply_journal_path(store, journal)
    )
    enriched = stage(
        enriched.drop("raw_response").withColumn("enrichment_version", col("run_id"))
    )
    if halted_count := halts.count():
        logger.warning(
            "%d runs have halted because the model kept failing; finish them when it is back",
            halted_count,
        )
    queue_changes = Changes(
        replace={
            QUEUED_RECORDS: skew_aware_join(
                queued, halts, "run_id", "left_semi", spread_by="record_id"
            )
        },
        append={RUN_HALTS: halts.withColumn("noticed_at", lit(update.now))},
        marks={
            _JOURNAL_MARK: (
                create_retry_journal(store, journal) if halted_count else None
            )
        },
    )
    changes = update.enrichments(enriched, min_run_id, col("persona_id"))
    changes |= update.log(enriched, [vocabulary.ENRICHMENT])
    return store.commit(
        changes
        | update.ledger(enriched.groupBy("run_id").agg(*merges.outcome_count_columns()))
        | queue_changes
    )


def record_outcomes(store: Store) -> DataFrame:
    """Return each record with its upload, the record at which its run first halted, and its stored persona, if any."""
    halts = stage(
        store.read(RUN_HALTS)
        .groupBy("run_id")
        .agg(min_by("halted_at", "noticed_at").alias("halted_at"))
    )
    records = skew_aware_join(
        store.read(RUN_RECORDS), halts, "run_id", "left", spread_by="record_id"
    )
    return records.join(store.personas, "persona_id", "left").select(
        "record_id", "upload_id", "halted_at", "persona_type", "confidence_score"
    )
