"""Recovery jobs that reassign rows stored under the wrong member id and restore quarantined rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, unix_micros

from guildbook import vocabulary
from guildbook.jobs.repairs import (
    ROW_KEYS,
    noted_ids,
    row_identifier_columns,
    with_is_latest,
    with_reasons,
)
from guildbook.operators.audits import is_logged
from guildbook.operators.joins import skew_aware_join, prefilter_by_keys, union_all
from guildbook.operators.merges import LINK_KEY
from guildbook.operators.ordering import as_of_join
from guildbook.parallelism import run_concurrently
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import (
    MEMBER_PERSONAS,
    MEMBER_SKILLS,
    PROCESSING_LOG,
    QUARANTINE_TABLES,
    Table,
)

MOVED_ROWS = Table(
    "moved_rows",
    {
        "table_name": "string",
        "row_key": "string",
        "old_member_id": "bigint",
        "new_member_id": "bigint",
        "kept": "boolean",
        "is_current": "boolean",
    },
)


def reattach_misfiled_rows(store: Store, within_seconds: float = 1.0) -> DataFrame:
    """Reassign personas, links and log rows with the wrong member id to the member named in the audit log.

    A log row is matched to a member by exact name, provided that name is unique. A persona or link is matched to the
    first enrichment logged under the same id at most ``within_seconds`` after its creation. Links that end up sharing a
    key are deduplicated, keeping the latest. Members who gain or lose a persona have their latest one marked current.

    A single commit updates all three tables and appends the moves to ``MOVED_ROWS``. Returns those moves. The job is
    idempotent.
    """
    owners = store.members.groupBy("member_name").agg(
        F.min("member_id").alias("owner"), count("*").alias("bearers")
    )
    owners = stage(owners.filter("bearers = 1").drop("bearers"))
    log = skew_aware_join(
        store.log.filter("member_id IS NOT NULL"),
        owners,
        "member_name",
        "left",
        spread_by="log_id",
    )
    moved_log = stage(_reassign_to_owner(log))

    # An id can only have misassigned rows if another member's enrichment was logged under it.
    candidate_ids = stage(
        moved_log.filter(is_logged(vocabulary.ENRICHMENT))
        .selectExpr("former_id AS member_id")
        .distinct()
    )
    enrichment_log = _filter_by_member_ids(
        log.filter(is_logged(vocabulary.ENRICHMENT)), candidate_ids, PROCESSING_LOG
    )
    candidate_rows = union_all(
        _filter_by_member_ids(store.read(table), candidate_ids, table)
        for table in (MEMBER_PERSONAS, MEMBER_SKILLS)
    )
    joined_df = as_of_join(
        candidate_rows.withColumn("time", unix_micros("created_at")),
        enrichment_log.selectExpr(
            "member_id", "unix_micros(logged_at) AS time", "log_id", "owner"
        ),
        "time",
        tie="log_id",
        key="member_id",
        forward=True,
    )
    within_tolerance = joined_df.filter(
        col("matched.time") - col("time") <= round(within_seconds * 1_000_000)
    )
    moved = stage(
        _reassign_to_owner(
            within_tolerance.withColumn("owner", col("matched.owner"))
        ).drop("matched")
    )

    (personas, persona_changes), (links, link_changes) = run_concurrently(
        store.spark,
        lambda: _reassign_personas(store, moved.filter("persona_id IS NOT NULL")),
        lambda: _reassign_links(store, moved.filter("skill_id IS NOT NULL")),
    )

    def build_move_records(
        table: Table, df: DataFrame, kept: str = "true", is_current: str = "NULL"
    ) -> DataFrame:
        original_rows = df.withColumnsRenamed(
            {"member_id": "new_member_id"}
        ).withColumn("member_id", col("former_id"))
        audit_columns = {
            "old_member_id": col("former_id"),
            "kept": expr(kept),
            "is_current": expr(is_current),
        }
        return MOVED_ROWS.conform(
            original_rows.withColumns(audit_columns).select(
                "*", *row_identifier_columns(table)
            )
        )

    move_dfs = (
        build_move_records(MEMBER_PERSONAS, personas, is_current="is_current"),
        build_move_records(MEMBER_SKILLS, links, kept="kept"),
        build_move_records(PROCESSING_LOG, moved_log),
    )
    moves = stage(union_all(move_dfs))
    if not moves.isEmpty():
        log_changes = Changes(
            upsert={PROCESSING_LOG: moved_log}, append={MOVED_ROWS: moves}
        )
        store.commit(persona_changes | link_changes | log_changes | noted_ids(store))
    return moves


def restore_quarantined_rows(
    spark: SparkSession, store_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Restore quarantined rows whose member, skill and run now exist, preserving their original values and ids.

    By default, reads the quarantine tables that ``repair_store`` writes to the store itself; ``quarantine_path`` can
    point to another store or a plain folder with those three tables. A row is ``superseded`` if its key exists in the
    store or in a later quarantined row, ``waiting`` if it still has a dangling reference, and ``restored`` otherwise.
    Only waiting rows stay in quarantine, with updated reasons. Members who regain a persona have their latest one
    marked current.

    Returns every quarantined row with its ``action``, ``reasons`` and its member's resulting ``current_persona_id``.
    The store is committed first, so a retry after an interruption treats already restored rows as superseded.
    """
    store = Store.open(spark, store_path)
    quarantine = Store.open(
        spark, quarantine_path or store_path, imported=list(QUARANTINE_TABLES.values())
    )
    classified = run_concurrently(
        spark,
        *(
            partial(_classify_quarantined_rows, store, quarantine, table)
            for table in QUARANTINE_TABLES
        ),
    )
    classified = dict(zip(QUARANTINE_TABLES, classified))
    restored = {
        table: df.filter("action = 'restored'") for table, df in classified.items()
    }

    restored_personas = restored.pop(MEMBER_PERSONAS).select(
        *MEMBER_PERSONAS.columns, lit(True).alias("is_new")
    )
    existing_personas = _filter_by_member_ids(
        store.personas,
        stage(restored_personas.select("member_id").distinct()),
        MEMBER_PERSONAS,
    )
    personas = _mark_latest_current(
        union_all([restored_personas, existing_personas])
    ).filter("is_new OR is_reflagged")
    changes = Changes(append=restored, upsert={MEMBER_PERSONAS: personas})
    waiting = {
        QUARANTINE_TABLES[table]: df.filter("action = 'waiting'")
        for table, df in classified.items()
    }

    report_columns = ["quarantine_id", "member_id", "action", "reasons"]
    report = union_all(
        df.select(*row_identifier_columns(table), *report_columns)
        for table, df in classified.items()
    )
    if quarantine.path == store.path:
        store = store.commit(changes | Changes(replace=waiting))
    else:
        store = (
            store
            if report.filter("action = 'restored'").isEmpty()
            else store.commit(changes)
        )
        quarantine.commit(Changes(replace=waiting))

    flagged_personas = _filter_by_member_ids(
        store.flagged_personas,
        stage(report.select("member_id").distinct()),
        MEMBER_PERSONAS,
    )
    current_persona_ids = stage(
        flagged_personas.groupBy("member_id").agg(
            F.max("persona_id").alias("current_persona_id")
        )
    )
    return skew_aware_join(
        report, current_persona_ids, "member_id", "left", spread_by="quarantine_id"
    ).select(
        "table_name",
        "quarantine_id",
        "row_key",
        "member_id",
        "action",
        "reasons",
        "current_persona_id",
    )


def _filter_by_member_ids(
    df: DataFrame, member_ids: DataFrame, table: Table
) -> DataFrame:
    return skew_aware_join(
        df, member_ids, "member_id", "left_semi", spread_by=ROW_KEYS[table][-1]
    )


def _reassign_to_owner(df: DataFrame) -> DataFrame:
    """Return rows owned by another member, with ``owner`` as their ``member_id`` and the old id as ``former_id``."""
    misassigned = df.filter("owner != member_id")
    return misassigned.withColumnRenamed("member_id", "former_id").withColumnRenamed(
        "owner", "member_id"
    )


def _mark_latest_current(personas: DataFrame) -> DataFrame:
    """Mark only each member's latest persona as current, setting ``is_reflagged`` where the flag changed.

    ``personas`` must include every persona of the members it covers.
    """
    is_last = col("is_last")
    flags = {
        "is_reflagged": ~is_last.eqNullSafe(col("is_current")),
        "is_current": is_last,
    }
    return with_is_latest(personas, personas).withColumns(flags)


def _reassign_personas(store: Store, moved: DataFrame) -> tuple[DataFrame, Changes]:
    """Return the moved personas with updated flags, and an upsert of those and any others whose flag changed."""
    affected_ids = stage(
        moved.selectExpr("explode(array(former_id, member_id)) AS member_id").distinct()
    )
    unmoved = _filter_by_member_ids(store.personas, affected_ids, MEMBER_PERSONAS).join(
        moved, "persona_id", "left_anti"
    )
    personas = _mark_latest_current(
        union_all([unmoved, moved.select(*MEMBER_PERSONAS.columns, "former_id")])
    )
    changed = stage(personas.filter("former_id IS NOT NULL OR is_reflagged"))
    return changed.filter("former_id IS NOT NULL"), Changes(
        upsert={MEMBER_PERSONAS: changed}
    )


def _reassign_links(store: Store, moved: DataFrame) -> tuple[DataFrame, Changes]:
    """Return the moved links with a ``kept`` flag, and a full table overwrite, since moving a link changes its key."""
    moved = moved.select(*MEMBER_SKILLS.columns, "former_id")
    unmoved = store.links.join(
        moved.withColumn("member_id", col("former_id")), LINK_KEY, "left_anti"
    )
    conflicting = unmoved.join(moved, LINK_KEY, "left_semi").withColumn(
        "former_id", col("member_id")
    )
    latest_expr = expr(
        "max(struct(created_at, former_id AS winner, confidence)) AS newest"
    )
    latest_links = stage(
        moved.unionByName(conflicting)
        .groupBy(*LINK_KEY)
        .agg(latest_expr)
        .select(*LINK_KEY, "newest.*")
    )
    links = unmoved.join(latest_links, LINK_KEY, "left_anti").unionByName(
        latest_links.drop("winner")
    )
    flagged_links = moved.join(
        latest_links.select(*LINK_KEY, "winner"), LINK_KEY
    ).withColumn("kept", expr("former_id = winner"))
    return flagged_links, (
        Changes() if latest_links.isEmpty() else Changes(replace={MEMBER_SKILLS: links})
    )


def _classify_quarantined_rows(
    store: Store, quarantine: Store, table: Table
) -> DataFrame:
    """Return a table's quarantined rows with recomputed ``reasons`` and the ``action`` to take."""
    key = struct(*ROW_KEYS[table]).alias("key")
    quarantined = with_reasons(
        store,
        table,
        quarantine.read(QUARANTINE_TABLES[table]).drop("reasons").select("*", key),
    )
    existing_keys = prefilter_by_keys(
        store.read(table).select(key, lit(True).alias("is_stored")), quarantined, "key"
    )
    latest_per_new_key = (
        union_all([quarantined.select("key", "quarantine_id"), existing_keys])
        .groupBy("key")
        .agg(
            F.max("quarantine_id").alias("quarantine_id"),
            expr("count(is_stored) = 0 AS is_free"),
        )
        .filter("is_free")
    )
    action = "CASE WHEN is_free IS NULL THEN 'superseded' WHEN size(reasons) > 0 THEN 'waiting' ELSE 'restored' END"
    return stage(
        quarantined.join(
            latest_per_new_key.drop("key"), "quarantine_id", "left"
        ).withColumn("action", expr(action))
    )
