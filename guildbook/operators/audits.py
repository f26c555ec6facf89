"""Data quality audits of the store: missing enrichments, integrity violations, run reconciliation, repeated failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, when

from guildbook import vocabulary
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.merges import LINK_KEY
from guildbook.operators.ordering import as_of_join, group_consecutive_rows
from guildbook.operators.profiles import current_personas
from guildbook.sources.scratch import stage
from guildbook.sources.store import Store

INTEGRITY_CHECKS = (
    "persona_without_member",
    "link_without_member",
    "log_without_member",
    "link_without_skill",
    "persona_without_run",
    "log_name_mismatch",
    "wrong_current_flag",
)


def is_logged(processing_stage: str, status: str | None = None) -> Column:
    """Return a predicate matching audit log rows with the given stage and, optionally, status."""
    in_stage = col("processing_stage") == processing_stage
    return in_stage if status is None else in_stage & (col("status") == status)


def enrichment_backlog(store: Store) -> DataFrame:
    """Return members whose classification is missing, a fallback, an unlisted label or older than their profile."""
    persona = col("persona_type")
    reason = (
        when(persona.isNull(), "never")
        .when(persona.isin(*vocabulary.FALLBACK_PERSONAS), "fallback")
        .when(~persona.isin(*vocabulary.KNOWN_PERSONAS), "unlisted")
        .when(col("updated_at") > col("classified_at"), "stale")
    )
    return (
        store.members.join(current_personas(store), "member_id", "left")
        .select(
            "member_id",
            "member_name",
            reason.alias("reason"),
            "persona_type",
            "enrichment_version",
        )
        .filter("reason IS NOT NULL")
    )


def find_integrity_violations(store: Store) -> DataFrame:
    """Return the key and ``check_name`` of every row that fails one of ``INTEGRITY_CHECKS``."""
    member_ids = store.members.select("member_id")
    personas = store.personas.select("persona_id", "member_id", "enrichment_version")
    links = store.links.select(*LINK_KEY)
    run_ids = store.runs.selectExpr("run_id AS enrichment_version")

    def find_orphans(
        check_name: str, child_rows: DataFrame, parent_keys: DataFrame, spread_by: str
    ) -> DataFrame:
        orphans = skew_aware_join(
            child_rows,
            parent_keys,
            parent_keys.columns[0],
            "left_anti",
            spread_by=spread_by,
        )
        return orphans.withColumn("check_name", lit(check_name))

    return union_all(
        [
            find_orphans("persona_without_member", personas, member_ids, "persona_id"),
            find_orphans("persona_without_run", personas, run_ids, "persona_id"),
            find_orphans(
                "link_without_member", links, member_ids, "enrichment_version"
            ),
            find_orphans(
                "link_without_skill",
                links,
                store.skills.select("skill_id"),
                "member_id",
            ),
            _log_violations(store),
            _flag_violations(store),
        ]
    )


def _log_violations(store: Store) -> DataFrame:
    stored_names = store.members.selectExpr("member_id", "member_name AS stored_name")
    return (
        skew_aware_join(
            store.log.filter("member_id IS NOT NULL"),
            stored_names,
            "member_id",
            "left",
            spread_by="log_id",
        )
        .filter("stored_name IS NULL OR stored_name != member_name")
        .selectExpr(
            "log_id",
            "member_id",
            "if(stored_name IS NULL, 'log_without_member', 'log_name_mismatch') AS check_name",
        )
    )


def _flag_violations(store: Store) -> DataFrame:
    """Return persona rows that are either flagged as current or the member's latest, but not both."""
    latest_personas = store.personas.groupBy("member_id").agg(
        F.max("persona_id").alias("persona_id")
    )
    return (
        latest_personas.unionByName(
            store.flagged_personas.select("member_id", "persona_id")
        )
        .groupBy("member_id", "persona_id")
        .count()
        .filter("count = 1")
        .selectExpr("persona_id", "member_id", "'wrong_current_flag' AS check_name")
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per check, including checks with none."""
    counts = violations.agg(
        *(count_if(col("check_name") == name).alias(name) for name in INTEGRITY_CHECKS)
    )
    return counts.unpivot([], list(INTEGRITY_CHECKS), "check_name", "violations")


def count_logged_enrichments(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count logged successes and errors per ``run_id``.

    The log has no run ID, so each row is attributed to the most recently started run. If no run starts in a
    given minute, all of its rows belong to the same run, so they are pre-aggregated before the as-of join.
    """
    run_starts = runs.selectExpr("run_id", "unix_micros(run_timestamp) AS time")
    entries = log.filter(is_logged(vocabulary.ENRICHMENT)).selectExpr(
        "log_id", "status", "unix_micros(logged_at) AS time"
    )
    minute_expr = "time - pmod(time, 60000000) AS minute"
    boundary_minutes = run_starts.selectExpr(
        minute_expr, "true AS is_divided"
    ).distinct()
    counts = (
        skew_aware_join(
            entries.selectExpr("*", minute_expr),
            boundary_minutes,
            "minute",
            "left",
            spread_by="log_id",
        )
        .groupBy(expr("if(is_divided, time, minute) AS time"))
        .agg(
            count_if(col("status") == vocabulary.SUCCESS).alias("successes"),
            count_if(col("status") == vocabulary.ERROR).alias("errors"),
        )
    )
    return (
        as_of_join(counts, run_starts, "time", tie="run_id")
        .groupBy("matched.run_id")
        .agg(
            F.sum("successes").alias("logged_success"),
            F.sum("errors").alias("logged_errors"),
        )
    )


def count_personas_per_run(personas: DataFrame) -> DataFrame:
    """Count stored personas per ``run_id`` as ``persona_rows``."""
    return personas.groupBy(col("enrichment_version").alias("run_id")).agg(
        count("*").alias("persona_rows")
    )


def reconcile_runs(store: Store) -> DataFrame:
    """Return runs that never finished, or whose record count differs from the audit log or the stored personas."""
    count_columns = ["logged_success", "logged_errors", "persona_rows"]
    finding = when(~col("status").eqNullSafe(vocabulary.COMPLETED), "unfinished").when(
        ~expr(
            "records_processed <=> logged_success AND records_processed <=> persona_rows"
        ),
        "mismatch",
    )
    return (
        store.runs.join(
            count_logged_enrichments(store.log, store.runs), "run_id", "left"
        )
        .join(count_personas_per_run(store.personas), "run_id", "left")
        .fillna(0, count_columns)
        .select("run_id", finding.alias("finding"), "records_processed", *count_columns)
        .filter("finding IS NOT NULL")
    )


def find_unenriched_members(store: Store) -> DataFrame:
    """Return stored members that an interrupted run ingested but never enriched, with its ``run_id``.

    A run is opened after its members are ingested, so each ingestion is attributed to the next run to start.
    """
    is_ingested = is_logged(vocabulary.INGESTION, vocabulary.SUCCESS)
    pending_members = (
        store.log.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(max_by(when(is_ingested, col("logged_at")), "log_id").alias("logged_at"))
        .filter("logged_at IS NOT NULL")
    )
    runs = store.runs.selectExpr("run_id", "run_timestamp AS logged_at", "status")
    return (
        as_of_join(pending_members, runs, "logged_at", tie="run_id", forward=True)
        .filter(col("matched.status") == vocabulary.IN_PROGRESS)
        .join(store.members, "member_id")
        .select("member_id", "member_name", "bio_or_comment", "matched.run_id")
    )


def find_failure_streaks(log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each member's streaks of at least ``min_failures`` consecutive enrichment failures."""
    entries = log.filter(
        is_logged(vocabulary.ENRICHMENT) & col("member_id").isNotNull()
    ).select(
        "member_id",
        "log_id",
        "logged_at",
        "error_message",
        (col("status") == vocabulary.ERROR).alias("failed"),
    )
    candidates = stage(
        entries.filter("failed")
        .groupBy("member_id")
        .count()
        .filter(col("count") >= min_failures)
    )
    entries = skew_aware_join(
        entries, candidates, "member_id", "left_semi", spread_by="log_id"
    )
    return (
        group_consecutive_rows(entries, "member_id", ["log_id"], "failed")
        .filter(col("failed") & (col("length") >= min_failures))
        .selectExpr(
            "first.log_id AS first_log_id",
            "member_id",
            "length AS failures",
            "first.logged_at AS started_at",
            "last.logged_at AS ended_at",
            "last.error_message AS last_error",
            "following IS NULL AS ongoing",
        )
    )
