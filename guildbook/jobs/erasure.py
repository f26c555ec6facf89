"""Handle right-to-erasure requests by deleting members from every table that references them by id or name."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from guildbook.functions.dates import resolve_now
from guildbook.functions.text import normalize_name, value_of
from guildbook.jobs.recovery import MOVED_ROWS
from guildbook.jobs.repairs import LINK_MERGES, ROW_KEYS, noted_ids
from guildbook.jobs.upkeep import index_places
from guildbook.jobs.upload_runs import QUEUED_RECORDS
from guildbook.operators.joins import (
    skew_aware_join,
    prefilter_by_keys,
    push_down_key_filter,
    union_all,
)
from guildbook.operators.lookups import normalize_requested_names
from guildbook.operators.member_changes import DELETE, MEMBER_CHANGES
from guildbook.operators.places import INDEXED_FOLDERS
from guildbook.parallelism import run_concurrently
from guildbook.sources import tables
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import Table
from guildbook.streaming import intake, monitors

logger = logging.getLogger(__name__)

# Tables with per-person rows. The place index is excluded because it is rebuilt from the remaining members.
PII_TABLES = (
    tables.MEMBERS,
    *ROW_KEYS,
    *tables.QUARANTINE_TABLES.values(),
    MEMBER_CHANGES,
    LINK_MERGES,
    MOVED_ROWS,
    QUEUED_RECORDS,
    tables.CLEAN_RECORDS,
    tables.REJECTED_ROWS,
    intake.REJECTED_PROFILES,
    intake.LAST_RECORDS,
    monitors.REVIEW_QUEUE,
    monitors.ENRICHMENT_LAG,
    monitors.ENRICHMENTS_SEEN,
)

# Rejected rows store the raw, unnormalized name.
_RAW_NAME_EXPRS = {
    tables.REJECTED_ROWS: "raw_data['member_name']",
    intake.REJECTED_PROFILES: "member_name",
}
_OWNER_ID_COLUMNS = {MOVED_ROWS: "new_member_id"}


def erase_members(
    store: Store, names: DataFrame | Sequence[str], now: datetime | None = None
) -> DataFrame:
    """Delete, in one commit, every row that matches one of the raw ``names`` or the id of a member with that name.

    Matching on both catches failed inserts, which have no id, and rows stored under another member's id. The ids of
    previously purged members are looked up in the change feed. Each erased member's feed entries are replaced by a
    ``delete`` event that identifies them only by id, so consumers can erase them too. Erased ids are never reused.

    Only tables with matching rows are rewritten, and the job is idempotent. Returns a summary that contains no names:
    the ``erased_rows`` count per ``table_name`` and ``member_id``.

    No files are deleted. Folders that the new version no longer references are logged; the erasure is permanent once
    those, all older folders, and the store's ``loads`` and ``replies`` have been expired. A later load or a resumed run
    that contains an erased name will insert it again.
    """
    requested_names = normalize_requested_names(store.spark, names)
    id_lookups = (
        store.read(table).select("member_id", "member_name")
        for table in (tables.MEMBERS, MEMBER_CHANGES)
    )
    candidates = prefilter_by_keys(
        push_down_key_filter(union_all(id_lookups), requested_names, "member_name"),
        requested_names,
        "member_name",
    ).distinct()
    ids = stage(
        candidates.join(requested_names, "member_name", "left_semi")
        .select("member_id")
        .distinct()
    )

    existing_tables = [
        table
        for table in PII_TABLES
        if table is tables.MEMBERS or store.folders.get(table.name)
    ]
    flag_tasks = (
        partial(_flag_erased_rows, store, table, requested_names, ids)
        for table in existing_tables
    )
    flagged_rows = dict(
        zip(existing_tables, run_concurrently(store.spark, *flag_tasks))
    )
    erased_rows = union_all(
        df.filter("is_erased").select(
            lit(table.name).alias("table_name"), col("owner_id").alias("member_id")
        )
        for table, df in flagged_rows.items()
    )
    summary = stage(
        erased_rows.groupBy("table_name", "member_id").agg(
            count("*").alias("erased_rows")
        )
    )
    if affected_tables := {
        name for (name,) in summary.select("table_name").distinct().collect()
    }:
        retained_rows = {
            table: df.filter("NOT is_erased")
            for table, df in flagged_rows.items()
            if table.name in affected_tables
        }
        _commit(
            store,
            Changes(replace=retained_rows)
            | _build_delete_events(store, ids, now)
            | noted_ids(store),
        )
    return summary


def _flag_erased_rows(
    store: Store, table: Table, names: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the table's rows with their ``owner_id`` and an ``is_erased`` flag for matches by id or name."""
    id_column = _OWNER_ID_COLUMNS.get(table, "member_id")
    owner_id = (
        col(id_column) if id_column in table.columns else lit(None).cast("bigint")
    )
    hash_columns = table.key or [
        name for name, dtype in table.columns.items() if dtype == "bigint"
    ]
    df = keyed_df = store.read(table).withColumns(
        {
            "owner_id": owner_id,
            "owner_name": _owner_name(table),
            "row": F.hash(*hash_columns),
            "is_erased": lit(False),
        }
    )
    has_name = "member_name" in table.columns or table in _RAW_NAME_EXPRS
    for join_key, keys_to_erase, has_key in (
        ("owner_id", ids, id_column in table.columns),
        ("owner_name", names, has_name),
    ):
        if has_key:
            lookup_df = keys_to_erase.toDF(join_key).withColumn("is_listed", lit(True))
            df = skew_aware_join(
                df, lookup_df, join_key, "left", spread_by="row", keys=keyed_df
            )
            df = df.withColumn("is_erased", coalesce("is_listed", "is_erased")).drop(
                "is_listed"
            )
    return df


def _owner_name(table: Table) -> Column:
    if table in _RAW_NAME_EXPRS:
        return normalize_name(value_of(expr(_RAW_NAME_EXPRS[table])))
    return (
        col("member_name")
        if "member_name" in table.columns
        else lit(None).cast("string")
    )


def _build_delete_events(store: Store, ids: DataFrame, now: datetime | None) -> Changes:
    """Build a ``delete`` event for each id, if the store has a change feed."""
    if MEMBER_CHANGES.name not in store.folders:
        return Changes()
    today = resolve_now(now).astimezone(timezone.utc).date()
    delete_events = ids.withColumns({"load_date": lit(today), "change": lit(DELETE)})
    return Changes(
        append={
            MEMBER_CHANGES: union_all(
                [MEMBER_CHANGES.empty(store.spark), delete_events]
            )
        }
    )


def _commit(store: Store, changes: Changes) -> None:
    updated_store = (
        index_places(store.draft(changes))
        if INDEXED_FOLDERS in store.marks
        else store.commit(changes)
    )
    for name, folders in store.folders.items():
        if stale_folders := sorted(set(folders) - set(updated_store.folders[name])):
            logger.info(
                "Erased rows of %s may remain in %s",
                name,
                ", ".join(map(store.locate, stale_folders)),
            )
