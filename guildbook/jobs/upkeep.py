"""Store maintenance jobs: purging, integrity audits, compaction and indexing."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from guildbook.functions.dates import resolve_now
from guildbook.jobs.updates import Update
from guildbook.operators import audits
from guildbook.operators.joins import skew_aware_join, size_in_bytes, union_all
from guildbook.operators.places import (
    INDEXED_FOLDERS,
    PLACE_TRIGRAMS,
    build_trigram_postings,
)
from guildbook.parallelism import run_concurrently, ensure_min_partitions
from guildbook.sources import tables
from guildbook.sources.layout import BUCKET_COLUMN, ROWS_PER_ROW_GROUP, TableLayout
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store

_MEMBER_CHILD_TABLES = {
    tables.MEMBER_PERSONAS: "persona_rows",
    tables.MEMBER_SKILLS: "link_rows",
    tables.PROCESSING_LOG: "log_rows",
}

# Compacted files are sorted by common filter columns, so scans can skip data using Parquet statistics.
LAYOUTS = {
    tables.MEMBERS: TableLayout(
        ["last_active_date", "member_id"], bloom_filters=["member_name", "member_id"]
    ),
    tables.SKILLS: TableLayout(["skill_name"]),
    tables.MEMBER_SKILLS: TableLayout(
        ["skill_id", "member_id", "enrichment_version"], ["skill_id", "member_id"]
    ),
    tables.MEMBER_PERSONAS: TableLayout(["member_id", "persona_id"]),
    tables.ENRICHMENT_RUNS: TableLayout(["run_id"]),
    tables.PROCESSING_LOG: TableLayout(["status", "logged_at", "log_id"]),
    PLACE_TRIGRAMS: TableLayout(["trigram", "member_id"]),
}

# The tables joined to build a profile. Each bucket is read by a single task, so bucket skew must be limited.
_BUCKETED_TABLES = (tables.MEMBERS, tables.MEMBER_SKILLS, tables.MEMBER_PERSONAS)
_BUCKET_BYTES = 128 << 20
_MAX_BUCKET_SKEW = 4


def purge_inactive(store: Store, cutoff: date) -> DataFrame:
    """Delete members last active before ``cutoff``, cascading to their personas, links and log rows, in one commit.

    Members with a null date are retained. Returns each deleted member with its counts of deleted child rows.
    Files belonging to earlier store versions are not removed.
    """
    is_inactive = col("last_active_date") < cutoff
    inactive_members, high_water_marks = run_concurrently(
        store.spark,
        lambda: stage(
            store.members.filter(is_inactive).select("member_id", "last_active_date")
        ),
        Update(store, resolve_now(None)).noted_ids,
    )

    def join_inactive_members(table: tables.Table, how: str) -> DataFrame:
        spread_by = (
            "enrichment_version"
            if table is tables.MEMBER_SKILLS
            else next(iter(table.columns))
        )
        return skew_aware_join(
            store.read(table),
            inactive_members.select("member_id"),
            "member_id",
            how,
            spread_by=spread_by,
        )

    retained_rows = {
        table: join_inactive_members(table, "left_anti")
        for table in _MEMBER_CHILD_TABLES
    }
    retained_rows[tables.MEMBERS] = store.members.filter(~is_inactive.eqNullSafe(True))
    store.commit(Changes(replace=retained_rows) | high_water_marks)

    count_columns = list(_MEMBER_CHILD_TABLES.values())
    deleted_rows = union_all(
        join_inactive_members(table, "left_semi").selectExpr(
            "member_id", f"1 AS {column}"
        )
        for table, column in _MEMBER_CHILD_TABLES.items()
    )
    deleted_counts = deleted_rows.groupBy("member_id").agg(
        *(count(column).alias(column) for column in count_columns)
    )
    return inactive_members.join(deleted_counts, "member_id", "left").fillna(
        0, count_columns
    )


def audit_integrity(store: Store, output_path: str) -> DataFrame:
    """Write the keys of all violating rows to a new Parquet folder and return the violation count per check."""
    return audits.count_violations(
        stage(audits.find_integrity_violations(store), output_path)
    )


def compact(
    store: Store,
    target_tables: Sequence[tables.Table] = tables.STORED_TABLES,
    buckets: int | None = None,
    group_rows: int = ROWS_PER_ROW_GROUP,
) -> Store:
    """Rewrite tables using their ``LAYOUTS``, merging in all changed rows and creating any missing tables.

    Members, links and live personas share the same number of ``buckets``, so profile joins avoid a shuffle. The default
    is sized for the largest table and to use all cores. A table skewed by a few members is sorted but not bucketed. An
    existing place index is rebuilt along with the members. Afterwards the store owns all files of these tables, even if
    it began as a copy of another store.
    """
    buckets = buckets or _bucket_count(store)
    folders = run_concurrently(
        store.spark,
        *(
            partial(_rewrite_table, store, table, buckets, group_rows)
            for table in target_tables
        ),
    )
    changes = Changes(adopt=dict(zip(target_tables, folders)))
    if tables.MEMBERS in target_tables and INDEXED_FOLDERS in store.marks:
        return index_places(store.draft(changes), group_rows)
    return store.commit(changes)


def index_places(store: Store, group_rows: int = ROWS_PER_ROW_GROUP) -> Store:
    """Build the trigram index over all bios and names that place searches use to find candidates."""
    folder = store.new_folder(PLACE_TRIGRAMS)
    postings = build_trigram_postings(ensure_min_partitions(store.members))
    replace(LAYOUTS[PLACE_TRIGRAMS], group_rows=group_rows).write(
        postings, store.locate(folder)
    )
    indexed_folders = store.folders.get(tables.MEMBERS.name, [])
    return store.commit(
        Changes(
            adopt={PLACE_TRIGRAMS: [folder]}, marks={INDEXED_FOLDERS: indexed_folders}
        )
    )


def _bucket_count(store: Store) -> int:
    """Return the default bucket count, rounded up to a power of two so it rarely changes between compactions."""
    max_table_bytes = max(
        size_in_bytes(store.read(table)) for table in _BUCKETED_TABLES
    )
    min_buckets = max(
        max_table_bytes / _BUCKET_BYTES, store.spark.sparkContext.defaultParallelism
    )
    return min(
        2 ** math.ceil(math.log2(min_buckets)),
        int(store.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def _rewrite_table(
    store: Store, table: tables.Table, buckets: int, group_rows: int
) -> list[str]:
    """Rewrite a table and return its new folders."""
    if table not in LAYOUTS:
        return store.draft(Changes(replace={table: store.read(table)})).folders[
            table.name
        ]

    def write(
        df: DataFrame, allow_bucketing: bool, partition: str | None = None
    ) -> str:
        num_buckets = (
            buckets
            if allow_bucketing and _has_balanced_buckets(df, buckets, group_rows)
            else None
        )
        layout = replace(LAYOUTS[table], buckets=num_buckets, group_rows=group_rows)
        folder = (
            store.new_folder(table)
            + layout.suffix
            + (f"/part={partition}" if partition else "")
        )
        layout.write(df, store.locate(folder))
        return folder

    if table is tables.MEMBER_PERSONAS:
        superseded = store.personas.filter("NOT is_current")
        return [
            write(store.live_personas, True, tables.LIVE),
            write(superseded, False, tables.SUPERSEDED),
        ]
    return [write(store.read(table), table in _BUCKETED_TABLES)]


def _has_balanced_buckets(df: DataFrame, buckets: int, group_rows: int) -> bool:
    """Return whether the largest bucket would be within the skew limit or fit in a single row group."""
    bucket_sizes = df.groupBy(pmod(F.hash(BUCKET_COLUMN), lit(buckets))).count()
    max_bucket_rows, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return bool(total_rows) and max_bucket_rows <= max(
        group_rows, _MAX_BUCKET_SKEW * total_rows / buckets
    )
