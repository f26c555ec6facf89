"""Sync a downstream replica of member profiles, either incrementally from the change feed or by full reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    expr,
    flatten,
    isnull,
    max_by,
)

from guildbook.operators.drift import MISSING, SURPLUS, detect_profile_drift
from guildbook.operators.joins import prefilter_by_keys, push_down_key_filter, union_all
from guildbook.operators.member_changes import DELETE, TRACKED_COLUMNS, MEMBER_CHANGES
from guildbook.operators.profiles import full_profiles, restrict_to_candidates
from guildbook.sources.scratch import stage
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import Table

PROFILE_COPIES = Table(
    "profile_copies",
    {"member_id": "bigint", "member_name": "string"}
    | dict(TRACKED_COLUMNS.values())
    | {"skills": "array<string>"},
    key=("member_id",),
)
# Key of the checkpoint that records the replica's source store and the feed folders and runs already processed.
_FEED_POSITION_KEY = "feed_position"


def sync_replica(source: Store, replica_path: str) -> Store:
    """Sync ``PROFILE_COPIES``, in a separate store at ``replica_path``, to the version of ``source``.

    Runs a full load on every call until one has found a change feed. Later calls read only the new feed folders,
    collapse their changes into one row per member, and upsert those rows; if a member has been erased, the replica is
    rewritten without them. Rows and feed position are committed atomically, so an interrupted or repeated call neither
    loses nor duplicates a change.

    The feed only covers daily loads and erasures. Call ``reconcile`` after any other job changes profiles.
    Raises ``ValueError`` if the replica tracks a different store or a later version of this one.
    """
    replica, position = _open_replica(source, replica_path)
    if position["version"] == source.version:
        return replica
    new_events, position_update = _read_new_changes(source, position)
    had_feed = position["folders"] is not None
    changes = (
        _apply_feed(replica, new_events)
        if had_feed
        else Changes(replace={PROFILE_COPIES: full_profiles(source)})
    )
    return replica.commit(changes | position_update)


def reconcile(source: Store, replica_path: str, dry_run: bool = False) -> DataFrame:
    """Reconcile the replica at ``replica_path`` with ``source`` and return the result of ``detect_profile_drift``.

    Purges, rollbacks, merges, repairs and runs outside the daily load change profiles without writing to the feed. This
    job compares every member and upserts only those that differ, or rewrites the table if any must be deleted. The same
    commit advances the replica to the end of the feed, so ``sync_replica`` resumes from there and never applies a stale
    change to a repaired row.

    The job is idempotent, and ``dry_run`` reports drift without writing. Raises the same errors as ``sync_replica``.
    """
    replica, position = _open_replica(source, replica_path)
    replica_profiles = replica.read(PROFILE_COPIES)
    drift = stage(detect_profile_drift(source, replica_profiles))
    if not dry_run and (position["version"] < source.version or not drift.isEmpty()):
        _, position_update = _read_new_changes(source, position)
        replica.commit(_repair_drift(source, replica_profiles, drift) | position_update)
    return drift


def _open_replica(source: Store, replica_path: str) -> tuple[Store, dict]:
    """Return the replica (empty if it does not exist yet) and its feed position."""
    replica = Store.open(source.spark, replica_path, missing_ok=True)
    position = replica.marks.get(
        _FEED_POSITION_KEY,
        {"source": source.path, "version": -1, "folders": None, "runs": []},
    )
    if position["source"] != source.path or position["version"] > source.version:
        raise ValueError(
            f"{replica_path} is a copy of version {position['version']} of {position['source']}"
        )
    return replica, position


def _read_new_changes(source: Store, position: dict) -> tuple[DataFrame, Changes]:
    """Return the feed events after ``position`` and a change set that advances the position past them."""
    # An erasure rewrites the whole feed into new folders, so processed run ids are tracked too (about one per day).
    new_events = source.read_except(MEMBER_CHANGES, set(position["folders"] or []))
    new_events = new_events.filter(
        isnull("run_id") | ~col("run_id").isin(position["runs"])
    )
    run_ids = sorted(
        position["runs"]
        + [
            run_id
            for (run_id,) in new_events.select("run_id").dropna().distinct().collect()
        ]
    )
    new_position = {
        "version": source.version,
        "folders": source.folders.get(MEMBER_CHANGES.name),
        "runs": run_ids,
    }
    return new_events, Changes(marks={_FEED_POSITION_KEY: position | new_position})


def net_changes(feed: DataFrame) -> DataFrame:
    """Aggregate feed events into each member's latest values, combined ``added_skills`` and ``is_deleted`` flag."""
    column_mapping = {"member_name": "member_name"} | {
        column: f"new_{name}" for name, (column, _) in TRACKED_COLUMNS.items()
    }
    return feed.groupBy("member_id").agg(
        *(
            max_by(feed_column, "run_id").alias(column)
            for column, feed_column in column_mapping.items()
        ),
        flatten(collect_set("added_skills")).alias("added_skills"),
        bool_or(col("change") == DELETE).alias("is_deleted"),
    )


def _apply_feed(replica: Store, feed: DataFrame) -> Changes:
    changes_df = stage(net_changes(feed))
    replica_profiles = replica.read(PROFILE_COPIES)
    if changes_df.isEmpty():
        return Changes()
    existing_skills = prefilter_by_keys(
        push_down_key_filter(replica_profiles, changes_df, "member_id"),
        changes_df,
        "member_id",
    ).select("member_id", "skills")
    updated_profiles = (
        changes_df.filter("NOT is_deleted")
        .join(existing_skills, "member_id", "left")
        .withColumn("is_new", isnull("skills"))
        .withColumn(
            "skills",
            expr("sort_array(array_union(coalesce(skills, array()), added_skills))"),
        )
    )
    if (
        changes_df.filter("is_deleted")
        .join(existing_skills, "member_id", "left_semi")
        .isEmpty()
    ):
        return Changes(upsert={PROFILE_COPIES: updated_profiles})
    return Changes(
        replace={
            PROFILE_COPIES: union_all(
                [
                    replica_profiles.join(changes_df, "member_id", "left_anti"),
                    updated_profiles,
                ]
            )
        }
    )


def _repair_drift(
    source: Store, replica_profiles: DataFrame, drift: DataFrame
) -> Changes:
    if drift.isEmpty():
        return Changes()
    source_profiles = full_profiles(restrict_to_candidates(source, drift)).join(
        drift.select("member_id", "drift"), "member_id"
    )
    if drift.filter(col("drift") == SURPLUS).isEmpty():
        return Changes(
            upsert={
                PROFILE_COPIES: source_profiles.withColumn(
                    "is_new", col("drift") == MISSING
                )
            }
        )
    return Changes(
        replace={
            PROFILE_COPIES: union_all(
                [
                    replica_profiles.join(drift, "member_id", "left_anti"),
                    source_profiles,
                ]
            )
        }
    )
