"""Tests for detecting and repairing drift between the store and a downstream replica. The members are synthetic."""

import json
from datetime import date

import pytest

from guildbook.cli import main
from guildbook.jobs import upkeep
from guildbook.jobs.change_feed import init_feed
from guildbook.jobs.replica import PROFILE_COPIES, sync_replica, reconcile
from guildbook.operators.drift import detect_profile_drift
from guildbook.operators.joins import union_all
from guildbook.operators.member_changes import MEMBER_CHANGES
from guildbook.operators.profiles import full_profiles
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import MEMBERS
from tests.support import (
    create_dataframe,
    count_rows_written,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

OLD_DATE = date(2020, 1, 1)


def member(
    member_id: int, name: str, bio: str, last_active_date: date | None = None
) -> tuple:
    return member_id, name, bio, last_active_date, "", REFERENCE_TIME, REFERENCE_TIME


@pytest.fixture
def store(spark, tmp_path) -> Store:
    data_dir = write_tables(
        tmp_path / "store",
        members=[
            member(1, "Ann", "SQL"),
            member(2, "Bo", "", OLD_DATE),
            member(3, "Cy", "long " * 50_000),
        ],
        skills=[(1, "sql", None, REFERENCE_TIME)],
        member_skills=[(1, 1, 1, 0.9, REFERENCE_TIME)],
        member_personas=[(1, 1, "Passive", 0.9, None, 1, True, REFERENCE_TIME)],
    )
    return init_feed(Store.open(spark, data_dir))


def assert_replica_matches_source(replica_path: str, source: Store) -> None:
    replica_df = Store.open(source.spark, replica_path).read(PROFILE_COPIES)
    assert collect_sorted_tuples(replica_df) == collect_sorted_tuples(
        full_profiles(source), *PROFILE_COPIES.columns
    )


def test_drift_reports_differing_columns_and_distinguishes_null_from_empty(
    spark, store, as_if_large
):
    rows = [
        (1, ["sql"], "SQL", "Passive"),
        (2, None, None, None),
        (4, [], "Gone", None),
    ]
    replica_df = create_dataframe(
        spark,
        "member_id bigint, skills array<string>, bio_or_comment string, persona_type string",
        rows,
    )
    unmatched_rows = [(3, "missing", []), (4, "surplus", [])]
    assert collect_sorted_tuples(detect_profile_drift(store, replica_df)) == [
        (2, "stale", ["bio_or_comment", "skills"]),
        *unmatched_rows,
    ]
    assert (
        collect_sorted_tuples(
            detect_profile_drift(store, replica_df.select("member_id"))
        )
        == unmatched_rows
    )


def test_reconcile_writes_only_drifted_rows_and_sync_does_not_revert_them(
    spark, store, tmp_path
):
    replica_path = str(tmp_path / "copy")
    initial_replica = sync_replica(store, replica_path)
    stale_change_df = spark.sql(
        "SELECT DATE '2025-06-01' load_date, 'update' change, 'Overtaken' new_bio, 1L member_id, 7L run_id"
    )
    upserts_df = create_dataframe(
        spark, MEMBERS, [member(1, "Ann", "Python"), member(4, "Di", "New")]
    )
    feed_df = union_all([MEMBER_CHANGES.empty(spark), stale_change_df])
    updated_store = store.commit(
        Changes(append={MEMBER_CHANGES: feed_df}, upsert={MEMBERS: upserts_df})
    )

    with stop_at_commit(1):
        reconcile(updated_store, replica_path)
    assert collect_sorted_tuples(reconcile(updated_store, replica_path)) == [
        (1, "stale", ["bio_or_comment"]),
        (4, "missing", []),
    ]
    repaired_replica = Store.open(spark, replica_path)
    assert count_rows_written(initial_replica, repaired_replica) == {
        PROFILE_COPIES.name: 2
    }
    assert (
        reconcile(updated_store, replica_path).isEmpty()
        and Store.open(spark, replica_path).version == repaired_replica.version
    )

    sync_replica(updated_store.commit(Changes()), replica_path)
    assert_replica_matches_source(replica_path, updated_store)
    with pytest.raises(ValueError, match="is a copy of version"):
        reconcile(store, replica_path)


def test_reconcile_deletes_purged_member_unless_dry_run(spark, store, tmp_path, capsys):
    replica_path = str(tmp_path / "copy")
    assert (
        collect_sorted_tuples(reconcile(store, replica_path), "drift")
        == [("missing",)] * 3
    )
    upkeep.purge_inactive(store, date(2021, 1, 1))

    for options, expected_version in ((["--dry-run"], 1), ([], 2)):
        assert main(["reconcile", store.path, replica_path, *options]) == 0
        assert json.loads(capsys.readouterr().out) == {
            "member_id": 2,
            "drift": "surplus",
            "differing_columns": [],
        }
        assert Store.open(spark, replica_path).version == expected_version
    assert_replica_matches_source(replica_path, Store.open(spark, store.path))
