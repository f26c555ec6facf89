"""Tests for the output and idempotency of the store repair jobs."""

from datetime import date

import pytest

from guildbook.cli import main
from guildbook.jobs import repairs
from guildbook.jobs.updates import highest_ids
from guildbook.operators import audits
from guildbook.operators.duplicates import find_duplicate_groups
from guildbook.plans.setting import create_working_copy
from guildbook.sources import tables
from guildbook.sources.store import Store
from tests.support import (
    at,
    collect_store_contents,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

EARLY, LATE = at("2025-01-01"), at("2025-02-01")

JOBS = {
    "repair": repairs.repair_store,
    "merge": repairs.merge_duplicate_members,
    "consolidate": lambda store: repairs.consolidate_skills(
        store, tables.MODEL_REPLIES.empty(store.spark)
    ),
    "roll back": lambda store: repairs.roll_back_runs(store.spark, store.path, "bad"),
    "backfill": lambda store: repairs.backfill_activity_dates(
        store.spark, store.path, ["%d/%m/%Y", "%m/%d/%Y"]
    ),
}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a synthetic store with duplicate members (1 and 2), a misspelled skill and orphaned rows."""
    data_dir = write_tables(
        tmp_path,
        members=[
            (1, "Zoë Ash", "old", date(2025, 1, 1), "2025-01-01", EARLY, EARLY),
            (2, "Ash, Zoe", "new", None, "12/25/2024", LATE, LATE),
            (3, "Bo", "other", None, "2023-02-29", EARLY, EARLY),
        ],
        skills=[(1, "pythom", None, EARLY), (2, "python", None, EARLY)],
        member_skills=[
            (1, 2, 1, 0.1, EARLY),
            (2, 2, 1, None, LATE),
            (3, 1, 2, 0.3, LATE),
            (3, 2, 2, 0.4, LATE),
            (9, 9, 1, 0.5, LATE),
        ],
        member_personas=[
            (1, 1, "Passive", 0.5, None, 1, True, EARLY),
            (2, 2, "Active Learner", 0.6, None, 1, None, EARLY),
            (3, 3, "Passive", 0.7, None, 1, True, EARLY),
            (4, 3, "Mentor Material", 0.8, None, 2, True, LATE),
            (5, 9, "Passive", 0.9, None, 7, True, LATE),
        ],
        enrichment_runs=[
            (1, EARLY, "m", "good", 3, "completed", ""),
            (2, LATE, "m", "bad", 1, "completed", ""),
        ],
        processing_log=[
            (log_id, member_id, "Bo", "ingestion", "success", None, LATE)
            for log_id, member_id in enumerate([2, None, 9])
        ],
    )
    return create_working_copy(spark, data_dir)


def run_and_assert_idempotent(job_name: str, store: Store) -> tuple[list[tuple], Store]:
    """Return the job's result and updated store, asserting a single commit, unchanged max IDs and idempotency."""
    result = collect_sorted_tuples(JOBS[job_name](store))
    after_first_run = Store.open(store.spark, store.path)
    JOBS[job_name](after_first_run)
    assert after_first_run.version == store.version + 1 and highest_ids(
        after_first_run
    ) == highest_ids(store)
    assert collect_store_contents(
        Store.open(store.spark, store.path)
    ) == collect_store_contents(after_first_run)
    return result, after_first_run


def test_repair_quarantines_orphans_exactly_once_after_interruption(store):
    with stop_at_commit(1):
        repairs.repair_store(store)
    changes, updated_store = run_and_assert_idempotent("repair", store)
    assert changes == [
        ("member_personas", "2", 2, "flag_set", ["wrong_current_flag"]),
        ("member_personas", "3", 3, "flag_cleared", ["wrong_current_flag"]),
        (
            "member_personas",
            "5",
            9,
            "quarantined",
            ["persona_without_member", "persona_without_run"],
        ),
        (
            "member_skills",
            "9/9/1",
            9,
            "quarantined",
            ["link_without_member", "link_without_skill"],
        ),
        ("processing_log", "2", 9, "quarantined", ["log_without_member"]),
    ]
    assert collect_sorted_tuples(
        audits.find_integrity_violations(updated_store), "check_name"
    ) == [("log_name_mismatch",)]
    final_store = Store.open(store.spark, store.path)
    for table, quarantine_table in tables.QUARANTINE_TABLES.items():
        assert collect_sorted_tuples(
            final_store.read(quarantine_table), *table.columns
        ) == collect_sorted_tuples(store.read(table).filter("member_id = 9"))


def test_merge_keeps_earliest_member_with_latest_profile(store):
    members, updated_store = run_and_assert_idempotent("merge", store)
    assert members[0] == (
        1,
        "Zoë Ash",
        "new",
        None,
        "12/25/2024",
        EARLY,
        LATE,
        [2],
        2,
        2,
        1,
        1,
    )
    assert collect_sorted_tuples(updated_store.links.filter("member_id < 3")) == [
        (1, 2, 1, None, LATE)
    ]
    assert collect_sorted_tuples(updated_store.flagged_personas, "persona_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert find_duplicate_groups(updated_store.members).isEmpty()


def test_consolidation_remaps_links_to_most_frequent_spelling(store):
    links, updated_store = run_and_assert_idempotent("consolidate", store)
    assert links[2:] == [(3, 2, 2, "python", 0.4, 2), (9, 9, 1, None, 0.5, 1)]
    assert collect_sorted_tuples(updated_store.skills, "skill_name") == [("python",)]


def test_rollback_restores_previous_persona(store):
    affected_members, updated_store = run_and_assert_idempotent("roll back", store)
    assert affected_members == [(3, 1, 2, "Mentor Material", "Passive", 0.7, 1, [])]
    assert collect_sorted_tuples(updated_store.runs, "run_id", "status") == [
        (1, "completed"),
        (2, "rolled_back"),
    ]
    assert collect_sorted_tuples(updated_store.links) == collect_sorted_tuples(
        store.links.filter("enrichment_version = 1")
    )


def test_backfill_updates_only_recovered_dates(store):
    parse_results, updated_store = run_and_assert_idempotent("backfill", store)
    assert parse_results == [
        (2, "12/25/2024", date(2024, 12, 25), 2),
        (3, "2023-02-29", None, None),
    ]
    assert collect_sorted_tuples(updated_store.members.exceptAll(store.members)) == [
        (2, "Ash, Zoe", "new", date(2024, 12, 25), "12/25/2024", LATE, LATE)
    ]


def test_cli_commands_run_in_sequence(store):
    for command, *options in (
        ["backfill-dates", "%m/%d/%Y"],
        ["roll-back", "bad"],
        ["merge-members"],
        ["merge-skills"],
        ["repair"],
    ):
        assert main([command, store.path, *options]) == 0
    updated_store = Store.open(store.spark, store.path)
    assert collect_sorted_tuples(
        updated_store.members, "member_id", "last_active_date"
    ) == [(1, date(2024, 12, 25)), (3, None)]
    assert collect_sorted_tuples(updated_store.links, "member_id", "skill_id") == [
        (1, 2)
    ]
