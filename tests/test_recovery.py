"""Tests for reassigning misattributed rows and restoring quarantined rows, with synthetic data and hand-computed results."""

from datetime import timedelta

import pytest

from guildbook.cli import main
from guildbook.jobs import recovery, repairs
from guildbook.operators import audits
from guildbook.plans.setting import create_working_copy
from guildbook.sources import tables
from guildbook.sources.store import Changes, Store
from tests.support import (
    at,
    collect_store_contents,
    create_dataframe,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

EARLY, LATE = at("2025-01-01"), at("2025-02-01")
SECOND = timedelta(seconds=1)
SET_ASIDE = tables.QUARANTINE_TABLES.values()


def member(member_id: int, name: str) -> tuple:
    return member_id, name, "", None, None, EARLY, EARLY


def persona(
    persona_id: int,
    member_id: int,
    is_current: bool | None,
    created_at=EARLY,
    run: int = 1,
) -> tuple:
    return (
        persona_id,
        member_id,
        "Passive",
        0.5,
        f"reason {persona_id}",
        run,
        is_current,
        created_at,
    )


@pytest.fixture
def basics() -> dict[str, list]:
    return {
        "members": [
            member(1, "Ann"),
            member(2, "Bo"),
            member(3, "Twin"),
            member(4, "Twin"),
        ],
        "skills": [(1, "python", None, EARLY), (2, "sql", None, EARLY)],
        "enrichment_runs": [(1, EARLY, "m", "v", 3, "completed", "")],
    }


def test_misattributed_rows_are_reassigned_to_member_named_in_log(
    spark, tmp_path, basics
):
    log_entries = [
        (1, "Ann", EARLY),
        (1, "Bo", LATE + SECOND),
        (1, "Twin", LATE + 9 * SECOND),
        (None, "Bo", EARLY),
    ]
    data_dir = write_tables(
        tmp_path,
        member_personas=[
            persona(1, 1, False),
            persona(2, 2, True),
            persona(3, 1, True, LATE),
            persona(4, 3, None),
        ],
        member_skills=[
            *[(1, 1, 1, 0.1, LATE), (2, 1, 1, 0.2, EARLY)],
            *[(1, 2, 1, 0.3, LATE), (2, 2, 1, 0.4, LATE)],
            *[(1, 1, 2, 0.5, LATE - SECOND / 10**6), (1, 1, 3, 0.6, LATE + 9 * SECOND)],
        ],
        processing_log=[
            (log_id, *member_fields, "enrichment", "success", None, logged_at)
            for log_id, (*member_fields, logged_at) in enumerate(log_entries)
        ],
        **basics,
    )
    store = create_working_copy(spark, data_dir)
    with stop_at_commit(1):
        recovery.reattach_misfiled_rows(store)
    assert Store.open(spark, store.path) == store

    moved_rows = collect_sorted_tuples(recovery.reattach_misfiled_rows(store))
    repaired_store = Store.open(spark, store.path)
    assert (
        collect_sorted_tuples(repaired_store.read(recovery.MOVED_ROWS))
        == moved_rows
        == [
            ("member_personas", "3", 1, 2, True, True),
            ("member_skills", "1/1/1", 1, 2, True, None),
            ("member_skills", "1/2/1", 1, 2, False, None),
            ("processing_log", "1", 1, 2, True, None),
        ]
    )
    expected = [
        persona(1, 1, True),
        persona(2, 2, False),
        persona(3, 2, True, LATE),
        persona(4, 3, None),
    ]
    assert collect_sorted_tuples(repaired_store.personas) == expected
    assert collect_sorted_tuples(repaired_store.links, "member_id", "confidence") == [
        (1, 0.5),
        (1, 0.6),
        (2, 0.1),
        (2, 0.4),
    ]
    assert collect_sorted_tuples(repaired_store.log, "log_id", "member_id") == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, None),
    ]
    assert (
        main(["reattach", store.path]) == 0
        and Store.open(spark, store.path) == repaired_store
    )


def test_quarantined_rows_are_restored_once_member_exists(spark, tmp_path, basics):
    data_dir = write_tables(
        tmp_path,
        member_personas=[
            persona(1, 9, True),
            persona(2, 9, None),
            persona(3, 9, True, run=7),
        ],
        member_skills=[(9, 1, 1, None, EARLY), (9, 5, 1, 0.5, EARLY)],
        processing_log=[(1, 9, "Cy", "ingestion", "success", None, EARLY)],
        **basics,
    )
    initial_store = create_working_copy(spark, data_dir)
    repairs.repair_store(initial_store, LATE)
    member_insert = Changes(
        append={
            tables.MEMBERS: create_dataframe(spark, tables.MEMBERS, [member(9, "Cy")])
        }
    )
    updated_store = Store.open(spark, initial_store.path).commit(member_insert)

    assert main(["restore", initial_store.path]) == 0
    restored_store = Store.open(spark, initial_store.path)
    assert (
        restored_store.version == updated_store.version + 1
        and audits.find_integrity_violations(restored_store).isEmpty()
    )
    assert collect_sorted_tuples(restored_store.personas) == [
        persona(1, 9, False),
        persona(2, 9, True),
    ]
    assert collect_sorted_tuples(restored_store.links) == [
        (9, 1, 1, None, EARLY)
    ] and collect_sorted_tuples(restored_store.log) == collect_sorted_tuples(
        initial_store.log
    )
    assert [
        collect_sorted_tuples(restored_store.read(table).drop("quarantine_id"))
        for table in SET_ASIDE
    ] == [
        [(*persona(3, 9, True, run=7), ["persona_without_run"], LATE)],
        [(9, 5, 1, 0.5, EARLY, ["link_without_skill"], LATE)],
        [],
    ]


def test_interrupted_restore_from_separate_quarantine_does_not_lose_or_duplicate_rows(
    spark, tmp_path, basics
):
    persona_rows = [
        persona(1, 2, True),
        persona(5, 1, None),
        persona(5, 2, None),
        persona(6, 8, True),
    ]
    quarantine_rows = [
        (quarantine_id, *row, None, LATE)
        for quarantine_id, row in enumerate(persona_rows)
    ]
    quarantine_path = write_tables(
        tmp_path / "quarantine", quarantined_personas=quarantine_rows
    )
    store = create_working_copy(
        spark,
        write_tables(
            tmp_path / "store", member_personas=[persona(1, 2, True)], **basics
        ),
    )
    with stop_at_commit(2):
        recovery.restore_quarantined_rows(spark, store.path, quarantine_path)
    interrupted_store = Store.open(spark, store.path)

    actions_df = recovery.restore_quarantined_rows(spark, store.path, quarantine_path)
    assert Store.open(spark, store.path) == interrupted_store
    assert collect_store_contents(interrupted_store)["member_personas"] == [
        persona(1, 2, False),
        persona(5, 2, True),
    ]
    assert [
        action
        for _, action in collect_sorted_tuples(actions_df, "quarantine_id", "action")
    ] == [*["superseded"] * 3, "waiting"]
    remaining_df = Store.open(spark, quarantine_path).read(
        tables.QUARANTINE_TABLES[tables.MEMBER_PERSONAS]
    )
    assert collect_sorted_tuples(remaining_df) == [
        (3, *persona_rows[3], ["persona_without_member"], LATE)
    ]
