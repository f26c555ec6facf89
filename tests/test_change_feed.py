"""Tests for daily incremental loads against a hand-computed change feed. Members and files are synthetic."""

import json
from datetime import date

from guildbook.cli import main
from guildbook.jobs import upkeep
from guildbook.jobs.change_feed import load_daily_uploads, read_feed
from guildbook.models import KeywordModel
from guildbook.operators.enrichment import Enricher
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources.store import Store
from guildbook.sources.tables import CSV_UPLOADS
from tests.support import (
    at,
    collect_store_contents,
    stop_at_commit,
    collect_sorted_tuples,
    write_tables,
)

FIRST, SECOND = date(2025, 6, 1), date(2025, 6, 2)
INPUT_FILES = [
    (
        "2025-06-02 00:00",
        "Ann,Happy to teach SQL and Python,\nBo,For a moment,\nBo,Hello,",
    ),
    ("2025-06-01 23:59", "Ann,SQL,2025-06-01\nBo,Hello,"),
    ("2025-06-03 12:00", "Nobody,N/A,"),
]
EXPECTED_FEED = [
    (
        FIRST,
        "Ann",
        "insert",
        None,
        "SQL",
        None,
        FIRST,
        None,
        "Passive",
        None,
        0.3,
        ["sql"],
        1,
        1,
    ),
    (
        FIRST,
        "Bo",
        "insert",
        None,
        "Hello",
        None,
        None,
        None,
        "Passive",
        None,
        0.2,
        [],
        2,
        1,
    ),
    (SECOND, "Ann", "update", "SQL", "Happy to teach SQL and Python", FIRST, None)
    + ("Passive", "Mentor Material", 0.3, 0.7, ["python"], 1, 2),
]


def test_restart_emits_changes_exactly_once_and_late_files_are_loaded(
    spark, tmp_path, capsys
):
    def write_uploads(files: list[tuple[str, str]]) -> str:
        header = "member_name,bio_or_comment,last_active_date\n"
        rows = [
            (key, "members.csv", at(timestamp), header + lines)
            for key, (timestamp, lines) in enumerate(files)
        ]
        return CSV_UPLOADS.path_in(write_tables(tmp_path / "inbox", csv_uploads=rows))

    store_path = str(tmp_path / "store")
    job_args = (
        spark,
        write_uploads(INPUT_FILES),
        store_path,
        Enricher(KeywordModel()),
        REFERENCE_TIME,
    )
    with stop_at_commit(4):
        load_daily_uploads(*job_args)
    partial_store = Store.open(spark, store_path)
    assert (
        collect_sorted_tuples(read_feed(partial_store)) == EXPECTED_FEED[:2]
        and partial_store.personas.count() == 2
    )

    recovered_store = load_daily_uploads(*job_args)
    assert collect_sorted_tuples(recovered_store.runs, "run_id", "status") == [
        (1, "completed"),
        (2, "completed"),
    ]
    recent_df = read_feed(recovered_store, since=SECOND)
    assert collect_sorted_tuples(recent_df) == EXPECTED_FEED[2:] and all(
        f"part={SECOND}" in file for file in recent_df.inputFiles()
    )
    compacted_store = upkeep.compact(recovered_store)
    assert collect_sorted_tuples(
        read_feed(compacted_store)
    ) == EXPECTED_FEED and collect_store_contents(
        compacted_store
    ) == collect_store_contents(
        recovered_store
    )

    assert (
        main(
            [
                "run-daily",
                write_uploads([*INPUT_FILES, ("2025-06-02 09:00", "Cy,Late,")]),
                store_path,
                "--keyword",
            ]
        )
        == 0
    )
    assert main(["changes", store_path, "--since", str(SECOND)]) == 0
    printed_changes = map(json.loads, capsys.readouterr().out.splitlines())
    assert [
        (change["member_name"], change["run_id"]) for change in printed_changes
    ] == [("Ann", 2), ("Cy", 3)]
