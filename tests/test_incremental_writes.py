"""Check that small batches write only the affected rows or streaming view partitions. All test data is synthetic."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from guildbook.jobs import runs, submissions, upkeep
from guildbook.models import KeywordModel
from guildbook.operators.cleaning import clean_profiles
from guildbook.operators.enrichment import Enricher
from guildbook.plans.setting import REFERENCE_TIME, create_working_copy
from guildbook.sources import tables
from guildbook.sources.store import Store
from guildbook.streaming import intake, monitors
from guildbook.streaming.sink import run_available_now, read_stream
from tests.support import (
    at,
    create_dataframe,
    count_rows_read,
    count_rows_written,
    settings,
    to_arrow,
    collect_sorted_tuples,
    write_tables,
)

THEN = at("2025-01-01")
MEMBER_IDS = {
    name: i * tables.MEMBERS_PER_PARTITION + 1
    for i, name in enumerate(["Ann", "Bo", "Cy", "Di"])
}
VERSIONS = [1, 20, 300]


def get_changed_partitions(
    before: Store, after: Store, table: tables.Table
) -> set[str]:
    """Return the partitions in which files were added or removed."""
    changed_files = set(before.read(table).inputFiles()) ^ set(
        after.read(table).inputFiles()
    )
    return {file.split("/")[-2].removeprefix("part=") for file in changed_files}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a store with four widely spaced member IDs and three runs, the second interrupted before enriching Bo."""
    statuses = ["completed", "in_progress", "completed"]
    data_dir = write_tables(
        tmp_path / "given",
        members=[
            (member_id, name, "python and sql", None, None, THEN, THEN)
            for name, member_id in MEMBER_IDS.items()
        ],
        skills=[(1, "python", None, THEN)],
        member_skills=[
            (member_id, 1, version, 0.0, THEN)
            for member_id in MEMBER_IDS.values()
            for version in VERSIONS
        ],
        member_personas=[
            (member_id, member_id, "Passive", 0.1, None, 1, True, THEN)
            for member_id in MEMBER_IDS.values()
        ],
        enrichment_runs=[
            (run_id, THEN + timedelta(run_id), "m", "v", 0, status, "")
            for run_id, status in zip(VERSIONS, statuses)
        ],
        processing_log=[
            (
                1,
                MEMBER_IDS["Bo"],
                "Bo",
                "ingestion",
                "success",
                None,
                THEN + timedelta(2),
            )
        ],
    )
    return upkeep.compact(create_working_copy(spark, data_dir))


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes one input file, runs a streaming job and returns the updated store."""
    (tmp_path / "inbox").mkdir()

    def process_batch(
        job,
        table: tables.Table,
        rows: list[tuple],
        store_path: str = str(tmp_path / "store"),
    ) -> Store:
        pq.write_table(
            to_arrow(table.columns, rows),
            tmp_path / "inbox" / f"{len([*tmp_path.glob('inbox/*')])}.parquet",
        )
        run_available_now(
            job(read_stream(spark, table, str(tmp_path / "inbox")), store_path)
        )
        return Store.open(spark, store_path)

    return process_batch


@pytest.fixture
def scattered_names(compacted) -> list[str]:
    """Sample 20 member names evenly across the large store, from members with exactly one current persona."""
    single_persona_df = (
        compacted.live_personas.groupBy("member_id").count().filter("count = 1")
    )
    names = [
        name
        for _, name in collect_sorted_tuples(
            compacted.members.join(single_persona_df, "member_id"),
            "member_id",
            "member_name",
        )
    ]
    assert len(names) > 20_000
    return names[:: len(names) // 20][:20]


def test_small_load_writes_only_affected_rows(
    spark, compacted, scattered_names, tmp_path
):
    before = compacted.copy_to(str(tmp_path / "store"))
    lines = [
        f'"{name}",Happy to teach SQL' for name in [*scattered_names, "A Newcomer"]
    ]
    (tmp_path / "few.csv").write_text(
        "\n".join(["member_name,bio_or_comment", *lines]), "utf-8"
    )
    for _ in range(2):
        after = runs.enrich_uploads(
            spark,
            str(tmp_path / "few.csv"),
            before.path,
            Enricher(KeywordModel()),
            REFERENCE_TIME,
        ).store
        superseded_count = 20 if before.version == 1 else 21
        assert count_rows_written(before, after) == {
            "members": 21,
            "member_skills": 21,
            "member_personas": 21 + superseded_count,
            "enrichment_runs": 2,
            "processing_log": 2 * 21,
        }
        before = after

    changed_df = after.members.exceptAll(compacted.members).join(
        after.flagged_personas, "member_id"
    )
    assert collect_sorted_tuples(
        changed_df, "member_name", "bio_or_comment", "persona_type"
    ) == sorted(
        (name, "Happy to teach SQL", "Mentor Material")
        for name in [*scattered_names, "A Newcomer"]
    )
    recompacted = upkeep.compact(after, [tables.MEMBERS, tables.MEMBER_PERSONAS])
    for table, added_count in ((tables.MEMBERS, 1), (tables.MEMBER_PERSONAS, 42)):
        assert (
            after.read(table).count()
            == recompacted.read(table).count()
            == compacted.read(table).count() + added_count
        )
        assert after.read(table).exceptAll(recompacted.read(table)).isEmpty()
        assert not any(
            "changed" in folder for folder in recompacted.folders[table.name]
        )


def test_small_load_avoids_full_scan_of_members(
    spark, compacted, scattered_names, tmp_path
):
    def load(store: Store, names: list[str]) -> Store:
        profiles = [
            (record_id, 1, name, "new", None, None)
            for record_id, name in enumerate(names)
        ]
        return submissions.load_members(
            store,
            clean_profiles(
                create_dataframe(spark, tables.RAW_PROFILES, profiles), REFERENCE_TIME
            ),
            REFERENCE_TIME,
        )

    loaded_store = load(compacted.copy_to(str(tmp_path / "store")), scattered_names[:3])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        rows_read = count_rows_read(
            spark, lambda: load(loaded_store, scattered_names[3:6]).runs, tables.MEMBERS
        )
    assert 3 <= rows_read < compacted.members.count() / 10


def test_resume_writes_only_extracted_skill_links(spark, store):
    runs.resume_stopped_runs(store, Enricher(KeywordModel()), REFERENCE_TIME)
    after = Store.open(spark, store.path)
    assert count_rows_written(store, after)["member_skills"] == 2
    assert collect_sorted_tuples(after.links.exceptAll(store.links)) == [
        (MEMBER_IDS["Bo"], skill_id, VERSIONS[1], 0.4, REFERENCE_TIME)
        for skill_id in (1, 2)
    ]
    assert after.links.count() == store.links.count() + 1


def test_member_stream_upserts_only_newer_records(store, feed):
    process_batch = partial(
        feed, intake.upsert_members, tables.RAW_PROFILES, store_path=store.path
    )
    before = process_batch(
        [(10 + i, 1, name, "first", None, None) for i, name in enumerate(MEMBER_IDS)]
    )
    after = process_batch(
        [(20, 1, "Cy", "second", None, None), (1, 1, "Ann", "very late", None, None)]
    )
    assert count_rows_written(before, after) == {"members": 1, "last_records": 1}
    assert collect_sorted_tuples(
        after.members.filter("bio_or_comment != 'first'"), "member_name"
    ) == [("Cy",)]


def test_review_queue_stream_rewrites_only_affected_partition(feed):
    process_batch = partial(feed, monitors.review_queue, tables.MEMBER_PERSONAS)
    before = process_batch(
        [
            (persona_id, member_id, "Passive", 0.1, None, 1, True, THEN)
            for persona_id, member_id in enumerate(MEMBER_IDS.values())
        ]
    )
    after = process_batch([(9, MEMBER_IDS["Bo"], "Passive", 0.9, None, 2, True, THEN)])
    assert get_changed_partitions(before, after, monitors.REVIEW_QUEUE) == {"1"}
    assert after.read(monitors.REVIEW_QUEUE).count() == 3


def test_late_enrichment_rewrites_only_its_weekly_partition(feed):
    def make_log_entry(log_id: int, stage: str, days: int, minutes: int = 0) -> tuple:
        return (
            log_id,
            1,
            "Ann",
            stage,
            "success",
            None,
            THEN + timedelta(days, minutes=minutes + 720),
        )

    process_batch = partial(feed, monitors.enrichment_lag, tables.PROCESSING_LOG)
    before = process_batch(
        [make_log_entry(month, "ingestion", 30 * month) for month in range(13)]
    )
    after = process_batch(
        [
            make_log_entry(20, "enrichment", 0, minutes=1),
            make_log_entry(21, "enrichment", 360, minutes=2),
        ]
    )
    assert len(get_changed_partitions(before, after, monitors.ENRICHMENT_LAG)) == 2
    lags = collect_sorted_tuples(
        after.read(monitors.ENRICHMENT_LAG), "log_id", "lag_micros"
    )
    assert lags == [
        (0, 60_000_000),
        *((month, None) for month in range(1, 12)),
        (12, 120_000_000),
    ]


def test_late_call_merges_bursts_across_midnight_without_rewriting_other_days(feed):
    def make_call(call_id: int, timestamp: str) -> tuple:
        return call_id, "bio", 1, "m", 429, None, 1, at(timestamp)

    process_batch = partial(feed, monitors.rate_limit_bursts, tables.MODEL_REPLIES)
    timestamps = [
        "2025-01-01 23:59:10",
        "2025-01-02 00:00:50",
        "2025-01-03 12:00",
        "2026-01-01 12:00",
    ]
    before = process_batch(
        [make_call(call_id, timestamp) for call_id, timestamp in enumerate(timestamps)]
    )
    process_batch([make_call(8, "2025-01-01 23:59:55")])
    after = process_batch([make_call(9, "2025-01-02 00:01:40")])
    assert get_changed_partitions(before, after, monitors.RATE_LIMIT_BURSTS) == {
        "20089",
        "20090",
        "overnight",
    }
    assert collect_sorted_tuples(
        after.read(monitors.RATE_LIMIT_BURSTS), "started_at", "calls"
    ) == [
        (at(timestamps[0]), 4),
        (at(timestamps[2]), 1),
        (at(timestamps[3]), 1),
    ]
