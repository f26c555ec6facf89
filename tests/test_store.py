"""Tests for store versioning and the scratch directory."""

import random
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import raise_error, udf

from guildbook.parallelism import run_concurrently
from guildbook.shipping import ship_library
from guildbook.sources import filesystem, scratch, tables
from guildbook.sources.store import Changes, Store
from tests.support import at, create_dataframe, collect_sorted_tuples, write_tables

NUMBERS = tables.Table("numbers", {"id": "bigint"})
NOTES = tables.Table("notes", {"id": "bigint"}, format="json")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.open(spark, str(tmp_path / "a store"), missing_ok=True).commit(
        Changes(append={NUMBERS: spark.range(2)})
    )


def test_opening_missing_store_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path))
    members_df = Store.open(spark, str(tmp_path / "absent"), missing_ok=True).members
    assert members_df.isEmpty() and dict(members_df.dtypes) == tables.MEMBERS.columns


def test_open_finds_latest_commit_and_old_versions_stay_readable(spark, store):
    latest = store.commit(
        Changes(replace={NUMBERS: spark.range(5, 6)}, append={NOTES: spark.range(1)})
    )
    for count in range(20):
        latest = latest.commit(Changes(marks={"count": count}))
        assert Store.open(spark, store.path) == latest
    assert collect_sorted_tuples(store.read(NUMBERS)) == [(0,), (1,)]
    assert (
        collect_sorted_tuples(latest.read(NUMBERS)),
        collect_sorted_tuples(latest.read(NOTES)),
    ) == ([(5,)], [(0,)])


def test_open_finds_latest_version_despite_expired_versions_and_stale_drafts(
    spark, tmp_path
):
    (tmp_path / "_versions").mkdir()
    for name in ("00000040.json", "00000041.json", "00000042.json.abc.draft"):
        (tmp_path / "_versions" / name).write_text('{"folders": {}, "marks": {}}')
    assert Store.open(spark, str(tmp_path)).version == 41


def test_commit_is_atomic_when_one_table_write_fails(spark, store):
    failing_df = spark.range(1).select(raise_error("disk full").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(Changes(replace={NUMBERS: spark.range(9), NOTES: failing_df}))
    assert Store.open(spark, store.path) == store


def test_conflicting_commit_from_stale_version_fails(spark, store):
    committed_store = store.commit(Changes(append={NUMBERS: spark.range(1)}))
    with pytest.raises(FileExistsError):
        store.commit(Changes(replace={NUMBERS: spark.range(9)}))
    assert Store.open(spark, store.path) == committed_store


def test_commit_to_copy_does_not_affect_original(spark, store, tmp_path):
    store_copy = store.copy_to(str(tmp_path / "copy")).commit(
        Changes(append={NUMBERS: spark.range(3)})
    )
    assert (
        store_copy.read(NUMBERS).count(),
        Store.open(spark, store.path).read(NUMBERS).count(),
    ) == (5, 2)


def test_superseded_personas_are_neither_read_nor_rewritten(spark, store):
    def build_persona_changes(*flags: tuple[int, bool | None]):
        rows = [
            (persona_id, 1, "Passive", 0.5, None, 1, is_current, at("2025-01-01"))
            for persona_id, is_current in flags
        ]
        return {
            tables.MEMBER_PERSONAS: create_dataframe(
                spark, tables.MEMBER_PERSONAS, rows
            )
        }

    after_append = store.commit(
        Changes(append=build_persona_changes((1, False), (2, True), (3, None)))
    )
    assert collect_sorted_tuples(after_append.live_personas, "persona_id") == [
        (2,),
        (3,),
    ]
    after_upsert = after_append.commit(
        Changes(upsert=build_persona_changes((2, False), (3, False), (4, True)))
    )
    assert collect_sorted_tuples(after_upsert.personas, "persona_id", "is_current") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert not any(
        f"part={tables.SUPERSEDED}" in file
        for file in after_upsert.flagged_personas.inputFiles()
    )
    assert collect_sorted_tuples(
        after_upsert.commit(
            Changes(upsert=build_persona_changes((1, True)))
        ).flagged_personas,
        "persona_id",
    ) == [(1,), (4,)]


def test_upsert_keeps_latest_row_per_key_across_copies_and_replacements(
    spark, store, tmp_path
):
    table, rng, expected = (
        tables.Table("pairs", {"id": "int", "value": "int"}, key=("id",)),
        random.Random(0),
        {},
    )
    for step in range(9):
        keys = rng.sample(range(30), 8)
        rows = [
            (key, rng.choice([step, None]), key not in expected and key % 2 == 0)
            for key in keys
        ]
        store = store.commit(
            Changes(
                upsert={
                    table: create_dataframe(
                        spark, "id int, value int, is_new boolean", rows
                    )
                }
            )
        )
        expected |= {key: value for key, value, _ in rows}
        assert collect_sorted_tuples(store.read(table)) == sorted(expected.items())
        assert store.read(table).filter("value = 0").count() == list(
            expected.values()
        ).count(0)
        store = store.copy_to(str(tmp_path / "copy")) if step == 3 else store
        store = (
            store.commit(Changes(replace={table: store.read(table)}))
            if step == 6
            else store
        )
    with pytest.raises(ValueError, match="key"):
        Changes(upsert={NUMBERS: spark.range(1)})


def test_draft_is_invisible_to_other_readers_until_committed(spark, store):
    draft = store.draft(Changes(append={NUMBERS: spark.range(3)}))
    assert draft.read(NUMBERS).count() == 5 and Store.open(spark, store.path) == store
    assert (
        draft.commit(Changes())
        == Store.open(spark, store.path)
        == replace(draft, version=store.version + 1)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in scratch.stage(spark.range(1)).inputFiles()
    )


def test_temporary_scratch_deletes_only_its_own_files(spark, tmp_path):
    retained_dfs = [scratch.stage(spark.range(1))]
    with scratch.temporary_scratch(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: scratch.stage(spark.range(1)).inputFiles()
        )
        retained_dfs.append(scratch.stage(spark.range(1), str(tmp_path / "output")))
    assert temp_files and not any(filesystem.exists(spark, file) for file in temp_files)
    assert [df.count() for df in retained_dfs] == [1, 1]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [shared_dir] and shared_dir.startswith(str(tmp_path))


def test_workers_import_library_from_archive_in_shared_dir(spark):
    ship_library(spark)
    ship_library(spark)
    (archive,) = Path(spark.conf.get("spark.checkpoint.dir")).glob("*.zip")
    assert "guildbook/sources/store.py" in ZipFile(archive).namelist()
    worker_paths = (
        spark.range(1).select(udf(lambda: sys.path, "array<string>")()).first()[0]
    )
    assert any(path.endswith(archive.name) for path in worker_paths)


def test_table_directory_is_not_treated_as_glob_pattern(spark, tmp_path):
    for dir_name, skill in (
        ("tables[1]", "asked for"),
        ("tables1", "matched by the pattern"),
    ):
        (tmp_path / dir_name).mkdir()
        write_tables(tmp_path / dir_name, skills=[(1, skill, None, at("2025-01-01"))])
    assert collect_sorted_tuples(
        tables.SKILLS.read(spark, str(tmp_path / "tables[1]")), "skill_name"
    ) == [("asked for",)]
