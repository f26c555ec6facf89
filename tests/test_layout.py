"""Tests for compaction: sorted files, shuffle-free joins and data skipping. The added members are synthetic."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from guildbook.jobs import submissions, upkeep
from guildbook.operators import places, search
from guildbook.operators.cleaning import clean_profiles
from guildbook.operators.lookups import look_up_members
from guildbook.plans import search_sql
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources import layout, tables
from guildbook.sources.store import Changes, Store
from tests.support import (
    assert_same_rows,
    get_executed_plans,
    create_dataframe,
    count_rows_read,
    run_sql,
    settings,
    collect_sorted_tuples,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def as_if_huge(spark):
    """Lower the broadcast threshold to a few thousand IDs so the stored tables are treated as large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        yield


@pytest.fixture(scope="module")
def indexed(compacted, tmp_path_factory) -> Store:
    return upkeep.index_places(
        compacted.copy_to(str(tmp_path_factory.mktemp("indexed"))), group_rows=5000
    )


def load_profiles(store: Store, *named_bios: tuple[str, str]) -> Store:
    rows = [
        (record_id, 1, name, bio, "2025-06-30", None)
        for record_id, (name, bio) in enumerate(named_bios)
    ]
    return submissions.load_members(
        store,
        clean_profiles(
            create_dataframe(store.spark, tables.RAW_PROFILES, rows), REFERENCE_TIME
        ),
        REFERENCE_TIME,
    )


@pytest.mark.parametrize("table", tables.STORED_TABLES, ids=lambda table: table.name)
def test_compacted_files_are_sorted(spark, compacted, large_dir, table):
    sort_columns = upkeep.LAYOUTS[table].order
    row_count = 0
    for folder in compacted.folders[table.name]:
        for file in Path(compacted.locate(folder).removeprefix("file:")).glob(
            "*.parquet"
        ):
            arrow_table = pq.ParquetFile(file).read(sort_columns)
            sort_keys = [
                [(value is not None, value) for value in row.values()]
                for row in arrow_table.to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)
            row_count += len(sort_keys)
    assert row_count == table.read(spark, large_dir).count()


def test_mentor_ranking_avoids_shuffle_by_member(spark, compacted, large_dir):
    with settings(spark, NO_BROADCASTS):
        plans = get_executed_plans(
            spark,
            lambda *_: search.find_mentors(
                Store.open(spark, compacted.path), now=REFERENCE_TIME
            ),
            "",
        )
        ranked = search.find_mentors(compacted, now=REFERENCE_TIME).toArrow()
    assert "SortMergeJoin" in plans and "hashpartitioning" not in plans
    assert_same_rows(ranked, run_sql(search_sql.RANK_ALL_MENTORS, large_dir))
    assert not spark.catalog.listTables()


def test_only_new_rows_are_shuffled_after_incremental_load(
    spark, compacted, large_dir, tmp_path, as_if_huge
):
    profiles = [
        (search.find_mentors(compacted).first().member_name, "Changed."),
        ("A Newcomer", "New."),
    ]
    bucketed = load_profiles(compacted.copy_to(str(tmp_path / "bucketed")), *profiles)
    unbucketed = load_profiles(
        Store.open(spark, large_dir).copy_to(str(tmp_path / "plain")), *profiles
    )
    plans = get_executed_plans(
        spark, lambda *_: search.score_mentors(bucketed, REFERENCE_TIME), ""
    )
    assert "SortMergeJoin" in plans and not re.search(
        r"hashpartitioning\(.*ENSURE_REQUIREMENTS", plans
    )
    assert collect_sorted_tuples(
        search.score_mentors(bucketed, REFERENCE_TIME)
    ) == collect_sorted_tuples(search.score_mentors(unbucketed, REFERENCE_TIME))


def test_skewed_table_is_sorted_but_not_bucketed(spark, tmp_path):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, id)", "id", "1", "0", "NULL"
    )
    changes = Changes(
        append={tables.MEMBER_SKILLS: skewed_df.toDF(*tables.MEMBER_SKILLS.columns)}
    )
    store = Store.open(spark, str(tmp_path), missing_ok=True).commit(changes)
    store = upkeep.compact(store, [tables.MEMBER_SKILLS], buckets=32, group_rows=100)
    assert store.links.count() == 9000 and not any(
        map(layout.buckets_of, store.folders["member_skills"])
    )


def test_rare_skill_search_skips_most_row_groups(
    spark, compacted, large_dir, as_if_huge
):
    skill_counts_df = (
        compacted.links.join(compacted.skills, "skill_id").groupBy("skill_name").count()
    )
    rare_skills = [
        name
        for (name,) in collect_sorted_tuples(
            skill_counts_df.filter("count BETWEEN 5 AND 9"), "skill_name"
        )[:2]
    ]
    rows_read = count_rows_read(
        spark,
        lambda: search.find_members_by_skills(compacted, rare_skills, False),
        tables.MEMBER_SKILLS,
    )
    assert 10 <= rows_read < compacted.links.count() / 50
    actual_df, expected_df = (
        search.find_members_by_skills(store, rare_skills, False)
        for store in (compacted, Store.open(spark, large_dir))
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df) != []


def test_lookup_by_name_or_date_skips_most_rows(
    spark, compacted, large_dir, as_if_huge
):
    names = [
        name
        for (name,) in collect_sorted_tuples(
            compacted.members.filter("member_name RLIKE '^[A-Za-z ]+$'"), "member_name"
        )
    ]
    raw_names = [f" {name.upper()}\t" for name in names[500::5000]] * 2
    date_range = {"active_from": date(2024, 6, 1), "active_to": date(2024, 6, 2)}
    for filters in (
        {"names": [*raw_names, "Nobody At All"]},
        date_range,
        {"names": raw_names} | date_range,
    ):
        rows_read = count_rows_read(
            spark,
            lambda: look_up_members(spark, compacted.path, **filters),
            tables.MEMBERS,
        )
        assert rows_read < len(names) / 10
        actual_df, expected_df = (
            look_up_members(spark, path, **filters)
            for path in (compacted.path, large_dir)
        )
        assert (
            collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df) != []
        )
    assert Store.open(spark, compacted.path) == compacted
    with pytest.raises(ValueError, match="names"):
        look_up_members(spark, compacted.path)


@pytest.mark.parametrize(
    "place",
    ["VELMORA", "port%chapter", "vel_ora", "%", "a_", "no such place", "\\", "é"],
)
def test_trigram_search_matches_full_scan(compacted, indexed, as_if_huge, place):
    assert collect_sorted_tuples(
        places.find_members_by_place(indexed, place)
    ) == collect_sorted_tuples(places.find_members_by_place(compacted, place))


def test_place_search_reads_and_filters_only_candidate_bios(spark, indexed, as_if_huge):
    name = (
        indexed.members.filter("length(member_name) > 15")
        .agg(F.max("member_name"))
        .first()[0]
    )
    matches_df = places.find_members_by_place(indexed, name)
    assert (
        1
        <= matches_df.count()
        <= places.find_place_candidates(indexed, name).count()
        < 10
    )
    assert (
        1
        <= count_rows_read(spark, lambda: matches_df, tables.MEMBERS)
        < indexed.members.count() / 10
    )
    postings_read = count_rows_read(
        spark,
        lambda: places.find_members_by_place(indexed, name),
        places.PLACE_TRIGRAMS,
    )
    assert 1 <= postings_read < indexed.read(places.PLACE_TRIGRAMS).count() / 10
    plan_lines = (
        matches_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert [
        line.split()[0]
        for line in plan_lines
        if re.search("(?i)regexp_like|rlike", line)
    ] == ["Join"]


def test_place_search_stays_correct_after_store_changes(spark, indexed, tmp_path):
    def find_names_by_place(store: Store, place: str) -> set[str]:
        return {
            name
            for (name,) in collect_sorted_tuples(
                places.find_members_by_place(store, place), "member_name"
            )
        }

    relocated_name, *other_names = sorted(find_names_by_place(indexed, "Velmora"))
    store = load_profiles(
        indexed.copy_to(str(tmp_path)),
        (relocated_name, "Now in 📈Ås\nby"),
        ("A Newcomer", "Velmora"),
    )
    compacted = upkeep.compact(store, [tables.MEMBERS])
    for version in (
        store,
        compacted,
        store.draft(Changes(replace={tables.MEMBERS: store.members})),
    ):
        assert find_names_by_place(version, "Velmora") == {
            *other_names,
            "A Newcomer",
        } and find_names_by_place(version, "📈åS\nb") == {relocated_name}
    assert [
        places.find_place_candidates(version, "📈åS\nb").count()
        for version in (store, compacted)
    ] == [2, 1]
