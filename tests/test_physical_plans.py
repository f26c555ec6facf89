"""Tests for Spark physical plans: predicate pushdown, column pruning, and avoiding operators that do not scale."""

import re

import pytest

from guildbook.operators.profiles import Cohort, restrict_to_candidates
from guildbook.plans import (
    enrichment,
    intake,
    reports,
    search,
    search_sql,
    skills,
    views,
    writes,
    writes_sql,
)
from guildbook.sources.store import Store
from tests.support import assert_same_rows, get_executed_plans, run_sql, settings


@pytest.mark.parametrize(
    "query",
    [
        writes.full_enrichment_run,
        intake.reject_quarantine,
        enrichment.render_prompts,
        search.find_mentors,
        search.saved_search_results,
        search.dashboard_filter_counts,
        reports.store_statistics,
        reports.run_reconciliation,
        reports.persona_trend,
        skills.tag_skills_in_bios,
        skills.suggest_mentors,
    ],
)
def test_no_cross_join_python_stage_or_unpartitioned_window(spark, awkward_dir, query):
    plans = get_executed_plans(spark, query, awkward_dir)
    assert "Scan parquet" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plans)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plans
    )


@pytest.mark.parametrize("name", ["upsert_members", "run_ledger"])
def test_small_batches_prefilter_large_tables(spark, sample_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert "_wanted" in get_executed_plans(spark, getattr(writes, name), sample_dir)
        actual = getattr(writes, name)(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(getattr(writes_sql, name.upper()), sample_dir))


def test_run_collects_metrics_during_write(spark, awkward_dir):
    plans = get_executed_plans(spark, writes.rerun_uploads, awkward_dir)
    observed_metrics = re.findall(r"\) CollectMetrics\n.*\nArguments: (.*)", plans)
    assert any("AS accepted" in metrics for metrics in observed_metrics) and any(
        "AS enriched" in metrics for metrics in observed_metrics
    )
    aggregates = re.findall(r"Aggregate.*\n.*\nKeys.*\nFunctions.*", plans)
    assert aggregates and not any(
        re.search("verdict|unstorable", aggregate) for aggregate in aggregates
    )


def test_filters_are_pushed_down_to_scans(spark, awkward_dir):
    pushed_filters = re.findall(
        "PushedFilters: (.*)",
        get_executed_plans(spark, search.find_mentors_by_location, awkward_dir),
    )
    assert any(
        "GreaterThanOrEqual(last_active_date,2025-01-02)" in filters
        for filters in pushed_filters
    )
    assert any("EqualTo(is_current,true)" in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "query", [search.mentor_leaderboard, reports.store_statistics, views.ranking_score]
)
def test_unused_text_columns_are_pruned(spark, awkward_dir, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", get_executed_plans(spark, query, awkward_dir))
    )
    assert (
        "confidence_score" in read_schemas
        and "bio_or_comment" not in read_schemas
        and "reasoning" not in read_schemas
    )


def test_dashboard_prunes_bio_column(spark, awkward_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)",
            get_executed_plans(spark, search.dashboard_refresh, awkward_dir),
        )
    )
    assert "member_name" in read_schemas and "bio_or_comment" not in read_schemas


def test_saved_searches_shuffle_each_bio_once_and_never_by_skill(
    spark, awkward_dir, as_if_large
):
    plans = get_executed_plans(spark, search.saved_search_results, awkward_dir)
    bio_exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*bio_or_comment.*)\]", plans
    )
    assert {re.sub(r"#\w+", "", columns) for columns in bio_exchange_inputs} == {
        "member_id, member_name, bio_or_comment"
    }


def test_prompt_rendering_does_not_shuffle_members(spark, awkward_dir):
    assert "hashpartitioning" not in get_executed_plans(
        spark, enrichment.render_prompts, awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "find_mentors",
        "find_mentors_by_location",
        "rank_all_mentors",
        "mentor_leaderboard",
        "review_queue",
        "members_by_persona",
        "members_with_all_skills",
        "members_with_any_skill",
    ],
)
def test_selective_searches_prefilter_large_store(spark, sample_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        store = Store.open(spark, sample_dir)
        assert isinstance(restrict_to_candidates(store, store.members), Cohort)
        actual = getattr(search, name)(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(getattr(search_sql, name.upper()), sample_dir))
    assert actual["position"].to_pylist() == list(range(1, actual.num_rows + 1))
