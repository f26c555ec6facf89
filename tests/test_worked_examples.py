"""Test reports against hand-calculated results on a small synthetic store."""

import json
from datetime import date

import pytest

from guildbook.plans import enrichment, reports, search, skills
from tests.support import at, collect_sorted_tuples, write_tables

MENTOR, PASSIVE = "Mentor Material", "Passive"
JANUARY = at("2025-01-10")
MARCH = at("2025-03-10")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write tables where members 1-6 have skills a and b, and 1-5 also c. In run 2, member 1 has b and d instead."""
    last_active = [date(2025, 6, 2), date(2025, 6, 1), None, None, None, None, None]
    skill_links = [
        (member, skill, 1)
        for member in range(1, 7)
        for skill in (1, 2, 3)
        if (member, skill) != (6, 3)
    ]
    log_entries = [("success", JANUARY)] * 3 + [
        ("success", MARCH),
        ("error", MARCH),
        ("success", at("2024-12-31")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        members=[
            (member_id, f"Member {member_id}", "", day, "", JANUARY, JANUARY)
            for member_id, day in enumerate(last_active, start=1)
        ],
        skills=[
            (skill_id, name, None, JANUARY)
            for skill_id, name in enumerate("abcd", start=1)
        ],
        member_skills=[
            (*link, None, JANUARY)
            for link in [*skill_links, (1, 2, 2), (1, 4, 2), (7, 4, 1)]
        ],
        member_personas=[
            (1, 1, PASSIVE, 0.4, None, 1, False, JANUARY),
            (2, 2, PASSIVE, 0.5, None, 1, False, JANUARY),
            (3, 2, PASSIVE, 0.6, None, 1, False, JANUARY),
            (4, 1, "Error", 0.0, None, 2, False, MARCH),
            (5, 1, MENTOR, 0.9, None, 2, True, MARCH),
            (6, 2, MENTOR, 0.3, None, 2, True, at("2025-04-01")),
        ],
        enrichment_runs=[
            (1, JANUARY, "m", "v", 3, "completed", ""),
            (2, MARCH, "m", "v", 3, "completed", ""),
            (3, at("2025-05-01"), "m", "v", None, "in_progress", None),
        ],
        processing_log=[
            (log_id, 1, "", "enrichment", status, None, timestamp)
            for log_id, (status, timestamp) in enumerate(log_entries)
        ],
        raw_profiles=[
            (1, 1, "ann", " Happy to teach SQL. ", None, None),
            (2, 1, "bo", "N/A", None, None),
        ],
    )


def test_persona_trend(spark, data_dir):
    assert collect_sorted_tuples(reports.persona_trend(spark, data_dir)) == [
        (date(2025, 1, 1), PASSIVE, 2, 1),
        (date(2025, 3, 1), MENTOR, 1, 0),
        (date(2025, 3, 1), PASSIVE, 1, 0),
        (date(2025, 4, 1), MENTOR, 2, 1),
    ]


def test_persona_transitions(spark, data_dir):
    expected = [(PASSIVE, MENTOR, 2, 2, 2 / 3), (PASSIVE, PASSIVE, 1, 1, 1 / 3)]
    assert (
        collect_sorted_tuples(reports.persona_transitions(spark, data_dir)) == expected
    )


def test_skill_changes(spark, data_dir):
    changes = [
        (1, "a", "dropped"),
        (1, "c", "dropped"),
        (1, "d", "added"),
        *((2, name, "dropped") for name in "abc"),
    ]
    assert collect_sorted_tuples(reports.skill_changes(spark, data_dir)) == [
        (*change, 1, 2) for change in changes
    ]


def test_run_reconciliation(spark, data_dir):
    expected = [(2, "mismatch", 3, 1, 1, 3), (3, "unfinished", None, 0, 0, 0)]
    assert (
        collect_sorted_tuples(reports.run_reconciliation(spark, data_dir)) == expected
    )


def test_dashboard_filter_counts(spark, data_dir):
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            search.dashboard_filter_counts(spark, data_dir)
        )
    }
    assert len(counts) == 105
    assert [counts[percent, "any"] for percent in (0, 30, 35, 90, 95)] == [
        2,
        2,
        1,
        1,
        0,
    ]
    assert [counts[0, days] for days in ("30", "60", "180")] == [1, 2, 2]


def test_skill_cooccurrence(spark, data_dir):
    expected = [
        ("a", "b", 6, 7 / 6, 1.0),
        ("a", "c", 5, 7 / 6, 5 / 6),
        ("b", "c", 5, 7 / 6, 5 / 6),
    ]
    assert collect_sorted_tuples(skills.skill_cooccurrence(spark, data_dir)) == expected


def test_frequent_skill_sets(spark, data_dir):
    itemsets = {
        "".join(names): metrics
        for names, *metrics in collect_sorted_tuples(
            skills.frequent_skill_sets(spark, data_dir)
        )
    }
    assert itemsets == {
        "ab": [2, 6, 6 / 7],
        "ac": [2, 5, 5 / 7],
        "bc": [2, 5, 5 / 7],
        "abc": [3, 5, 5 / 7],
    }


def test_model_agreement(spark, tmp_path):
    """The models agree on 7 of 10 bios. With 5 and 6 mentor predictions, expected chance agreement is 5 of 10."""
    personas_by_model = {
        "a": [MENTOR] * 5 + [PASSIVE] * 5,
        "b": [MENTOR] * 4 + [PASSIVE] * 4 + [MENTOR] * 2,
    }
    extra_fields = {
        "a": {"skills": ["x", "y"], "confidence_score": 75},
        "b": {"skills": [" X"], "confidence_score": 50},
    }
    predictions = [
        (str(bio), model, persona)
        for model, personas in personas_by_model.items()
        for bio, persona in enumerate(personas)
    ]
    replies = [
        (
            reply_id,
            bio,
            1,
            model,
            200,
            json.dumps({"persona": persona} | extra_fields[model]),
            1,
            MARCH,
        )
        for reply_id, (bio, model, persona) in enumerate(predictions)
    ]
    agreement_df = enrichment.model_agreement(
        spark, write_tables(tmp_path, model_replies=replies)
    )
    assert collect_sorted_tuples(agreement_df) == [
        ("a", "b", 10, 7, (7 - 5) / (10 - 5), 0.5, 0.25)
    ]


def test_enrich_profiles(spark, data_dir):
    enriched_df = enrichment.enrich_profiles(spark, data_dir).drop(
        "reasoning", "raw_response"
    )
    assert collect_sorted_tuples(enriched_df) == [(1, "Ann", ["sql"], MENTOR, 0.6)]
