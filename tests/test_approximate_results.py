"""Tests for queries with multiple valid results, checked against brute-force baselines."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from guildbook.operators import matching
from guildbook.operators.similarity import find_nearest_neighbors
from guildbook.operators.sketches import frequent_reply_skills
from guildbook.plans import enrichment, reports, skills, skills_sql
from guildbook.plans.shared_sql import PARSED_REPLIES, PROFILES
from guildbook.sources.tables import MODEL_REPLIES
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    assert_same_rows,
    at,
    create_dataframe,
    run_sql,
    settings,
    fetch_sql_tuples,
    collect_sorted_tuples,
    write_tables,
)


def load_skill_sets(data_dir: str, persona: str) -> dict[int, set[str]]:
    rows = fetch_sql_tuples(
        f"WITH {PROFILES} SELECT member_id, skills FROM profiles WHERE persona_type = '{persona}'",
        data_dir,
    )
    return {member_id: set(names) for member_id, names in rows}


def assert_maximal_matching(pairs: list[tuple], data_dir: str) -> None:
    mentees = load_skill_sets(data_dir, "Needs Guidance")
    mentors = load_skill_sets(data_dir, "Mentor Material")
    assigned_mentors = [mentor for _, mentor, _ in pairs if mentor is not None]
    available_skills = set().union(
        *(mentors[mentor] for mentor in mentors.keys() - assigned_mentors)
    )
    assert [mentee for mentee, _, _ in pairs] == sorted(mentees)
    assert len(assigned_mentors) == len(set(assigned_mentors))
    for mentee, mentor, shared_count in pairs:
        if mentor is None:
            assert shared_count == 0 and not mentees[mentee] & available_skills
        else:
            assert shared_count == len(mentees[mentee] & mentors[mentor]) > 0


def test_assignment_is_a_maximal_matching(spark, any_dir):
    assert_maximal_matching(
        collect_sorted_tuples(skills.assign_mentors(spark, any_dir)), any_dir
    )


def test_assignment_with_skewed_skills_is_independent_of_partitioning(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(matching, "_QUEUE_LENGTH", 4)
    pairs = collect_sorted_tuples(skills.assign_mentors(spark, awkward_dir))
    assert_maximal_matching(pairs, awkward_dir)
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        assert collect_sorted_tuples(skills.assign_mentors(spark, awkward_dir)) == pairs


def assert_near_optimal(
    actual: list[tuple], skill_sets: dict[int, set], min_quality: float
) -> None:
    def jaccard(left_id: int, right_id: int) -> float:
        return len(skill_sets[left_id] & skill_sets[right_id]) / max(
            len(skill_sets[left_id] | skill_sets[right_id]), 1
        )

    neighbors_by_member = defaultdict(list)
    for member, neighbor, score, rank in actual:
        assert member != neighbor and score == jaccard(member, neighbor) > 0
        neighbors_by_member[member].append((-score, neighbor, rank))
    for neighbors in neighbors_by_member.values():
        assert [rank for _, _, rank in sorted(neighbors)] == list(
            range(1, len(neighbors) + 1)
        )
        assert len({neighbor for _, neighbor, _ in neighbors}) == len(neighbors) <= 5
    optimal_total = sum(
        sum(
            sorted(jaccard(member, other) for other in skill_sets if other != member)[
                -5:
            ]
        )
        for member in skill_sets
    )
    assert sum(score for _, _, score, _ in actual) >= min_quality * optimal_total - 1e-9


def test_similar_mentors(spark, any_dir):
    assert_near_optimal(
        collect_sorted_tuples(skills.similar_mentors(spark, any_dir)),
        load_skill_sets(any_dir, "Mentor Material"),
        0.9,
    )


def test_nearest_neighbors_are_exact_at_full_quality(spark, as_if_large):
    rng = random.Random(6)
    skill_sets = {
        key: (
            set("ab")
            if key % 3 == 0
            else set(rng.sample("abcdefghij", rng.randint(1, 7)))
        )
        for key in range(150)
    }
    df = create_dataframe(
        spark,
        "member_id bigint, skills array<string>",
        [(key, sorted(names)) for key, names in skill_sets.items()],
    )
    assert_near_optimal(
        collect_sorted_tuples(find_nearest_neighbors(df, 5, quality=1.0)),
        skill_sets,
        1.0,
    )


@pytest.mark.parametrize("mentors, probes", [(200, 50), (5_000, 256)])
def test_nearest_neighbors_with_dense_skill_sets(spark, mentors, probes):
    skill_matrix = np.random.default_rng(1).permuted(
        np.tile(np.arange(60) < 30, (mentors, 1)), axis=1
    )
    rows = [
        (key, [str(skill) for skill in np.flatnonzero(mask)])
        for key, mask in enumerate(skill_matrix)
    ]
    actual = collect_sorted_tuples(
        find_nearest_neighbors(
            create_dataframe(spark, "member_id bigint, skills array<string>", rows),
            5,
            0.9,
            probes,
        )
    )

    shared_counts = skill_matrix.astype(np.float32) @ skill_matrix.T.astype(np.float32)
    np.fill_diagonal(shared_counts, 0)
    similarities = shared_counts / (60 - shared_counts)
    assert all(
        score == pytest.approx(similarities[member, neighbor])
        for member, neighbor, score, _ in actual
    )
    assert (
        sum(score for _, _, score, _ in actual)
        >= 0.9 * np.partition(similarities, -5)[:, -5:].sum()
    )


def test_nearest_neighbor_search_terminates_with_sparse_overlap(spark):
    skill_sets = {
        key: {f"own {key}", "shared"} if key % 20 == 0 else {f"own {key}"}
        for key in range(200)
    }
    df = create_dataframe(
        spark,
        "member_id bigint, skills array<string>",
        [(key, sorted(names)) for key, names in skill_sets.items()],
    )
    assert_near_optimal(
        collect_sorted_tuples(find_nearest_neighbors(df, 5, 0.9, probes=20)),
        skill_sets,
        0.9,
    )


def test_spread_skill_categories_matches_sql_with_many_categories(spark, tmp_path):
    rng = random.Random(9)
    timestamp = at("2025-01-01")
    data_dir = write_tables(
        tmp_path,
        members=[
            (key, f"Member {key}", "", None, None, timestamp, timestamp)
            for key in range(40)
        ],
        skills=[
            (key, f"skill {key}", f"category {key}" if key < 35 else None, timestamp)
            for key in range(70)
        ],
        member_skills=[
            (key, skill, 1, None, timestamp)
            for key in range(40)
            for skill in rng.sample(range(70), 3)
        ],
    )
    expected = run_sql(skills_sql.SPREAD_SKILL_CATEGORIES, data_dir)
    assert_same_rows(
        skills.spread_skill_categories(spark, data_dir).toArrow(), expected
    )


def test_skill_reach(spark, any_dir):
    exact = fetch_sql_tuples(
        f"""WITH {PROFILES}
        SELECT skill_name, period, count(*), count(DISTINCT member_id)
        FROM (SELECT *, unnest([strftime(make_timestamp(epoch_us(created_at)), '%Y-%m'), 'all']) AS period FROM links)
        GROUP BY ALL ORDER BY ALL""",
        any_dir,
    )
    estimated = collect_sorted_tuples(skills.approx_skill_reach(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        actual[3] >= 1 and actual[3] == pytest.approx(expected[3], rel=0.05, abs=1)
        for actual, expected in zip(estimated, exact)
    )


def test_confidence_quantiles(spark, any_dir):
    sql = "SELECT persona_type, list(confidence_score) FROM member_personas WHERE is_current GROUP BY ALL"
    scores = dict(fetch_sql_tuples(sql, any_dir))
    actual = collect_sorted_tuples(reports.approx_confidence_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == [
        (persona, percentile)
        for persona in sorted(scores)
        for percentile in (10, 25, 50, 75, 90)
    ]
    for persona, percentile, row_count, confidence in actual:
        assert row_count == len(scores[persona]) and confidence in scores[persona]
        assert (
            sum(score < confidence for score in scores[persona])
            <= (percentile + 1) / 100 * row_count + 1
        )
        assert (
            sum(score <= confidence for score in scores[persona])
            >= (percentile - 1) / 100 * row_count - 1
        )


def test_frequent_reply_skills(spark, any_dir):
    mentions = fetch_sql_tuples(
        f"WITH {PARSED_REPLIES} SELECT model_name, skill_name FROM reply_skills",
        any_dir,
    )
    counts = Counter(mentions)
    totals = Counter(model for model, _ in mentions)
    actual = collect_sorted_tuples(
        enrichment.approx_frequent_reply_skills(spark, any_dir)
    )
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for model, skill, estimate, total in actual:
        assert total == totals[model] and counts[model, skill] >= 0.005 * total
        assert abs(estimate - counts[model, skill]) <= 0.005 * total


def test_sketch_scales_with_min_share_and_rejects_too_small_values(spark):
    reply = json.dumps({"skills": [f"skill {i}" for i in range(6_000)]})
    replies_df = create_dataframe(
        spark, MODEL_REPLIES, [(1, "bio", 1, "m", 200, reply, 1, at("2025-01-01"))]
    )
    assert frequent_reply_skills(replies_df, min_share=1e-4).count() == 6_000
    with pytest.raises(ValueError):
        frequent_reply_skills(replies_df, min_share=1e-9)
