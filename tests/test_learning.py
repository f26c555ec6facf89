"""Tests for the ML models: output shape on edge-case and empty tables, and accuracy on held-out members."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from guildbook.learning import recommender
from guildbook.learning.personas import classify_bios, train_persona_classifier
from guildbook.learning.recommender import recommend_skills, build_holdout_skill_sets
from guildbook.learning.segments import segment_members
from guildbook.plans import learning
from guildbook.plans.setting import create_working_copy
from guildbook.plans.shared_sql import KNOWN_PERSONAS_SQL, PROFILES
from guildbook.sources import tables
from guildbook.sources.store import Changes, Store
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    at,
    create_dataframe,
    settings,
    fetch_sql_tuples,
    collect_sorted_tuples,
    write_tables,
)

TRAINING_SET_SIZE = 1_000


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def evaluate_per_member(expression: str, data_dir: str) -> dict:
    return dict(
        fetch_sql_tuples(
            f"WITH {PROFILES} SELECT member_id, {expression} FROM profiles", data_dir
        )
    )


def assert_equal_bios_get_equal_predictions(predictions: dict, data_dir: str) -> None:
    bios = evaluate_per_member("bio_or_comment", data_dir)
    assert len(
        {(bios[member], predicted) for member, predicted in predictions.items()}
    ) == len(set(bios.values()))


def test_persona_classifier(spark, data_dir):
    rows = collect_sorted_tuples(learning.learn_persona(spark, data_dir))
    labels = evaluate_per_member(
        f"if(persona_type IN {KNOWN_PERSONAS_SQL}, persona_type, NULL)", data_dir
    )
    train_label_counts = Counter(
        label for member, label in labels.items() if label and member % 5
    )

    assert [row[:3] for row in rows] == [
        (member, member % 5 == 0, labels[member]) for member in sorted(labels)
    ]
    assert all(
        predicted in train_label_counts and 0 <= probability <= 1
        for *_, predicted, probability in rows
    )
    assert_equal_bios_get_equal_predictions({row[0]: row[3:] for row in rows}, data_dir)
    if train_label_counts.total() >= TRAINING_SET_SIZE:
        holdout = [
            (label, predicted)
            for _, held_out, label, predicted, _ in rows
            if held_out and label
        ]
        majority_class = train_label_counts.most_common(1)[0][0]
        accuracy = fmean(label == predicted for label, predicted in holdout)
        assert accuracy >= fmean(label == majority_class for label, _ in holdout) + 0.4


def test_saved_persona_model_reproduces_predictions(spark, awkward_dir, tmp_path):
    store = Store.open(spark, awkward_dir)
    model_path = str(tmp_path / "model")
    expected = collect_sorted_tuples(
        train_persona_classifier(store, model_path),
        "member_id",
        "predicted",
        "probability",
    )
    assert collect_sorted_tuples(classify_bios(store.members, model_path)) == expected


def test_confidence_regressor(spark, data_dir):
    rows = collect_sorted_tuples(learning.learn_confidence(spark, data_dir))
    labels = evaluate_per_member(
        "if(persona_type IN ('Unknown', 'Error'), NULL, confidence_score)", data_dir
    )
    train_labels = [
        label for member, label in labels.items() if label is not None and member % 5
    ]

    assert [row[:3] for row in rows] == [
        (member, member % 5 == 0, labels[member]) for member in sorted(labels)
    ]
    assert all(
        0 <= predicted <= 1 and likely_review == (predicted < 0.5)
        for *_, predicted, likely_review in rows
    )
    assert_equal_bios_get_equal_predictions({row[0]: row[3] for row in rows}, data_dir)
    if len(train_labels) >= TRAINING_SET_SIZE:
        holdout = np.array([row[2:4] for row in rows if row[1] and row[2] is not None])
        assert (
            abs(holdout[:, 0] - holdout[:, 1]).mean()
            <= 0.8 * abs(holdout[:, 0] - fmean(train_labels)).mean()
        )


@pytest.mark.parametrize(
    "labelled, persona, confidence", [(5, None, None), (1, "Passive", 0.4)]
)
def test_models_handle_zero_or_one_training_row(
    spark, tmp_path, labelled, persona, confidence
):
    timestamp = at("2025-01-01")
    data_dir = write_tables(
        tmp_path,
        members=[
            (1, "Ann", "", None, None, timestamp, timestamp),
            (5, "Bob", "Hello", None, None, timestamp, timestamp),
        ],
        member_personas=[(1, labelled, "Passive", 0.4, None, 1, True, timestamp)],
        skills=[(1, "sql", None, timestamp)],
        member_skills=[(labelled, 1, 1, None, timestamp)],
    )
    predictions = collect_sorted_tuples(
        learning.learn_persona(spark, data_dir), "predicted", "probability"
    )
    assert predictions == [(persona, 1.0 if persona else None)] * 2
    assert (
        collect_sorted_tuples(learning.learn_confidence(spark, data_dir), "predicted")
        == [(confidence,)] * 2
    )
    assert collect_sorted_tuples(learning.segment_members(spark, data_dir)) == [
        (labelled, 1, 0, 0.0)
    ]
    assert learning.recommend_skills(spark, data_dir).isEmpty()


def test_skill_tagger(spark, data_dir):
    rows = collect_sorted_tuples(learning.learn_skill_tagger(spark, data_dir))
    skill_sets = evaluate_per_member("skills", data_dir)
    train_skill_sets = [
        names for member, names in skill_sets.items() if names and member % 5
    ]
    skill_counts = Counter(name for names in train_skill_sets for name in names)
    target_skills = sorted(
        sorted(skill_counts, key=lambda name: (-skill_counts[name], name))[:20]
    )

    assert [row[:4] for row in rows] == [
        (
            member,
            name,
            member % 5 == 0,
            name in skill_sets[member] if skill_sets[member] else None,
        )
        for member in sorted(skill_sets)
        for name in target_skills
    ]
    assert all(predicted is not None for *_, predicted in rows)
    if len(train_skill_sets) >= TRAINING_SET_SIZE:
        confusion = Counter(
            (label, predicted) for _, _, held_out, label, predicted in rows if held_out
        )
        assert (
            2
            * confusion[True, True]
            / (
                2 * confusion[True, True]
                + confusion[True, False]
                + confusion[False, True]
            )
            >= 0.7
        )


@pytest.mark.parametrize(
    "query",
    [learning.learn_persona, learning.learn_confidence, learning.learn_skill_tagger],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, query):
    store = create_working_copy(spark, awkward_dir)
    is_train = col("member_id") % 5 != 0
    train_only_tables = {
        table: store.read(table).filter(is_train)
        for table in (tables.MEMBER_PERSONAS, tables.MEMBER_SKILLS)
    }
    store.commit(Changes(replace=train_only_tables))
    expected, actual = (
        [
            row[-1]
            for row in collect_sorted_tuples(
                query(spark, path).drop("label", "probability", "likely_review")
            )
        ]
        for path in (awkward_dir, store.path)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_recommendations(spark, data_dir):
    sql = """SELECT member_id, list(skill_name ORDER BY skill_id)
             FROM (SELECT DISTINCT member_id, skill_id FROM member_skills)
             JOIN skills USING (skill_id) JOIN members USING (member_id) GROUP BY member_id"""
    observed_skills = dict(fetch_sql_tuples(sql, data_dir))
    holdout_skills = {}
    for member, names in observed_skills.items():
        if member % 5 == 0 and len(names) >= 3:
            holdout_skills[member] = names.pop(member // 5 % len(names))
    skill_counts = Counter(name for names in observed_skills.values() for name in names)
    popular_skills = [name for name, _ in skill_counts.most_common()]

    recommendations = defaultdict(dict)
    for member, position, name, score in collect_sorted_tuples(
        learning.recommend_skills(spark, data_dir)
    ):
        assert name in skill_counts and name not in observed_skills[member]
        assert position == len(recommendations[member]) + 1 and 0 <= score <= min(
            recommendations[member].values(), default=score
        )
        recommendations[member][name] = score
    assert all(
        len(recommendations[member]) == min(5, len(popular_skills) - len(names))
        for member, names in observed_skills.items()
    )
    if len(holdout_skills) >= 200:
        baseline_hits = sum(
            name
            in [
                candidate
                for candidate in popular_skills
                if candidate not in observed_skills[member]
            ][:5]
            for member, name in holdout_skills.items()
        )
        assert (
            sum(
                name in recommendations[member]
                for member, name in holdout_skills.items()
            )
            >= 1.25 * baseline_hits
        )


@pytest.mark.parametrize("fixture", ["sample_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, fixture):
    assert_recommendations_match_all_rules(
        build_holdout_skill_sets(Store.open(spark, request.getfixturevalue(fixture)))
    )


def test_candidates_are_pruned_for_member_with_many_skills(spark, monkeypatch):
    rng = random.Random(0)
    names = [f"skill {i}" for i in range(400)]
    skill_sets = [
        (member, rng.sample(names, 200 if member == 0 else 6)) for member in range(300)
    ]
    lookup_counts = Counter()
    original_scorer = recommender._scored

    def score_and_count_lookups(candidates_df, *args):
        lookup_counts.update(
            collect_sorted_tuples(candidates_df.filter("unread > 0"), "set_id")
        )
        return original_scorer(candidates_df, *args)

    monkeypatch.setattr(recommender, "_scored", score_and_count_lookups)
    assert_recommendations_match_all_rules(
        create_dataframe(spark, "member_id bigint, skills array<string>", skill_sets)
    )
    assert lookup_counts and lookup_counts[(0,)] <= 20


def assert_recommendations_match_all_rules(skill_sets_df):
    observed_skills = dict(collect_sorted_tuples(skill_sets_df))
    skill_counts = Counter(name for names in observed_skills.values() for name in names)
    cooccurrences = defaultdict(Counter)
    for names in observed_skills.values():
        for name in names:
            cooccurrences[name].update(names)

    popular_skills = sorted(skill_counts, key=lambda name: (-skill_counts[name], name))
    expected = []
    for member, names in sorted(observed_skills.items()):
        scores = Counter()
        for antecedent in names:
            scores.update(
                {
                    name: math.ceil(
                        pair_count / (skill_counts[antecedent] + 10) * 10**9
                    )
                    for name, pair_count in cooccurrences[antecedent].items()
                }
            )
        top_skills = sorted(
            (name for name in popular_skills if name not in names),
            key=lambda name: -scores[name],
        )[:5]
        expected += [
            (member, position, name, scores[name] / 10**9)
            for position, name in enumerate(top_skills, start=1)
        ]
    assert collect_sorted_tuples(recommend_skills(skill_sets_df)) == expected


def test_segments(spark, data_dir):
    rows = collect_sorted_tuples(learning.segment_members(spark, data_dir))
    skill_sets = {
        member: names
        for member, names in sorted(evaluate_per_member("skills", data_dir).items())
        if names
    }
    assert [row[:2] for row in rows] == [
        (member, len(names)) for member, names in skill_sets.items()
    ]
    if not rows:
        return

    feature_index = {
        name: i for i, name in enumerate(set().union(*skill_sets.values()))
    }
    vectors = np.zeros((len(skill_sets), len(feature_index)))
    for vector, names in zip(vectors, skill_sets.values()):
        vector[[feature_index[name] for name in names]] = len(names) ** -0.5
    segment_ids, assignments = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [
            vectors[assignments == segment].mean(axis=0)
            for segment in range(len(segment_ids))
        ]
    )
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(rows)), assignments]

    assert set(segment_ids) <= set(range(10))
    assert np.allclose([row[3] for row in rows], assigned_distances, rtol=0, atol=1e-9)
    if len(set(map(tuple, skill_sets.values()))) >= TRAINING_SET_SIZE:
        assert len(segment_ids) == 10
        assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
        assert (
            assigned_distances.sum()
            <= 0.93 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir):
    segments = collect_sorted_tuples(
        learning.segment_members(spark, awkward_dir), "member_id", "segment"
    )
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        assert (
            collect_sorted_tuples(
                learning.segment_members(spark, awkward_dir), "member_id", "segment"
            )
            == segments
        )


def test_rare_skills_determine_segments_in_large_vocabulary(spark, tmp_path):
    num_common_skills = 66_000
    timestamp = at("2025-01-01")
    skills_by_member = {member: range(num_common_skills) for member in range(4)}
    skills_by_member |= {
        member: [num_common_skills + member // 10, num_common_skills + member]
        for member in (10, 11, 12, 20, 21, 22)
    }
    data_dir = write_tables(
        tmp_path,
        members=[
            (member, f"Member {member}", "", None, None, timestamp, timestamp)
            for member in skills_by_member
        ],
        skills=[
            (skill_id, f"skill {skill_id}", None, timestamp)
            for skill_id in range(num_common_skills + 30)
        ],
        member_skills=[
            (member, skill_id, 1, None, timestamp)
            for member, skill_ids in skills_by_member.items()
            for skill_id in skill_ids
        ],
    )
    segments = segment_members(Store.open(spark, data_dir), segments=3).groupBy(
        "segment"
    )
    groups = collect_sorted_tuples(
        segments.agg(sort_array(collect_list("member_id"))).drop("segment")
    )
    assert groups == [([0, 1, 2, 3],), ([10, 11, 12],), ([20, 21, 22],)]
