"""Tests for source mixing: targets against iterative reallocation and sampling against a plain Python reference."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from guildbook.llm.corpus import row_key
from guildbook.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    prose_quality,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    apply_column_function,
    create_dataframe,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)

WEIGHT_CYCLE = (5, 2, 1)


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: WEIGHT_CYCLE[i % 3] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(plan: list[dict], rows: list[tuple]) -> None:
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan:
        plan_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(sizes).items():
        source_rows, epochs = plan_by_source[source], int(target / (sizes[source] or 1))
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] in (epochs * row["size"], min(epochs + 1, 3) * row["size"])
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_skewed_and_capped_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "B", "c", "é", "😀", "～", "z", None], [1, 60, 4, 20, 1, 8, 2, 4], k=1500
    )
    rows = [
        (doc_id, prose(doc_id, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, WEIGHT_CYCLE)).drop(
        "row_key"
    )
    assert_meets_targets(collect_dicts(plan_df), rows)
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        rerun_df = plan_mix(
            documents(spark, rows[::-1]), assign_cyclic_weights(docs_df, WEIGHT_CYCLE)
        )
        assert collect_sorted_tuples(rerun_df.drop("row_key")) == collect_sorted_tuples(
            plan_df
        )


def test_sampling_favors_high_quality_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "one word", "web" if doc_id < 4000 else "other")
            for doc_id in range(4100)
        ],
    )
    weights_df = create_dataframe(
        spark, "source string, weight double", [("web", 1.0), ("absent", 5.0)]
    )
    quality = when(col("doc_id") % 2 == 0, 4.0).when(col("doc_id") > 1, 1.0)
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            plan_mix(docs_df, weights_df, share=0.1, quality=quality).filter(
                "copies = 1"
            ),
            "doc_id",
        )
    ]
    assert len(sampled_ids) == 410 and max(sampled_ids) < 4000
    assert (
        0.72 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / len(sampled_ids) < 0.86
    )


def test_skips_over_budget_document_for_shorter_ones(spark):
    docs_df = documents(
        spark,
        [(0, "word " * 1000), *((doc_id, "word " * 10) for doc_id in range(1, 101))],
    )
    long_doc_priority = when(col("doc_id") == 0, 1e9).otherwise(1.0)
    plan_df = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, WEIGHT_CYCLE),
        share=0.2,
        quality=long_doc_priority,
    )
    assert collect_sorted_tuples(plan_df.filter("copies > 0"), "taken") == [(10,)] * 40


def test_skips_any_number_of_over_budget_documents(spark):
    docs_df = documents(
        spark,
        [(doc_id, "word " * (1000 if doc_id < 200 else 10)) for doc_id in range(300)],
    )
    long_doc_priority = when(col("doc_id") < 200, 1e9).otherwise(1.0)
    plan_df = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, WEIGHT_CYCLE),
        share=1450 / 201_000,
        quality=long_doc_priority,
    )
    assert collect_sorted_tuples(plan_df.filter("copies > 0"), "taken") == [
        *[(10,)] * 45,
        (1000,),
    ]


def test_sampling_matches_greedy_selection_by_exponential_key(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (doc_id, "w " * int(2 ** rng.uniform(0, 11)), rng.choice("aaaabcde"))
        for doc_id in range(700)
    ]
    docs_df = documents(spark, rows)
    plan = collect_dicts(
        plan_mix(
            docs_df,
            assign_cyclic_weights(docs_df, WEIGHT_CYCLE),
            quality=col("doc_id") % 7 + 1,
            seed=3,
        )
    )
    hashes = dict(
        collect_sorted_tuples(
            docs_df.select("doc_id", xxhash64(lit(3), row_key("source")))
        )
    )

    def sampling_key(row: dict) -> float:
        return -math.log(((hashes[row["doc_id"]] % 2**64 >> 12) + 0.5) / 2**52) / (
            row["doc_id"] % 7 + 1
        )

    for source in "abcde":
        candidates = sorted(
            (row for row in plan if row["source"] == source), key=sampling_key
        )
        epochs, remaining_budget = divmod(
            candidates[0]["target"], candidates[0]["source_size"]
        )
        sampled = []
        for row in candidates:
            if row["size"] <= remaining_budget:
                sampled, remaining_budget = [*sampled, row], remaining_budget - row[
                    "size"
                ]
        shortest = min(
            (row for row in candidates if row not in sampled),
            key=lambda row: row["size"],
        )
        sampled += [shortest] * (shortest["size"] < 2 * remaining_budget)
        assert [row["copies"] for row in candidates] == [
            epochs + (row in sampled) for row in candidates
        ]


def test_prose_scores_higher_than_spam(spark):
    prose_score, *spam_scores = apply_column_function(
        spark,
        prose_quality,
        [prose(1, 200), "buy " * 200, prose(1, 200).replace(" ", "$$$ ")],
    )
    assert 0 < max(spam_scores) < prose_score / 5 and prose_score <= 1


def test_edge_case_rows(odd_docs):
    plan_df = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, WEIGHT_CYCLE))
    assert_meets_targets(collect_dicts(plan_df), EDGE_CASE_ROWS)
    mixed_df = apply_mix(odd_docs, plan_df)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        (row["doc_id"], row["source"])
        for row in collect_dicts(plan_df)
        for _ in range(row["copies"])
    ]
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "source")) == Counter(
        expected
    )


def test_empty_input_and_blank_documents(spark, no_docs):
    assert apply_mix(
        no_docs, plan_mix(no_docs, assign_cyclic_weights(no_docs, WEIGHT_CYCLE))
    ).isEmpty()
    blank_df = documents(spark, [(1, " ")])
    assert collect_sorted_tuples(
        plan_mix(blank_df, assign_cyclic_weights(blank_df, WEIGHT_CYCLE)),
        "size",
        "target",
        "taken",
    ) == [(0, 0.0, 0)]
