"""Tests for the Jaccard similarity join and its helpers against brute-force reference implementations."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from guildbook.llm import jaccard_join
from guildbook.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    routing_keys,
    find_similar_pairs,
)
from guildbook.llm.shingles import mix64, build_shingle_sets
from guildbook.llm.signature_tree import Traversal
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "kept")


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def partition(n_nodes: int, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in range(n_nodes)}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def brute_force_similar_pairs(sets: list[set], threshold: Fraction):
    for left, right in combinations(range(len(sets)), 2):
        if sets[left] and len(sets[left] & sets[right]) >= threshold * len(
            sets[left] | sets[right]
        ):
            yield left, right


def brute_force_deduplicate(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = [get_shingles(row[1], similarity.shingle_words) for row in rows]
    components = partition(len(rows), brute_force_similar_pairs(sets, similarity.ratio))
    ranked = [
        sorted(component, key=lambda node: (rows[node][0] is None, rows[node][0]))
        for component in components
    ]
    return sort_rows(
        (
            rows[node][0],
            len(sets[node]),
            rows[component[0]][0],
            len(component),
            node == component[0],
        )
        for component in ranked
        for node in component
    )


def hashed(numbers) -> np.ndarray:
    return np.sort(mix64(np.array(list(numbers), np.uint64)))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [str(rng.random())] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_overlaps_match_reference(width):
    texts = [
        "",
        "  ",
        "a",
        "A b",
        " a\tB ",
        "a b c",
        "É b c",
        "é b c",
        "a b c a b c a b",
        "c b a\x0b\x0cb c",
        "a\xa0b\x1cc",
    ]
    sets = [
        set(tokens.tolist())
        for tokens in build_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    expected = [get_shingles(text, width) for text in texts]
    assert [[len(a & b) for b in sets] for a in sets] == [
        [len(a & b) for b in expected] for a in expected
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_routing_key(threshold):
    rng = random.Random(2)
    for union_size in range(1, 1200):
        tokens = rng.sample(range(10**9), union_size)
        n_differing = int(union_size * (1 - threshold))
        n_right_only = rng.choice([0, rng.randint(0, n_differing)])
        left = hashed(tokens[n_right_only:])
        right = hashed(tokens[: union_size - n_differing + n_right_only])
        for common in (None, hashed(rng.sample(tokens, rng.randrange(union_size)))):
            assert set(routing_keys(left, threshold, common)) & set(
                routing_keys(right, threshold, common)
            )


def test_traversal_matches_brute_force():
    rng, threshold = random.Random(3), Fraction(3, 4)
    for _ in range(30):
        sets = [
            set(rng.sample(range(14), rng.randint(1, 12)))
            for _ in range(rng.randint(1, 50))
        ]
        members, expected = range(len(sets)), list(
            brute_force_similar_pairs(sets, threshold)
        )
        all_edges, spanning_edges = (
            [
                tuple(sorted(edge[:2]))
                for edge in traversal.links_within(traversal.tree(members))
            ]
            for traversal in (
                Traversal([*map(hashed, sets)], threshold, labels)
                for labels in (None, members)
            )
        )
        components = partition(len(sets), expected)
        assert sorted(all_edges) == expected
        assert partition(len(sets), spanning_edges) == components and len(
            spanning_edges
        ) == len(sets) - len(components)


@pytest.mark.parametrize("own_tokens", [1, 30], ids=["near copies", "a shared passage"])
def test_traverses_highly_overlapping_sets_in_linear_time(own_tokens):
    sets = [
        hashed([*range(100), *range(1000 * i, 1000 * i + own_tokens)])
        for i in range(1, 513)
    ]
    traversal = Traversal(sets, Fraction(9, 10), range(len(sets)))
    assert len(list(traversal.links_within(traversal.tree(range(len(sets)))))) == (
        511 if own_tokens == 1 else 0
    )
    assert traversal.visited < 10 * len(sets)


@pytest.fixture
def traversed(monkeypatch) -> list[int]:
    """Record the input row count of each ``_traverse`` call."""
    original_traverse = jaccard_join._traverse
    row_counts = []

    def traverse_spy(input_df, *args):
        row_counts.append(input_df.count())
        return original_traverse(input_df, *args)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    return row_counts


@pytest.mark.parametrize(
    "similarity, blanks, choices",
    [
        (Similarity(subtree_sets=8), 5, 400),
        (Similarity(3, 0.9, subtree_sets=8), 3, 10**9),
    ],
    ids=["well below the threshold, with recurring values", "just below it"],
)
def test_avoids_all_pairs_comparison_for_templated_texts(
    spark, traversed, similarity, blanks, choices
):
    rng = random.Random(6)
    template = split_words(prose(7, 120))

    def fill_template(n_blanks: int) -> str:
        values = {
            10 + 22 * blank: f"value{rng.randrange(choices)}"
            for blank in range(n_blanks)
        }
        return " ".join(values.get(i, word) for i, word in enumerate(template))

    rows = [(doc_id, fill_template(blanks)) for doc_id in range(1, 700)]
    rows += [
        *((-doc_id, f"{text} Fin.") for doc_id, text in rows[:20]),
        (1000, fill_template(1)),
    ]
    result_df = find_near_duplicates(documents(spark, rows), similarity)
    assert sort_rows(
        collect_sorted_tuples(result_df, *RESULT_COLUMNS)
    ) == brute_force_deduplicate(rows, similarity)
    assert (
        sum(traversed) < 12 * len(rows) < len(rows) ** 2 / similarity.subtree_sets / 7
    )


def test_reverts_split_that_increases_comparisons(spark, monkeypatch):
    def duplicate_tree(members_df, *_):
        return members_df.union(members_df.withColumn("tree", members_df["tree"] + 1))

    monkeypatch.setattr(jaccard_join, "_plant_by_rarity", duplicate_tree)
    dense_tree_df = spark.range(50).selectExpr(
        "7L AS tree", "id AS node", "9L AS n_shingles", "id AS component"
    )
    split_df = jaccard_join._split_dense_trees(
        dense_tree_df, None, Similarity(subtree_sets=4)
    )
    assert collect_sorted_tuples(split_df) == [
        (*member, 0) for member in collect_sorted_tuples(dense_tree_df)
    ]


def test_avoids_all_pairs_comparison_for_shared_passage(spark, traversed):
    rows = [
        (doc_id, f"{prose(0, 150)} {prose(doc_id, 45)}") for doc_id in range(1, 1500)
    ]
    rows += [(-doc_id, f"{text} Fin.") for doc_id, text in rows[:40]]
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(3, 0.9, subtree_sets=4)
    )
    assert sum(traversed) < 5 * len(rows)
    assert collect_sorted_tuples(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(doc_id, -doc_id) for doc_id in range(1, 41)]


def generate_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(4)
    base_text = prose(1, 130)
    edit_chain = [prose(2, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [
        *(apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(110)),
        *edit_chain,
        *[prose(3, 40).upper()] * 30,
        *(
            prose(4, 90) + " " + prose(seed, rng.randrange(12))
            for seed in range(10, 50)
        ),
        *(" ".join(rng.choices("abAB", k=rng.randrange(5))) for _ in range(40)),
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(3, 0.9, subtree_sets=3),
        Similarity(1, 0.5, subtree_shingles=300),
    ],
    ids=["default", "tall trees", "low threshold"],
)
def test_connected_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicate_rows()
    result_df = find_near_duplicates(documents(spark, rows), similarity)
    assert sort_rows(
        collect_sorted_tuples(result_df, *RESULT_COLUMNS)
    ) == brute_force_deduplicate(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_near_duplicate_rows()
    first_id_by_set = {}
    sets = [frozenset(get_shingles(text, 5)) for _, text in rows]
    set_ids = [
        first_id_by_set.setdefault(shingles, doc_id)
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), Similarity(subtree_sets=20)
    )

    assert collect_sorted_tuples(members_df) == [
        (doc_id, set_id) for doc_id, set_id in enumerate(set_ids) if sets[doc_id]
    ]
    assert collect_sorted_tuples(pairs_df) == [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in brute_force_similar_pairs(sets, Fraction(4, 5))
        if (set_ids[left], set_ids[right]) == (left, right)
    ]


def test_edge_case_rows(odd_docs, as_if_large):
    assert sort_rows(
        collect_sorted_tuples(find_near_duplicates(odd_docs), *RESULT_COLUMNS)
    ) == brute_force_deduplicate(EDGE_CASE_ROWS, Similarity())


def test_keeps_one_row_per_component_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = [
        row[:1]
        for row in brute_force_deduplicate(EDGE_CASE_ROWS, Similarity())
        if row[-1]
    ]
    assert sort_rows(collect_sorted_tuples(deduplicated_df, "doc_id")) == sort_rows(
        expected
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty() and all(
        df.isEmpty() for df in find_similar_pairs(no_docs)
    )
