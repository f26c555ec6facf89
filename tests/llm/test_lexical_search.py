"""Tests for BM25 search against exhaustive scoring in plain Python. All texts are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildbook.llm.lexical_search import TERM, Bm25, Index, build_index, search
from guildbook.llm.range_maxima import MAX_DOCUMENTS, PostingLists
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_tuples

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM, (text or "").translate(_LOWER)))


def brute_force_bm25(
    docs: list[tuple], queries: list[tuple], limit: int, k1: int = 12, b: int = 75
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, terms) for doc_id, text, *_ in docs if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)
    n_docs = len(doc_term_counts)
    n_terms = sum(terms.total() for _, terms in doc_term_counts)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = k1 * (100 - b + b * doc_terms.total() * n_docs // n_terms)
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    results = []
    for item_id, text in set(queries):
        query_terms = count_terms(text)
        hits = [
            (doc_id, doc_score)
            for doc_id, terms in doc_term_counts
            if (doc_score := score(query_terms, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:limit], 1)]
    return sort_rows(results)


def found(index: Index, queries: list[tuple], *args, **kwargs) -> list[tuple]:
    queries_df = with_conflicting_columns(
        create_dataframe(
            index.postings.sparkSession, "item_id bigint, text string", queries
        )
    )
    return sort_rows(collect_sorted_tuples(search(index, queries_df, *args, **kwargs)))


def build_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from an impact matrix with one row per term and one column per document."""
    return PostingLists(
        np.count_nonzero(impacts, axis=1), np.nonzero(impacts)[1], impacts[impacts > 0]
    )


def test_sparse_table_returns_maximum_of_every_range():
    impacts = np.random.default_rng(0).integers(1, 50, (2, 37))
    starts, stops = np.triu_indices(38)
    maxima, positions = build_posting_lists(impacts).maxima(37 + starts, 37 + stops)
    assert maxima.tolist() == [
        impacts[1, start:stop].max(initial=0) for start, stop in zip(starts, stops)
    ]
    nonempty_ranges = list(zip(starts[stops > starts], stops[stops > starts]))
    assert positions[stops > starts].tolist() == [
        start + impacts[1, start:stop].argmax() for start, stop in nonempty_ranges
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 900),
    st.integers(1, 12),
    st.sampled_from([2, 10**6]),
    st.integers(1, 9),
)
def test_best_first_search_matches_exhaustive_scoring(
    seed, n_docs, limit, max_impact, min_score
):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, max_impact + 1, (8, n_docs)) * (
        rng.random((8, n_docs)) < rng.random((8, 1)) ** 2
    )
    term_ids = np.flatnonzero(np.append(True, rng.random(7) < 0.6))
    weights = rng.integers(1, 4, len(term_ids))
    scores = weights @ impacts[term_ids]
    top_docs = [
        i for i in np.argsort(-scores, kind="stable")[:limit] if scores[i] >= min_score
    ]
    hits = build_posting_lists(impacts).best_documents(
        term_ids, weights, limit, min_score
    )
    assert (hits.places.tolist(), hits.scores.tolist()) == (
        top_docs,
        scores[top_docs].tolist(),
    )


@pytest.mark.parametrize(
    "common_impacts", [1, 10**6], ids=["all tied", "all different"]
)
def test_score_bounds_prune_most_documents(common_impacts):
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, common_impacts + 1, (2, MAX_DOCUMENTS))
    impacts[1] *= rng.random(MAX_DOCUMENTS) < 0.002
    hits = build_posting_lists(impacts).best_documents(
        np.arange(2), np.array([100, 6000]), 10
    )
    assert len(hits.places) == 10 and hits.scored < MAX_DOCUMENTS / 50


def test_search_terminates_early_on_shard_of_duplicates():
    hits = build_posting_lists(np.full((3, MAX_DOCUMENTS), 7)).best_documents(
        np.arange(3), np.array([1, 2, 3]), 10
    )
    assert hits.places.tolist() == list(range(10)) and hits.scored < 50


def test_results_do_not_depend_on_shards_or_blocks(spark, as_if_large):
    rng = random.Random(2)
    words = [f"W{rank}" for rank in range(300)]

    def generate_text(length: int) -> str:
        return " ".join(
            rng.choices(words, [1 / rank for rank in range(1, 301)], k=length)
        )

    duplicate_text = generate_text(30)
    docs = [
        (
            doc_id,
            duplicate_text if doc_id % 3 == 0 else generate_text(rng.randint(1, 120)),
        )
        for doc_id in rng.sample(range(-99, 9999), 600)
    ]
    queries = [
        *(
            (item_id, generate_text(rng.randint(1, 25)).lower())
            for item_id in range(30)
        ),
        (30, duplicate_text),
    ]
    index = build_index(documents(spark, docs), shard_bytes=4000)
    assert index.postings.select("shard").distinct().count() > 20
    assert found(index, queries, 7, block_terms=60) == brute_force_bm25(
        docs, queries, 7
    )
    assert found(index, queries, 700, Bm25(0, 100)) == brute_force_bm25(
        docs, queries, 700, 0, 100
    )


def test_case_folding_and_term_delimiters_are_ascii_only(spark):
    docs = [
        (1, "Straße_KELVIN’s"),
        (2, "STRASSE Kelvin"),
        (3, "É a\xa0b"),
        (4, "é a b"),
        (5, "x"),
    ]
    queries = list(enumerate(["kelvin’s", "kelvin", "KELVIN", "É", "a\xa0b", "b"]))
    hits = [
        (item_id, doc_id)
        for item_id, _, doc_id, _ in found(build_index(documents(spark, docs)), queries)
    ]
    assert hits == [(0, 1), (2, 2), (3, 3), (4, 3), (5, 4)]


def test_term_in_every_document_yields_no_hits_or_oversized_shards(spark):
    docs_df = spark.range(MAX_DOCUMENTS * 9, numPartitions=8).selectExpr(
        "id AS doc_id", "if(id = 5, 'a b', 'a') AS text"
    )
    index = build_index(docs_df)
    assert index.postings.agg({"n_docs": "max"}).first()[0] <= MAX_DOCUMENTS
    assert [hit[:3] for hit in found(index, [(1, "a"), (2, "a b")])] == [(2, 1, 5)]


def test_edge_case_rows_in_reopened_index(spark, odd_docs, tmp_path):
    build_index(odd_docs, str(tmp_path / "index [1]"))
    queries = [
        *[(1, prose(1, 80))] * 2,
        (1, prose(2, 9)),
        (None, "ÉÀ 😀"),
        (2, None),
        (3, ""),
        (4, LONG_TEXT),
    ]
    assert found(
        Index.open(spark, str(tmp_path / "index [1]")), queries, 4
    ) == brute_force_bm25(EDGE_CASE_ROWS, queries, 4)


def test_returns_no_hits_without_documents_terms_or_queries(spark, no_docs, odd_docs):
    assert found(build_index(no_docs), [(1, "a")]) == []
    assert (
        found(
            build_index(documents(spark, [(1, None), (2, ""), (3, "?!")])), [(1, "a")]
        )
        == []
    )
    assert found(build_index(odd_docs), []) == []
