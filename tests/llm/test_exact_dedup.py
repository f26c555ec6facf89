"""Test exact deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from guildbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, split_words
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return sort_rows(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"fan_in": 2, "run_length": 20},
        {"fan_in": 3, "run_length": 7, "digest": length},
    ],
    ids=["default", "binomial", "colliding digests"],
)
def test_finds_duplicates_regardless_of_merge_tree_shape(spark, as_if_large, options):
    rng = random.Random(1)
    texts = [
        (
            "".join(rng.choices("ab \n\t\xa0", k=rng.randrange(6)))
            if doc_id % 3
            else "a third"
        )
        for doc_id in range(900)
    ]
    rows = list(enumerate(texts))
    assert sort_rows(
        collect_sorted_tuples(
            find_exact_duplicates(documents(spark, rows), **options), *RESULT_COLUMNS
        )
    ) == brute_force_deduplicate(rows)


def test_deduplicates_edge_case_rows(odd_docs):
    expected = brute_force_deduplicate(EDGE_CASE_ROWS)
    assert (
        sort_rows(
            collect_sorted_tuples(find_exact_duplicates(odd_docs), *RESULT_COLUMNS)
        )
        == expected
    )
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sort_rows(collect_sorted_tuples(deduplicated_df, "doc_id")) == sort_rows(
        row[:1] for row in expected if row[3]
    )


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
