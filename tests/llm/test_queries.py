"""Test the built-in corpus queries against reference SQL, check their plans, and run the pipeline end to end."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from guildbook.llm import queries, queries_sql
from guildbook.llm.corpus import BENCHMARK, DOCUMENTS
from guildbook.llm.tokenizing import Vocabulary
from guildbook.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plans,
    simulate_executor_loss,
    collect_dicts,
    collect_sorted_tuples,
)


def get_token_ids_by_document(
    sample_dir: str, vocabulary_name: str
) -> dict[int, np.ndarray]:
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    tokenizer = Tokenizer.from_file(Vocabulary.named(vocabulary_name, 1).path)
    encodings = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    return {
        row["doc_id"]: np.array([*encoding.ids, 1], "<u4")
        for row, encoding in zip(rows, encodings)
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES),
        (queries.benchmark_matches, queries_sql.BENCHMARK_MATCHES),
    ],
    ids=["exact copies", "near copies", "benchmark matches"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, BENCHMARK):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path_in(sample_dir)}'"
            )
        assert_same_rows(
            query(spark, sample_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_token_file_checksums_match_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, token_ids in get_token_ids_by_document(
        sample_dir, queries.FILE_VOCABULARY
    ).items():
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        collect_sorted_tuples(queries.token_file_round_trip(spark, sample_dir))
        == expected
    )


def test_packed_chunk_checksums_match_tokenizer(spark, sample_dir):
    token_ids_by_doc = get_token_ids_by_document(sample_dir, queries.PACKING_VOCABULARY)
    chunks = collect_dicts(queries.packed_pieces(spark, sample_dir))
    assert all(
        zlib.crc32(token_ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]])
        == row["ids_crc32"]
        for row in chunks
    )
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    assert (
        sum(row["length"] for row in chunks)
        == n_tokens
        > 0.98 * 2048 * len({row["sequence_id"] for row in chunks})
    )


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.source_mix, queries.exact_copies]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin",
        get_executed_plans(spark, query, sample_dir),
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.packed_pieces, queries.exact_copies]
)
def test_results_survive_executor_loss(spark, sample_dir, as_if_large, query):
    result_df = query(spark, sample_dir)
    expected = collect_sorted_tuples(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_tuples(result_df) == expected


def test_each_pipeline_stage_produces_expected_output(spark):
    base_text = prose(50, 300)
    variant_rows = [
        (20, base_text),
        (21, base_text.replace(" ", "  ")),
        (22, f"{base_text} The end."),
        (23, base_text.replace(" ", " | ")),
    ]
    clean_rows = [(doc_id, prose(doc_id, 200), "news") for doc_id in range(100, 130)]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *variant_rows, *clean_rows])
    )
    results = [docs_df]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], "")))
    cleaned, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        for df in results[1:5]
    )

    assert all(df.dtypes == docs_df.dtypes for df in results[:5])
    assert cleaned == Counter(
        [7, 7, 7, None, None, 11, 12, 20, 21, 22, *range(100, 130)]
    )
    assert cleaned - exact_deduped == Counter([7, None, 20])
    assert exact_deduped - near_deduped == Counter([12, 22])
    assert mixed.keys() <= near_deduped.keys() and mixed[21] == 3
    first_chunks = collect_sorted_tuples(
        results[5].where("start = 0"), "doc_id", "epoch"
    )
    assert Counter(doc_id for doc_id, _ in first_chunks) == mixed and {
        (21, 0),
        (21, 1),
        (21, 2),
    } < set(first_chunks)


def run_stage(name: str, docs_df):
    return stage(dict(corpus_pipeline.STAGES)[name](docs_df.sparkSession, docs_df, ""))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [0, 1, 2, 3, 4, 10, 11]),
        ("exact_dedup", [0, 2, 4, 8, 9, 10, 11]),
        ("jaccard_join", [0, 2, 4, 5, 6, 7, 8, 9, 10]),
    ],
)
def test_filtering_stage_handles_edge_case_rows(odd_docs, name, kept):
    result_df = run_stage(name, odd_docs)
    assert result_df.dtypes == odd_docs.dtypes
    assert Counter(collect_sorted_tuples(result_df, "doc_id", "source")) == Counter(
        EDGE_CASE_ROWS[index][::2] for index in kept
    )


def test_mixing_stage_handles_edge_case_rows(odd_docs):
    result_df = run_stage("mixing", odd_docs)
    row_counts = Counter(collect_sorted_tuples(result_df, "doc_id", "text", "source"))
    assert result_df.dtypes == odd_docs.dtypes and row_counts.keys() <= set(
        EDGE_CASE_ROWS
    )
    small_source_rows = [row for row in EDGE_CASE_ROWS if row[2] in ("web", None, "É")]
    assert Counter(
        {row: count for row, count in row_counts.items() if row[2] != "books"}
    ) == Counter(small_source_rows * 3)
    assert [row_counts[EDGE_CASE_ROWS[index]] for index in (7, 10, 11)] == [0, 1, 1]


def test_packing_stage_handles_edge_case_rows(odd_docs):
    tokenizer = Tokenizer.from_file(
        Vocabulary.named(queries.PACKING_VOCABULARY, 1).path
    )
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    chunks_df = run_stage("packing", odd_docs)
    assert Counter(
        collect_sorted_tuples(chunks_df.where("start = 0"), "doc_id", "doc_tokens")
    ) == Counter(token_counts)
    assert sum(
        length for (length,) in collect_sorted_tuples(chunks_df, "length")
    ) == sum(n_tokens for _, n_tokens in token_counts)
    assert set(
        collect_sorted_tuples(chunks_df.where("epoch > 0"), "doc_id", "epoch")
    ) == {(7, 1)}


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(DOCUMENTS.path_in(str(tmp_path)))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
