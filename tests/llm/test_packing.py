"""Tests for sequence packing: splits against quadratic dynamic programming and sequences by exact round trip."""

import random
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from guildbook.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_sequences,
    explode_pieces,
)
from guildbook.llm.queries import PACKING_VOCABULARY
from guildbook.llm.tokenizing import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import collect_dicts


def vocabulary() -> Vocabulary:
    return Vocabulary.named(PACKING_VOCABULARY, 1)


def test_splits_minimize_cost():
    rng = random.Random(1)
    for _ in range(300):
        max_length = rng.randint(5, 30)
        positions = list(
            accumulate((rng.randint(1, 5) for _ in range(rng.randrange(40))), initial=0)
        )
        penalties = {position: rng.choice([0, 2, 9, 40]) for position in positions}
        min_cost = {0: 0}
        for stop in positions[1:]:
            costs = (
                cost + max_length - (stop - start)
                for start, cost in min_cost.items()
                if stop - start <= max_length
            )
            min_cost[stop] = min(costs) + penalties[stop]

        splits = find_optimal_splits(positions, list(penalties.values()), max_length)
        assert (splits[0], splits[-1]) == (0, positions[-1]) and all(
            0 < b - a <= max_length for a, b in pairwise(splits)
        )
        assert (
            sum(
                max_length - (stop - start) + penalties[stop]
                for start, stop in pairwise(splits)
            )
            == min_cost[positions[-1]]
        )


def unpack_and_validate(sequences_df, rows: list[tuple], max_length: int) -> list[dict]:
    """Return the pieces in order, asserting that they are contiguous in each sequence and reconstruct the documents."""
    pieces = collect_dicts(
        explode_pieces(sequences_df).orderBy("sequence_id", "offset")
    )
    sequence_lengths, rebuilt_docs = {}, []
    for piece in pieces:
        if piece["start"] == 0:
            rebuilt_docs.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        assert (
            piece["offset"] == sequence_lengths.get(piece["sequence_id"], 0)
            and piece["length"] > 0
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + piece["length"]

    encode = Tokenizer.from_file(vocabulary().path).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(rebuilt_docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert max(sequence_lengths.values()) <= max_length
    return pieces


def test_preserves_document_order_and_splits_at_sentence_boundaries(spark, as_if_large):
    rows = [
        (doc_id, prose(doc_id, doc_id % 700))
        for doc_id in random.Random(2).sample(range(10**6), 300)
    ]
    sequences_df = pack_sequences(
        documents(spark, rows),
        vocabulary(),
        epoch=col("doc_id") % 2,
        shard_bytes=400_000,
    )
    pieces = unpack_and_validate(sequences_df, rows, 2048)

    order = [(piece["epoch"], piece["doc_id"]) for piece in pieces]
    assert order == sorted(order) and order[-1][0] == 1
    assert sum(piece["length"] for piece in pieces) > 0.97 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    decode = Tokenizer.from_file(vocabulary().path).decode
    split_pieces = [
        piece
        for piece in pieces
        if piece["start"] + piece["length"] < piece["doc_tokens"]
    ]
    assert (
        sum(
            decode(np.frombuffer(piece["ids"], "<u4")[-1:]) in ".\n"
            for piece in split_pieces
        )
        > 0.9 * len(split_pieces)
        > 50
    )


def test_packs_text_without_sentence_boundaries_into_short_sequences(spark):
    rows = [(doc_id, "la " * (doc_id * 37)) for doc_id in range(30)]
    sequences_df = pack_sequences(
        documents(spark, rows),
        vocabulary(),
        PackingConfig(length=9, pad_id=7, stride=4, horizon=5000),
    )
    unpack_and_validate(sequences_df, rows, 9)
    padding = {
        (row["n_tokens"], *np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :])
        for row in collect_dicts(sequences_df)
    }
    assert {(9,), (8,), (7, 7, 7)} <= padding and all(
        len(pad_ids) in (0, 9 - n_tokens) for n_tokens, *pad_ids in padding
    )


def test_edge_case_rows(odd_docs):
    assert (
        unpack_and_validate(
            pack_sequences(odd_docs, vocabulary(), shard_bytes=500),
            EDGE_CASE_ROWS,
            2048,
        )[-1]["doc_id"]
        is None
    )


def test_empty_input(no_docs):
    assert explode_pieces(pack_sequences(no_docs, vocabulary())).isEmpty()
