"""Test encoding against the reference tokenizer and verify that token files round-trip exactly."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from guildbook.llm.bit_packing import bits_for, pack_bits, unpack_bits
from guildbook.llm.queries import FILE_VOCABULARY, PACKING_VOCABULARY
from guildbook.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_file,
    write_token_files,
)
from guildbook.llm.tokenizing import EncodedDocument, Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import collect_dicts

TEXT_FRAGMENTS = [
    "It",
    "'s",
    "'",
    "é",
    "e",
    "\u0301",
    "Σ",
    "İ",
    "42",
    "?!",
    "😀",
    "世",
    "<|endoftext|>",
    "\x00",
    "\x1c",
    "\x85",
]
SEPARATORS = [
    ".",
    ".\n",
    "*",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\u2003",
    "\u3000",
    "\ufeff",
]


def assert_matches_tokenizer(vocabulary: Vocabulary, texts: list[str]) -> None:
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for batch in (texts, [""], [" "], texts[::-1]):
        encoded = encoder.encode(pa.array(["skipped", *batch])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in batch
        ]
        assert [
            np.frombuffer(token_ids, encoder.dtype).tolist() for token_ids in encoded
        ] == expected


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr("guildbook.llm.tokenizing._REMEMBERED_WORDS", 2000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS + SEPARATORS, k=rng.randrange(25)))
        for _ in range(4000)
    ]
    assert_matches_tokenizer(Vocabulary.named(name, 1), texts)


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_character_remapping_preserves_token_ids_across_scripts(name):
    vocabulary = Vocabulary.named(name, 1)
    rng = random.Random(2)
    encoder = Encoder(vocabulary)
    assert encoder.by_word and encoder.spelling
    characters = list(map(chr, range(0x600)))
    punctuated_texts = [
        f"{character}. a{character}, {character}a{character}!"
        for character in characters
    ]
    random_texts = [
        "".join(rng.choices(characters + SEPARATORS * 30, k=rng.randrange(30)))
        for _ in range(3000)
    ]
    assert_matches_tokenizer(vocabulary, punctuated_texts + random_texts)


def test_character_remapping_is_disabled_if_added_token_can_occur_inside_word(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.add_tokens(["bbb"])
    (tmp_path / "added.json").write_text(tokenizer.to_str())
    vocabulary = Vocabulary(str(tmp_path / "added.json"), 1)
    assert Encoder(vocabulary).spelling is None
    assert_matches_tokenizer(vocabulary, ["abbba bbb", "ab ba"])


def test_encodes_full_text_if_tokenizer_merges_across_spaces(tmp_path):
    tokenizer = Tokenizer(
        models.BPE(
            {"a": 0, "b": 1, " ": 2, "a ": 3, "a b": 70_000}, [("a", " "), ("a ", "b")]
        )
    )
    (tmp_path / "wide.json").write_text(tokenizer.to_str())
    assert_matches_tokenizer(
        Vocabulary(str(tmp_path / "wide.json"), 1), ["a b", "b a b a"]
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bits_are_packed_contiguously(bits):
    for count in (0, 1, 7, 8, 61):
        values = np.random.default_rng(count).integers(2**bits, size=count)
        packed = pack_bits(values, bits)
        expected_int = sum(
            int(value) << (bits * index) for index, value in enumerate(values)
        )
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == values.tolist()
    assert (bits_for(2**bits), bits_for(2**bits + 1)) == (bits, bits + 1)
    with pytest.raises(ValueError):
        pack_bits(np.array([2**bits]), bits)


def test_random_access_reads_only_required_blocks_and_detects_corruption():
    token_ids, buffer = np.arange(1000), io.BytesIO()
    write_token_file(
        buffer,
        [
            EncodedDocument(0, 5, token_ids[:3]),
            EncodedDocument(0, None, token_ids[3:900]),
            EncodedDocument(0, 6, token_ids[900:]),
        ],
        11,
        50,
    )
    content = bytearray(buffer.getvalue())
    content[0] ^= 1
    corrupted_file = TokenFile(io.BytesIO(content))

    assert [
        (doc_id, start, len(doc_tokens))
        for doc_id, start, doc_tokens in TokenFile(buffer)
    ] == [(5, 0, 3), (None, 3, 897), (6, 900, 100)]
    for start, stop in [(50, 50), (50, 100), (99, 101), (333, 1000)]:
        assert corrupted_file.tokens(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="damaged"):
        corrupted_file.tokens(49, 51)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(io.BytesIO(content[:-1]))


def assert_round_trip(docs_df, rows: list[tuple], output_dir, **options) -> list[dict]:
    vocabulary = Vocabulary.named(FILE_VOCABULARY, 1)
    manifest = collect_dicts(
        write_token_files(docs_df, str(output_dir), vocabulary, **options)
    )
    actual_rows = collect_dicts(
        read_token_files(docs_df.sparkSession, str(output_dir)).orderBy("start")
    )
    encode = Tokenizer.from_file(vocabulary.path).encode

    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text, *_ in rows
    ]
    decoded = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in actual_rows
    ]
    assert sort_rows(decoded) == sort_rows(expected)
    assert [row["doc_id"] for row in actual_rows] == sorted(
        (doc_id for doc_id, _ in expected),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row["start"] for row in actual_rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in actual_rows)]
    )[:-1].tolist()
    return manifest


def test_shards_preserve_order_and_use_16_bits_per_token(spark, as_if_large, tmp_path):
    rows = [
        (doc_id, prose(doc_id, doc_id % 90))
        for doc_id in random.Random(2).sample(range(-500, 10**6), 300)
    ]
    manifest = assert_round_trip(
        documents(spark, rows),
        rows,
        tmp_path / "a folder",
        block_tokens=999,
        shard_bytes=9000,
    )
    total_bytes = sum(
        file.stat().st_size for file in (tmp_path / "a folder").glob("*.tokens")
    )
    assert len(manifest) > 5 and 0 < total_bytes - 2 * sum(
        row["n_tokens"] for row in manifest
    ) < 30 * len(rows)


def test_handles_edge_case_rows(odd_docs, tmp_path):
    assert_round_trip(odd_docs, EDGE_CASE_ROWS, tmp_path / "tokens", shard_bytes=500)


def test_handles_empty_input_and_rejects_overwrite(no_docs, tmp_path):
    assert assert_round_trip(no_docs, [], tmp_path / "tokens") == []
    with pytest.raises(FileExistsError):
        assert_round_trip(no_docs, [], tmp_path / "tokens")


@pytest.mark.parametrize("shared_id", [None, 5])
def test_duplicate_doc_ids_are_distributed_across_shards(
    spark, as_if_large, tmp_path, shared_id
):
    rows = [
        (-1, "first"),
        (2**63 - 1, "last by id"),
        *((shared_id, prose(seed, 30)) for seed in range(200)),
    ]
    output_dir = str(tmp_path / "tokens")
    vocabulary = Vocabulary.named(FILE_VOCABULARY, 1)
    manifest = collect_dicts(
        write_token_files(
            documents(spark, rows), output_dir, vocabulary, shard_bytes=4000
        )
    )
    assert max(shard["n_docs"] for shard in manifest) < 30
    expected_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [
        row["doc_id"]
        for row in collect_dicts(read_token_files(spark, output_dir).orderBy("start"))
    ] == expected_doc_ids
