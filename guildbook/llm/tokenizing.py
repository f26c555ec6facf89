"""Tokenize documents and range-partition them into shards ordered by document id."""

import os
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import compress, groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from guildbook.llm.chunks import iter_chunks
from guildbook.llm.corpus import doc_id, text_or_empty
from guildbook.operators.ordering import with_preceding_sums
from guildbook.parallelism import ensure_min_partitions
from guildbook.shipping import ship_library
from guildbook.sources.scratch import stage

SHARD_BYTES = 1 << 23
MAX_SHARDS = 200_000

_SORT_COLUMNS = ("epoch", "unnamed", "place", "content")
_SHARDS_PER_TASK = 4
_REMEMBERED_WORDS = 400_000
_CHUNK_BYTES = 1 << 22

# Latin, Greek and Cyrillic letters that remain a single character after normalisation or lowercasing.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.isalpha()
    and len(letter.lower()) == 1
    and unicodedata.is_normalized("NFKC", letter)
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# UTF-8 byte lookup tables: bytes that always start a non-whitespace character, and selected ASCII punctuation.
_STARTS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file readable from every node, and the EOS id appended to each document."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), end_id
        )


class Encoder:
    """Tokenizer wrapper that caches token ids per word while producing the same ids as encoding the full text.

    Caching is valid only for tokenizers that never merge a word with the following space or punctuation. Normalisation
    and pre-tokenization dominate the cost of a cache miss, so words of plain letters are mapped through a translation
    table and passed directly to the tokenizer's model. Both fast paths are first validated on edge cases and the
    vocabulary's own tokens, and are disabled if they change any id.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_file(vocabulary.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_count = max(vocabulary.end_id, *self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._end = np.array([vocabulary.end_id], self.dtype).tobytes()

        probe_texts = _build_probe_texts(self.tokenizer)
        expected = list(map(self._encode_whole, probe_texts))
        for translation_table in (_build_translation_table(self.tokenizer), None):
            self.spelling = translation_table
            self._recent = {}
            self._older = {}
            self.by_word = self._encode_by_word(pa.array(probe_texts)) == expected
            if self.by_word:
                break

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by the EOS id, serialised as ``dtype`` bytes."""
        encoded = (
            self._encode_by_word(texts)
            if self.by_word
            else map(self._encode_whole, texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    def _encode_whole(self, text: str) -> bytes:
        return array(
            self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words, text_starts = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._recall(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets, ids = _buffers(
            pa.array(ids_per_word, pa.large_binary()).take(dict_encoded.indices)
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(offsets[text_starts].tolist())
        ]

    def _recall(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids, using a two-generation cache that evicts words unused for a full generation."""
        if len(self._recent) > _REMEMBERED_WORDS:
            self._recent, self._older = {}, self._recent
        recent_cache = self._recent
        older_cache = self._older
        translation_table = self.spelling
        tokenize = self.tokenizer.model.tokenize
        typecode = self.dtype.char

        def load_into_cache(word: str) -> bytes:
            ids = older_cache.pop(word, None)
            if ids is None and translation_table and _PLAIN_WORD.fullmatch(word):
                ids = array(
                    typecode,
                    [token.id for token in tokenize(word.translate(translation_table))],
                ).tobytes()
            elif ids is None:
                ids = self._encode_whole(word)
            recent_cache[word] = ids
            return ids

        return [
            load_into_cache(word) if ids is None else ids
            for word, ids in zip(words, map(recent_cache.get, words))
        ]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(vocabulary)


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter, and a word's leading space, to its form after normalisation and pre-tokenization."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def preprocess(text: str) -> str:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    return str.maketrans(
        {letter: preprocess(letter) for letter in _LETTERS}
        | {" ": preprocess(" a").removesuffix(preprocess("a"))}
    )


def _build_probe_texts(tokenizer: Tokenizer) -> list[str]:
    """Build edge-case texts to detect whether per-word encoding or per-letter translation changes the token ids."""
    words = ["It's", "é", "\N{COMBINING ACUTE ACCENT}", "12", "?!", "世界", "Σ"]
    separators = [" ", "  ", "\n ", " \n", "\N{NO-BREAK SPACE} ", ".\n", ",", "&*"]
    letter_probes = [f"{letter}a{letter}. {letter}" for letter in _LETTERS]
    added_token_probes = [
        f"a{token.content}a {token.content}"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    vocab_probes = [
        f"{tokenizer.decode([token], skip_special_tokens=False)}s"
        for token in tokenizer.get_vocab().values()
    ]
    is_split = np.diff(_pretokenize(pa.array(vocab_probes))[1]) > 1
    return [
        *map("".join, product(words, separators, words)),
        *letter_probes,
        *added_token_probes,
        *compress(vocab_probes, is_split),
    ]


@cache
def _build_letter_suffix_mask() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it ends with one of ``_LETTERS``."""
    table = np.zeros((256, 256), bool)
    for letter in _LETTERS:
        table[..., *letter.encode()] = True
    return table


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a ``large_string`` or ``large_binary`` array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy pre-tokens and return them with the index of each text's first pre-token.

    Splits occur before a space followed by a non-whitespace character, between a letter and punctuation, and on both
    sides of a single newline that follows punctuation.
    """
    offsets, data = _buffers(texts.cast(pa.large_string()))
    raw = data.tobytes()
    is_punct, is_visible = (
        np.frombuffer(raw.translate(table.tobytes()), bool)
        for table in (_IS_PUNCTUATION, _STARTS_VISIBLE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_visible[1:]
    punct_offsets = np.flatnonzero(is_punct[1:]) + 1
    is_boundary[
        punct_offsets[
            _build_letter_suffix_mask()[
                data[punct_offsets - 2], data[punct_offsets - 1]
            ]
        ]
    ] = True
    newline_offsets = (
        np.flatnonzero(is_punct[:-2] & (data[1:-1] == 0x0A) & is_visible[2:]) + 1
    )
    is_boundary[newline_offsets] = is_boundary[newline_offsets + 1] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class EncodedDocument(NamedTuple):
    """A document's token ids, including the trailing EOS id."""

    epoch: int
    doc_id: int | None
    ids: np.ndarray


def encode_in_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_bytes: int = SHARD_BYTES,
    epoch: Column | None = None,
) -> DataFrame:
    """Tokenize documents and sort them by ``epoch`` and ``doc_id`` into shards, each within a single partition.

    Each shard holds about ``shard_bytes`` of text, or more if needed to stay within ``MAX_SHARDS``. Boundaries come
    from cumulative byte counts rather than sampling, so sharding is deterministic. One boundary per shard is collected
    to the driver, and the text is shuffled only once, as token ids. Read the result with ``iter_shards``.

    Null ids sort last. Rows with duplicate or null ids are ordered by a hash of their text, which spreads them across
    shards and avoids skew. Only fully identical rows are guaranteed to share a shard.
    """
    ship_library(docs.sparkSession)
    epoch = lit(0) if epoch is None else coalesce(epoch, lit(0))
    keys = (
        epoch.cast("bigint"),
        isnull(doc_id()),
        coalesce(doc_id(), lit(0)),
        xxhash64(text_or_empty()),
    )
    sort_cols = [key.alias(name) for key, name in zip(keys, _SORT_COLUMNS)]
    bounds = _compute_shard_bounds(
        docs.select(*sort_cols, (octet_length(text_or_empty()) + 1).alias("bytes")),
        shard_bytes,
    )
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(bounds)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            sort_keys = zip(*(chunk[name].to_pylist() for name in _SORT_COLUMNS))
            shards = pa.array(
                [
                    bisect_right(broadcast_bounds.value, sort_key)
                    for sort_key in sort_keys
                ],
                pa.int32(),
            )
            ids = pa.array(encoder_for(vocabulary).encode(chunk["text"]), pa.binary())
            yield chunk.select(["epoch", "doc_id", "content"]).append_column(
                "shard", shards
            ).append_column("ids", ids)

    texts_df = ensure_min_partitions(docs).select(
        *sort_cols, doc_id(), text_or_empty().alias("text")
    )
    encoded_df = texts_df.mapInArrow(
        encode_partition,
        "epoch bigint, doc_id bigint, content bigint, shard int, ids binary",
    )
    sharded_df = repartition_by_shard(encoded_df, len(bounds) + 1)
    return sharded_df.sortWithinPartitions(
        "shard", "epoch", asc_nulls_last("doc_id"), "content", "ids"
    ).drop("content")


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by ``shard`` with a few shards per task, or fewer if that would leave cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(1, min(n_shards, parallelism), -(-n_shards // _SHARDS_PER_TASK)), "shard"
    )


def iter_shards(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int, Iterator[EncodedDocument]]]:
    """Yield each shard's id and an iterator over its documents, from one partition of ``encode_in_shards`` output."""
    dtype = encoder_for(vocabulary).dtype
    rows = (row for chunk in iter_chunks(batches, "ids") for row in chunk.to_pylist())
    for shard, group in groupby(rows, key=lambda row: row["shard"]):
        yield shard, (
            EncodedDocument(
                row["epoch"], row["doc_id"], np.frombuffer(row["ids"], dtype)
            )
            for row in group
        )


def _compute_shard_bounds(sizes_df: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return the ``_SORT_COLUMNS`` values at which each shard after the first starts."""
    sizes_df = stage(sizes_df.withColumn("corpus", lit(0)))
    shard_bytes = max(
        shard_bytes, (sizes_df.agg(F.sum("bytes")).first()[0] or 0) // MAX_SHARDS + 1
    )
    offsets_df = with_preceding_sums(sizes_df, "corpus", _SORT_COLUMNS, before="bytes")
    bounds_df = offsets_df.groupBy(expr(f"before DIV {shard_bytes}")).agg(
        F.min(struct(*_SORT_COLUMNS)).alias("first")
    )
    return sorted({tuple(row["first"]) for row in bounds_df.collect()})[1:]
