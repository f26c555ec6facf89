"""Pack documents in order into training sequences, choosing the split points by dynamic programming.

The cost of a split is the padding it requires plus a truncation penalty: zero between documents, low between
sentences, and higher mid-sentence. The minimum cost at a split point depends on the minimum cost over all split points
at most one sequence length earlier. A monotonic queue gives this sliding-window minimum in amortised constant time, so
a shard is split optimally in one pass.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.llm.tokenizing import (
    SHARD_BYTES,
    EncodedDocument,
    Vocabulary,
    encode_in_shards,
    encoder_for,
    iter_shards,
)

# Matches the decoded text of a token that ends a sentence or a line.
SENTENCE_END = re.compile(r"""([.!?…。！？]["')\]”’»]*|\n)\s*(</w>)?\Z""")

_PIECE_TYPE = pa.struct(
    {
        name: pa.int64()
        for name in ("doc_id", "start", "length", "doc_tokens", "offset", "epoch")
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``length`` tokens. Penalties are measured in padding tokens.

    Shorter sequences are padded with ``pad_id``, unless their length is a power of two and they can be batched as is.
    Mid-sentence splits are allowed every ``stride`` tokens, so text without punctuation can still be packed.
    Splits are optimised over chunks of whole documents totalling about ``horizon`` tokens, which bounds task memory.
    """

    length: int = 2048
    pad_id: int = 0
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    stride: int = 64
    horizon: int = 1 << 22

    def __post_init__(self):
        if not 1 <= self.stride <= self.length:
            raise ValueError("stride must lie from 1 to length")

    def padded(self, token_ids: np.ndarray) -> bytes:
        """Pad a sequence's token ids and serialise them as little-endian 32-bit integers."""
        padded_ids = np.full(
            len(token_ids) if len(token_ids).bit_count() == 1 else self.length,
            self.pad_id,
            "<u4",
        )
        padded_ids[: len(token_ids)] = token_ids
        return padded_ids.tobytes()


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    *,
    epoch: Column | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` before padding, the padded ``ids``, and ``pieces``.

    Documents are ordered by ``epoch``, if given, then by ``doc_id``, and each ends with the EOS token. Sequence ids
    increase in that order, with gaps between shards. A piece is the slice of a document within one sequence:
    ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``offset`` in the sequence, and ``epoch``.

    Null or empty text produces only the EOS token, and long text spans multiple sequences; no tokens are dropped. Null
    ids sort last, and duplicate rows are each packed. Other columns are ignored, and empty input returns no rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in iter_shards(batches, vocabulary):
            next_id = shard << 32
            for chunk in _chunk_documents(documents, config.horizon):
                token_ids = np.concatenate([document.ids for document in chunk])
                doc_offsets = np.cumsum([0, *(len(document.ids) for document in chunk)])
                positions, penalties = find_candidate_splits(
                    _sentence_end_mask(vocabulary)[token_ids], doc_offsets, config
                )
                splits = np.array(
                    find_optimal_splits(
                        positions.tolist(), penalties.tolist(), config.length
                    )
                )
                for batch_start in range(0, len(splits) - 1, _SEQUENCES_PER_BATCH):
                    batch_splits = splits[batch_start:][: _SEQUENCES_PER_BATCH + 1]
                    sequence_ids = (
                        next_id + batch_start + np.arange(len(batch_splits) - 1)
                    )
                    padded = [
                        config.padded(token_ids[start:stop])
                        for start, stop in pairwise(batch_splits)
                    ]
                    yield pa.record_batch(
                        [
                            sequence_ids,
                            np.diff(batch_splits),
                            padded,
                            _build_pieces(chunk, doc_offsets, batch_splits),
                        ],
                        _SEQUENCE_SCHEMA,
                    )
                next_id += len(splits) - 1

    return encode_in_shards(docs, vocabulary, shard_bytes, epoch).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""

    def with_ids(piece: Column) -> Column:
        first_byte = (4 * piece["offset"] + 1).cast("int")
        n_bytes = (4 * piece["length"]).cast("int")
        return piece.withField("ids", substring("ids", first_byte, n_bytes))

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))


def find_candidate_splits(
    is_sentence_end: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions, from 0 to the token count, and their penalties.

    ``doc_offsets`` holds the document boundaries.
    """
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = config.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    for index in np.flatnonzero(np.diff(boundaries) > config.stride).tolist():
        penalties[
            boundaries[index] + config.stride : boundaries[index + 1] : config.stride
        ] = config.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the splits, at most ``max_length`` apart, that minimise padding plus penalties.

    The first and last positions are always included. All paths to a position cover the same tokens, so costing each
    sequence at its full length gives the same ranking as costing its padding. The monotonic queue holds the splits in
    the window that are cheaper than every later one, in ascending order of cost.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > max_length:
            queue.popleft()
        min_cost, _, best_index = queue[0]
        cost = min_cost + max_length + penalties[index]
        predecessors.append(best_index)
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


@lru_cache(maxsize=1)
def _sentence_end_mask(vocabulary: Vocabulary) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a sentence."""
    encoder = encoder_for(vocabulary)
    texts = (
        encoder.tokenizer.decode([token_id]) for token_id in range(encoder.id_count)
    )
    return np.array([SENTENCE_END.search(text) is not None for text in texts])


def _chunk_documents(
    documents: Iterator[EncodedDocument], target_tokens: int
) -> Iterator[list[EncodedDocument]]:
    chunk, n_tokens = [], 0
    for document in documents:
        chunk.append(document)
        n_tokens += len(document.ids)
        if n_tokens >= target_tokens:
            yield chunk
            chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _build_pieces(
    documents: list[EncodedDocument], doc_offsets: np.ndarray, splits: np.ndarray
) -> pa.ListArray:
    """Build the list of pieces between consecutive ``splits``. A piece starts at every split and document boundary."""
    boundaries = np.union1d(
        splits, doc_offsets[(splits[0] < doc_offsets) & (doc_offsets < splits[-1])]
    )
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    columns = {
        "doc_id": [documents[index].doc_id for index in doc_indices],
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": doc_offsets[doc_indices + 1] - doc_offsets[doc_indices],
        "offset": starts - splits[np.searchsorted(splits, starts, side="right") - 1],
        "epoch": [documents[index].epoch for index in doc_indices],
    }
    pieces = pa.StructArray.from_arrays(
        [pa.array(columns[name], pa.int64()) for name in _PIECE_TYPE.names],
        _PIECE_TYPE.names,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, splits).astype(np.int32), pieces
    )
