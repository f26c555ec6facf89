"""Read and write token ids as bit-packed binary files with random access.

A dataset is a directory with one file per shard and a Parquet table ``manifest`` (``shard``, ``file``, ``n_docs``,
``n_tokens``, ``first_token``). The manifest is written last, so its presence marks the dataset as complete. Each file
has the following little-endian layout:

1. blocks of ``block_tokens`` ids (the last may be shorter), packed at the minimum bit width for the vocabulary;
2. the block table: each block's byte offset and CRC-32;
3. the document table: each document's id, a non-null flag for the id, its token offset in the file and its length;
4. the footer: the token and document counts, ``block_tokens``, the bit width and the magic bytes ``GBTOKEN1``.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from guildbook.llm.bit_packing import bits_for, pack_bits, packed_size, unpack_bits
from guildbook.llm.tokenizing import (
    SHARD_BYTES,
    EncodedDocument,
    Vocabulary,
    repartition_by_shard,
    encode_in_shards,
    encoder_for,
    iter_shards,
)
from guildbook.operators.ordering import with_preceding_sums
from guildbook.shipping import ship_library
from guildbook.sources import filesystem
from guildbook.sources.scratch import stage

MAGIC = b"GBTOKEN1"
FOOTER = struct.Struct("<QQIB8s")
BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("crc32", "<u4")])
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("start", "<u8"), ("n_tokens", "<u8")]
)

_MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_DOCUMENTS_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    *,
    block_tokens: int = 1 << 16,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write each document's token ids, followed by the EOS id, in ascending ``doc_id`` order and return the manifest.

    ``output_dir`` must not exist and must be on a filesystem that all executors can access through Arrow. Output is
    deterministic and files are committed by rename, so task retries are safe.

    Null or empty text produces only the EOS id, and long text is never truncated. Null ids sort last, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(output_dir)
        fs.create_dir(path)
        bit_width = bits_for(encoder_for(vocabulary).id_count)
        for shard, documents in iter_shards(batches, vocabulary):
            file_name = f"shard-{shard:06d}.tokens"
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                n_docs, n_tokens = write_token_file(
                    file, documents, bit_width, block_tokens
                )
            fs.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                [[shard], [file_name], [n_docs], [n_tokens]], _MANIFEST_SCHEMA
            )

    files = stage(
        encode_in_shards(docs, vocabulary, shard_bytes).mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
    )
    manifest = with_preceding_sums(
        files.withColumn("dataset", lit(0)),
        "dataset",
        ["shard"],
        first_token="n_tokens",
    )
    return stage(manifest.drop("dataset"), f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""
    ship_library(spark)
    input_dir = filesystem.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(input_dir)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                rows = (
                    (doc_id, entry["first_token"] + start, len(ids), ids.tobytes())
                    for doc_id, start, ids in TokenFile(file)
                )
                for row_batch in batched(rows, _DOCUMENTS_PER_BATCH):
                    yield pa.record_batch(list(zip(*row_batch)), _READ_SCHEMA)

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    return repartition_by_shard(manifest, manifest.count()).mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def write_token_file(
    file: BinaryIO,
    documents: Iterable[EncodedDocument],
    bit_width: int,
    block_tokens: int,
) -> tuple[int, int]:
    """Write one token file, buffering one block and one document at a time. Return the document and token counts."""
    block_table, doc_table, buffer = [], [], []
    n_tokens = 0

    def write_block(ids: np.ndarray) -> None:
        data = pack_bits(ids, bit_width)
        block_table.append((file.tell(), zlib.crc32(data)))
        file.write(data)

    for document in documents:
        doc_table.append(
            (
                document.doc_id or 0,
                document.doc_id is not None,
                n_tokens,
                len(document.ids),
            )
        )
        n_tokens += len(document.ids)
        buffer.append(document.ids)
        if n_full_blocks := n_tokens // block_tokens - len(block_table):
            full_blocks, remainder = np.split(
                np.concatenate(buffer), [n_full_blocks * block_tokens]
            )
            for ids in full_blocks.reshape(n_full_blocks, block_tokens):
                write_block(ids)
            buffer = [remainder]
    if n_tokens % block_tokens:
        write_block(np.concatenate(buffer))
    file.write(np.array(block_table, BLOCK_DTYPE).tobytes())
    file.write(np.array(doc_table, DOCUMENT_DTYPE).tobytes())
    file.write(FOOTER.pack(n_tokens, len(doc_table), block_tokens, bit_width, MAGIC))
    return len(doc_table), n_tokens


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


class TokenFile:
    """Random-access reader for an open token file. Reads blocks on demand and raises ``ValueError`` on corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - FOOTER.size
        if footer_offset < 0 or not (
            footer := self._bytes(footer_offset, FOOTER.size)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        self.n_tokens, n_docs, self.block_tokens, self.bits, _ = FOOTER.unpack(footer)
        doc_table_offset = footer_offset - n_docs * DOCUMENT_DTYPE.itemsize
        block_table_offset = (
            doc_table_offset
            - -(-self.n_tokens // self.block_tokens) * BLOCK_DTYPE.itemsize
        )
        self.blocks = np.frombuffer(
            self._bytes(block_table_offset, doc_table_offset - block_table_offset),
            BLOCK_DTYPE,
        )
        self.documents = np.frombuffer(
            self._bytes(doc_table_offset, footer_offset - doc_table_offset),
            DOCUMENT_DTYPE,
        )
        self._last_block = (-1, np.empty(0, "<u4"))

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, start offset and token ids."""
        for doc_id, has_id, start, n_tokens in self.documents.tolist():
            yield doc_id if has_id else None, start, self.tokens(
                start, start + n_tokens
            )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, with offsets relative to this file."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"The file has {self.n_tokens} tokens, so none from {start} to {stop}"
            )
        block_size = self.block_tokens
        parts = [
            self._block(block_index)[
                max(start - block_index * block_size, 0) : stop
                - block_index * block_size
            ]
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")

    def _block(self, block_index: int) -> np.ndarray:
        if self._last_block[0] != block_index:
            offset, crc32 = self.blocks[block_index].item()
            count = min(
                self.block_tokens, self.n_tokens - block_index * self.block_tokens
            )
            data = self._bytes(offset, packed_size(count, self.bits))
            if zlib.crc32(data) != crc32:
                raise ValueError(f"Block {block_index} is damaged")
            self._last_block = (block_index, unpack_bits(data, self.bits, count))
        return self._last_block[1]

    def _bytes(self, offset: int, count: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(count)
