"""BM25 search with integer scores over a document-sharded inverted index.

``build_index`` builds shards within each input partition, without a shuffle. Shard size is bounded, so even a term that
occurs in every document is spread across all shards. ``search`` joins query terms to the posting lists and sends each
shard's lists, with one block of queries at a time, to a task that finds the top-k documents using range maxima (see
``range_maxima``). Only those candidates are ranked across shards. The result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    translate,
    xxhash64,
)

from guildbook.llm.chunks import iter_chunks
from guildbook.llm.corpus import doc_id, text_or_empty
from guildbook.llm.range_maxima import DOCUMENT_BITS, MAX_DOCUMENTS, PostingLists
from guildbook.operators.joins import skew_aware_join, union_all
from guildbook.operators.ordering import top_per_key
from guildbook.parallelism import ensure_min_partitions, get_target_parallelism
from guildbook.shipping import ship_library
from guildbook.sources.filesystem import escape_glob
from guildbook.sources.scratch import new_scratch_path, stage

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte translation table that lowercases A-Z and maps term separators to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Sentinel term for the row that lists a shard's documents, with their lengths as counts. Real terms are never empty.
_ALL_DOCUMENTS = ""
_POSTINGS_SCHEMA = "shard bigint, term string, n_docs int, n_terms bigint, places binary, counts binary, doc_ids array<bigint>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 in tenths and b in hundredths. Scores are integers, so ties are exact on any machine."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 per cent"
            )

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency, in thousandths, of a term that occurs in ``doc_freq`` documents."""
        return floor(1000 * log(lit(float(2 * n_docs + 2)) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length normalization factor, ``k1 * (1 - b + b * length / mean_length)``, in thousandths."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


@dataclass(frozen=True)
class Index:
    """A persisted index: postings (one row per shard and term), the non-empty document count and total token count."""

    postings: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Index":
        """Load the index that ``build_index`` wrote to ``path``."""
        postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(escape_glob(path))
        totals = (
            postings.filter(col("term") == _ALL_DOCUMENTS)
            .agg(F.sum("n_docs"), F.sum("n_terms"))
            .first()
        )
        return cls(postings, *(total or 0 for total in totals))


def build_index(
    docs: DataFrame, path: str | None = None, *, shard_bytes: int = 1 << 23
) -> Index:
    """Build an inverted index and write it to a new Parquet directory, by default under the shared scratch directory.

    Only A-Z are lowercased. Each shard covers about ``shard_bytes`` of text; shard size does not affect results.

    Null texts and texts without terms are skipped and do not count as documents. Long texts are not truncated. Rows
    with a null or duplicate ``doc_id`` are indexed as separate documents. Other columns are ignored, and empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_number, shard in enumerate(_iter_shards(batches, shard_bytes)):
            yield from _build_postings(
                shard, TaskContext.get().partitionId() << 32 | shard_number
            )

    path = path or new_scratch_path(spark, "index")
    ensure_min_partitions(
        docs.select(doc_id(), text_or_empty().alias("text"))
    ).mapInArrow(index_partition, _POSTINGS_SCHEMA).write.parquet(path)
    return Index.open(spark, path)


def search(
    index: Index,
    queries: DataFrame,
    limit: int = 20,
    scoring: Bm25 = Bm25(),
    *,
    block_terms: int = 100_000,
) -> DataFrame:
    """Find the top ``limit`` documents for each row of ``queries``, which must have ``item_id`` and ``text`` columns.

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Terms are weighted by their frequency in the
    query. Only documents with a positive score are returned; ties are broken by ascending ``doc_id``, nulls last. Any
    number of queries is supported: tasks process them in blocks of about ``block_terms`` terms, which does not affect
    the result.

    Null texts and texts without indexed terms return no results; long texts are not truncated. Duplicate queries are
    evaluated once, while different texts with the same or a null ``item_id`` are ranked separately. Other columns are
    ignored.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    ship_library(queries.sparkSession)
    distinct_queries = queries.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    tokenized_queries = stage(
        distinct_queries.select(
            "item_id",
            monotonically_increasing_id().alias("query"),
            _tokenize().alias("terms"),
        )
    )
    queries_by_term = _group_queries_by_term(
        index, tokenized_queries, scoring, block_terms
    )
    n_docs, n_terms = index.n_docs, index.n_terms

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in groupby(
            _group_by_block_and_shard(batches),
            key=lambda shard: shard["block"][0].as_py(),
        ):
            top_scores: dict[int, np.ndarray] = {}
            for shard in shards:
                yield from _search_shard(
                    shard, top_scores, limit, scoring, n_docs, n_terms
                )

    matched_postings = skew_aware_join(
        index.postings.drop("n_terms"), queries_by_term, "term", spread_by="shard"
    )
    partitioned = matched_postings.repartition(
        get_target_parallelism(index.postings), "block", "shard"
    )
    sorted_postings = partitioned.sortWithinPartitions("block", "shard", "term").drop(
        "term"
    )
    candidates = sorted_postings.mapInArrow(
        search_partition, "query bigint, doc_id bigint, score bigint"
    )
    ranked = top_per_key(
        candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], limit, "rank"
    )
    return ranked.join(tokenized_queries.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _tokenize() -> Column:
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return regexp_extract_all(
        translate("text", uppercase, uppercase.lower()), lit(TERM), 0
    )


def _group_queries_by_term(
    index: Index, queries: DataFrame, scoring: Bm25, block_terms: int
) -> DataFrame:
    """For each query ``block`` and ``term``, collect the queries that use the term and their weights as ``askers``."""
    n_blocks = max(
        1, math.ceil((queries.agg(F.sum(size("terms"))).first()[0] or 0) / block_terms)
    )
    term_counts = stage(
        queries.select("query", explode("terms").alias("term"))
        .groupBy("query", "term")
        .count()
    )
    matched_postings = skew_aware_join(
        index.postings,
        stage(term_counts.select("term").distinct()),
        "term",
        "left_semi",
        spread_by="shard",
    )
    weights = stage(
        matched_postings.groupBy("term").agg(
            scoring.weight(F.sum("n_docs"), index.n_docs).alias("weight")
        )
    )
    by_term = (
        skew_aware_join(
            term_counts, weights.filter("weight > 0"), "term", spread_by="query"
        )
        .groupBy(pmod(xxhash64("query"), lit(n_blocks)).alias("block"), "term")
        .agg(
            collect_list(expr("struct(query, count * weight AS weight)")).alias(
                "askers"
            )
        )
    )
    all_blocks = queries.sparkSession.range(n_blocks, numPartitions=1).toDF("block")
    return stage(
        union_all([by_term, all_blocks.withColumn("term", lit(_ALL_DOCUMENTS))])
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield the input rows as tables of about ``shard_bytes`` bytes and at most ``MAX_DOCUMENTS`` rows."""
    buffer, n_rows, n_bytes = [], 0, 0
    for chunk in iter_chunks(batches, chunk_bytes=shard_bytes // 8):
        for start in range(0, len(chunk), MAX_DOCUMENTS):
            batch = chunk[start : start + MAX_DOCUMENTS]
            if buffer and (
                n_bytes >= shard_bytes or n_rows + len(batch) > MAX_DOCUMENTS
            ):
                yield pa.Table.from_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
            buffer = [*buffer, batch]
            n_rows = n_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_postings(docs: pa.Table, shard_id: int) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for one shard. Documents are sorted by ID so that their position breaks ties."""
    docs = docs.sort_by("doc_id")
    texts = docs["text"].combine_chunks()
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalized], offset=texts.offset
        )
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    if not len(row_indices):
        return

    doc_lengths = np.bincount(row_indices, minlength=len(docs))
    doc_indices = (np.cumsum(doc_lengths > 0) - 1)[row_indices]
    doc_ids = docs["doc_id"].filter(doc_lengths > 0).combine_chunks()
    doc_lengths = doc_lengths[doc_lengths > 0]
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << DOCUMENT_BITS | doc_indices,
        return_counts=True,
    )

    def build_table(
        terms: pa.Array,
        sizes: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
        doc_ids: pa.Array,
    ) -> pa.Table:
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return pa.table(
            {
                "shard": np.full(len(terms), shard_id, np.int64),
                "term": terms.cast(pa.string()),
                "n_docs": sizes.astype(np.int32),
                "n_terms": np.add.reduceat(counts, starts[:-1]),
                "places": _pack_binary(doc_indices.astype("<u2"), starts),
                "counts": _pack_binary(counts.astype("<u4"), starts),
                "doc_ids": doc_ids,
            }
        )

    all_ids = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
    header = build_table(
        pa.array([_ALL_DOCUMENTS]),
        np.array([len(doc_ids)]),
        np.arange(len(doc_ids)),
        doc_lengths,
        all_ids,
    )
    null_ids = pa.nulls(len(encoded.dictionary), all_ids.type)
    term_rows = build_table(
        encoded.dictionary,
        np.bincount(keys >> DOCUMENT_BITS),
        keys % MAX_DOCUMENTS,
        counts,
        null_ids,
    )
    yield from (*header.to_batches(), *term_rows.to_batches(MAX_DOCUMENTS))


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).astype(np.int64)


def _group_by_block_and_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per block and shard. The input batches must be sorted by both columns."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            blocks = batch["block"].to_numpy()
            shards = batch["shard"].to_numpy()
            starts = [0, *np.flatnonzero(np.diff(blocks) | np.diff(shards)) + 1]
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield (blocks[start], shards[start]), batch[start:stop]

    for _, runs in groupby(iter_runs(), key=itemgetter(0)):
        yield pa.Table.from_batches(run for _, run in runs)


def _search_shard(
    shard: pa.Table,
    top_scores: dict[int, np.ndarray],
    limit: int,
    scoring: Bm25,
    n_docs: int,
    n_terms: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top documents for each query that has a term in the shard.

    ``top_scores`` holds each query's best scores from the shards this task has already searched, and is updated in
    place. Documents must reach the current top-k threshold, so pruning tightens with each successive shard.
    """
    header, term_rows = shard[:1], shard[1:]
    if not len(term_rows):
        return
    doc_indices = _unpack_binary(term_rows["places"], "<u2")
    length_norms = scoring.damping(
        _unpack_binary(header["counts"], "<u4"), n_docs, n_terms
    )
    impacts = scoring.impacts(
        _unpack_binary(term_rows["counts"], "<u4"), length_norms[doc_indices]
    )
    postings = PostingLists(term_rows["n_docs"].to_numpy(), doc_indices, impacts)

    queries_by_term = term_rows["askers"].combine_chunks()
    term_indices = pc.list_parent_indices(queries_by_term).to_numpy()
    query_ids, weights = (
        queries_by_term.flatten().field(name).to_numpy() for name in ("query", "weight")
    )
    query_order = np.argsort(query_ids, kind="stable")
    results = []
    for query_indices in np.split(
        query_order, np.flatnonzero(np.diff(query_ids[query_order])) + 1
    ):
        query_id = int(query_ids[query_indices[0]])
        previous_scores = top_scores.get(query_id, impacts[:0])
        min_score = previous_scores[0] if len(previous_scores) == limit else 1
        hits = postings.best_documents(
            term_indices[query_indices], weights[query_indices], limit, min_score
        )
        top_scores[query_id] = np.sort(np.concatenate([previous_scores, hits.scores]))[
            -limit:
        ]
        results.append(
            (np.full(len(hits.places), query_id, np.int64), hits.places, hits.scores)
        )
    query_ids, doc_indices, scores = map(np.concatenate, zip(*results))
    yield pa.record_batch(
        {
            "query": query_ids,
            "doc_id": header["doc_ids"][0].values.take(doc_indices),
            "score": scores,
        }
    )
