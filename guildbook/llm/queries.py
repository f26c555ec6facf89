"""Predefined queries that run a corpus operator with its production settings on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from guildbook.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from guildbook.llm.exact_dedup import find_exact_duplicates
from guildbook.llm.html_extraction import extract_main_text
from guildbook.llm.identifiers import IDENTIFIER_TYPES
from guildbook.llm.jaccard_join import Similarity, find_near_duplicates
from guildbook.llm.lexical_search import Bm25, build_index, search
from guildbook.llm.licenses import scan_licenses, train_license_model
from guildbook.llm.line_quality import evaluate_documents
from guildbook.llm.mixing import assign_cyclic_weights, plan_mix
from guildbook.llm.packing import pack_sequences, explode_pieces
from guildbook.llm.prefix_trie import build_trie, with_end_digests
from guildbook.llm.privacy import GENERALISED, REMOVED, sanitise
from guildbook.llm.quality_classifier import score_quality, train_quality_model
from guildbook.llm.token_files import read_token_files, write_token_files
from guildbook.llm.tokenizing import Vocabulary
from guildbook.llm.tool_calls import Schemas, link_tool_calls, build_transcripts
from guildbook.sources.scratch import new_scratch_path

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, threshold=0.9)
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
FILE_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
# Use weak length normalisation: a matching passage matters about as much in a long document as in a short one.
PASSAGE_SCORING = Bm25(k1_tenths=12, b_percent=25)
QUALITY_THRESHOLD = 0.7


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's redacted PII spans as ``kind:start:end``, without exposing their contents."""
    identifier_kinds = [kind.name for kind in IDENTIFIER_TYPES]

    def filter_spans(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kinds: list[str]) -> list[Column]:
        return [
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}") for name in kinds
        ]

    return sanitise(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *count_spans(identifier_kinds),
        sha2(format_spans(identifier_kinds), 256).alias("base_sha256"),
        format_spans([*identifier_kinds, GENERALISED, REMOVED]).alias("spans"),
        *count_spans([GENERALISED, REMOVED]),
        sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares, with the supporting paragraphs."""
    docs = DOCUMENTS.read(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a corpus-sized data mix, capped at three epochs per source."""
    docs = DOCUMENTS.read(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("row_key")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each conversation as canonical JSON."""
    return checked_transcripts(CONVERSATIONS.read(spark, data_dir), {})


def checked_transcripts(messages: DataFrame, tools: Schemas) -> DataFrame:
    """Serialise each conversation as canonical JSON, with calls to ``tools`` linked, ordered and validated."""
    return build_transcripts(link_tool_calls(messages, tools))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.read(spark, data_dir),
        output_dir,
        Vocabulary.named(FILE_VOCABULARY, END_ID),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_into_pieces(DOCUMENTS.read(spark, data_dir)).drop("ids")


def pack_into_pieces(docs: DataFrame, epoch: Column | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per piece, with its ``ids`` and their checksum."""
    pieces = explode_pieces(
        pack_sequences(docs, Vocabulary.named(PACKING_VOCABULARY, END_ID), epoch=epoch)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "epoch",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and line-cleaning statistics."""
    evaluated_df = evaluate_documents(DOCUMENTS.read(spark, data_dir))
    return evaluated_df.withColumn(
        "clean_chars", length("clean_text").cast("bigint")
    ).drop("clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("row_key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).drop("row_key")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, to check the corpus for benchmark contamination."""
    return search(
        build_index(DOCUMENTS.read(spark, data_dir)),
        BENCHMARK.read(spark, data_dir),
        20,
        PASSAGE_SCORING,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the ids for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored_df = score_quality(
        docs, train_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weakness",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix, how many conversations share it, and the words sharing saves in its subtree."""
    return with_end_digests(build_trie(CONVERSATIONS.read(spark, data_dir)))
