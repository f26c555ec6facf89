"""Build packed training sequences from raw documents: clean, deduplicate (exact and near), mix sources, and pack.

Each stage takes a session, the previous stage's output, and the table directory. Its result is written to shared
storage and read back, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from guildbook.llm.corpus import DOCUMENTS, row_key
from guildbook.llm.exact_dedup import drop_exact_duplicates
from guildbook.llm.jaccard_join import Similarity, drop_near_duplicates
from guildbook.llm.line_quality import clean_documents
from guildbook.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from guildbook.llm.queries import SOURCE_WEIGHTS, pack_into_pieces
from guildbook.sources.scratch import new_scratch_path, stage, temporary_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that are too short, too repetitive or mostly low-quality lines.

    Null and empty texts are dropped, and long texts are evaluated in full. Rows are evaluated independently, so null
    ids, null sources and duplicate rows are kept. Extra columns pass through. Empty input returns no rows.
    """
    return clean_documents(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are all duplicates of each other, as are repeated rows; null ids sort last. Long
    texts are compared in full. Extra columns pass through. Empty input returns no rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Null, empty and blank texts match nothing and are all kept. Duplicate rows match, and null ids sort last. Long
    texts are compared in full. Extra columns pass through. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target weight.

    Null is treated as its own source. Null and empty texts have no words and are included only in full epochs; long
    texts are never truncated. Rows with a null or duplicate id count as separate documents. Extra columns pass through.
    Empty input returns no rows.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences epoch by epoch, to keep repeats of a document far apart.

    A null or empty text produces only its end token, and a long text spans as many sequences as needed. The n-th
    repeat of a row goes into epoch n; null ids get no special handling. Extra columns are ignored. Empty input
    returns no rows.
    """
    repeat_index = (
        row_number().over(Window.partitionBy(row_key()).orderBy("doc_id")) - 1
    )
    return pack_into_pieces(docs, epoch=repeat_index)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the packed sequence segments with their ids."""
    df = DOCUMENTS.read(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with temporary_scratch(spark):
            df = stage(stage_fn(spark, df, sf_dir), path)
    return df
