"""Corpus table definitions and shared helpers for document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from guildbook.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key(*extra_cols: str) -> Column:
    """Build a key for joining results back to source rows, even if ``doc_id`` is null or shared by different texts."""
    # Cast to the exact type the key has when read back, so joining on it avoids a second shuffle.
    key = struct(doc_id(), xxhash64(text_or_empty(), *extra_cols)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )
    return key.alias("row_key")


def take_rows(docs: DataFrame, selected_df: DataFrame, key: Column) -> DataFrame:
    """For each ``row_key`` in ``selected_df``, return one full row of ``docs`` with a matching ``key``."""
    keyed_df = docs.select(key, struct("*").alias("row")).dropDuplicates(["row_key"])
    return keyed_df.join(selected_df.select("row_key").hint("merge"), "row_key").select(
        "row.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]
