"""Test documents and helpers for the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from guildbook.llm.corpus import DOCUMENTS
from tests.support import create_dataframe

# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key verdict kept size weight copies origin draw quality epoch place shard ids digest keys node component "
    "fingerprint identifier normal found spans findings license position n_words json problems _slot _slice _salt "
    "term query block score rank count measures depth prefix step"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words that rarely repeat."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [". ", ". ", ", ", ".\n"]
    words = (
        "".join(rng.choices("aeiouéklmnrst", k=rng.randint(2, 9)))
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).rstrip(" ,.\n") + "."


LONG_TEXT = prose(99, 60_000)

# (doc_id, text, source) rows covering nulls in each column, empty and very long texts, ties, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (7, prose(1, 80), "web"),
    (7, prose(1, 80), "web"),
    (7, prose(2, 50), "web"),
    (None, prose(1, 80), "books"),
    (None, prose(3, 40), None),
    (None, None, None),
    (-5, None, "web"),
    (3, "", "books"),
    (4, " \t\r\n\x0b\x0c", ""),
    (2**62, "ÉÀ 😀 \x00\x01 a\xa0b", "É"),
    (11, LONG_TEXT, "books"),
    (12, LONG_TEXT + " More.", "books"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition ``documents`` DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    full_rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in padded_rows
    ]
    return create_dataframe(spark, DOCUMENTS, full_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns).select(
        "*", create_map(lit("a"), lit(1)).alias("dotted.name")
    )


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
