"""Parquet layouts for shuffle-free joins and data skipping.

Tables bucketed by ``member_id`` with the same bucket count are joined and aggregated bucket by bucket. Each file is
sorted by the columns used in range filters, so that Parquet statistics can prune row groups; Bloom filters do the same
for the columns used in point lookups.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

BUCKET_COLUMN = "member_id"
ROWS_PER_ROW_GROUP = 100_000

# Spark treats a table's location as a glob pattern unless this option is false.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: per-file sort order, Bloom filter columns and optional bucket count."""

    order: Sequence[str]
    bloom_filters: Sequence[str] = ()
    buckets: int | None = None
    group_rows: int = ROWS_PER_ROW_GROUP

    @property
    def suffix(self) -> str:
        """The folder name suffix that encodes the bucket count for readers."""
        return f"-in-{self.buckets}-buckets" if self.buckets else ""

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder using this layout."""
        options = {"parquet.block.row.count.limit": self.group_rows}
        for name in self.bloom_filters:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = self.group_rows
            options[f"parquet.bloom.filter.fpp#{name}"] = 0.0001
        if not self.buckets:
            df.orderBy(*self.order).write.options(**options).parquet(path)
            return
        writer = df.repartition(self.buckets, BUCKET_COLUMN).write.bucketBy(
            self.buckets, BUCKET_COLUMN
        )
        with _temporary_external_table(df.sparkSession) as name:
            writer.sortBy(*self.order).saveAsTable(
                name, "parquet", path=path, **options, **{_GLOB_PATHS_OPTION: False}
            )


def buckets_of(folder: str) -> int | None:
    """Parse the bucket count from the layout ``suffix`` in a folder or partition path; return None if unbucketed."""
    match = re.search(r"-in-(\d+)-buckets(/part=[^/]*)?$", folder)
    return int(match[1]) if match else None


@lru_cache(maxsize=16)
def read_buckets(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a folder as a table bucketed by ``BUCKET_COLUMN``. Results are memoized, so the folder must be immutable."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) "
            f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {buckets_of(path)} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files in place.

    A table is needed because Spark stores bucketing metadata only in the catalog.
    """
    table_name = f"spark_catalog.default.guildbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
