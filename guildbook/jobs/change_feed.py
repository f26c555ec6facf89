"""Load an upload archive incrementally by day, and publish a change feed for downstream consumers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from guildbook.jobs.runs import enrich_blocks
from guildbook.operators.enrichment import Enricher
from guildbook.operators.member_changes import PROCESSED_FILES, MEMBER_CHANGES
from guildbook.sources.scratch import stage, temporary_scratch
from guildbook.sources.store import Changes, Store
from guildbook.sources.uploads import archive_blocks, read_archive


def load_daily_uploads(
    spark: SparkSession,
    archive_path: str,
    store_path: str,
    enricher: Enricher,
    now: datetime | None = None,
) -> Store:
    """Load a ``csv_uploads`` archive in chronological order, with one run per UTC day.

    A run's rows, change feed entries and processed file ids are committed atomically. A rerun after an interruption
    or after new files arrive therefore processes exactly the files that have not been loaded yet.
    """
    store = Store.open(spark, store_path, missing_ok=True)
    received_date = expr(
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
    )
    unprocessed_files = read_archive(spark, archive_path).join(
        store.read(PROCESSED_FILES), "file_id", "left_anti"
    )
    uploads = stage(
        unprocessed_files.withColumn("load_date", received_date),
        partition_by="load_date",
    )
    for (load_date,) in sorted(uploads.select("load_date").distinct().collect()):
        with temporary_scratch(spark):
            blocks = archive_blocks(uploads.filter(col("load_date") == load_date))
            source_label = f"{archive_path} of {load_date}"
            store = enrich_blocks(
                store, blocks, source_label, enricher, now, feed_date=load_date
            ).store
    return store


def init_feed(store: Store) -> Store:
    """Create an empty change feed if none exists, so consumers can start reading before the first daily load."""
    return (
        store
        if MEMBER_CHANGES.name in store.folders
        else store.commit(Changes(adopt={MEMBER_CHANGES: []}))
    )


def read_feed(store: Store, since: date = date.min) -> DataFrame:
    """Read changes on or after ``since``, pruning earlier partitions.

    Apply them in ``run_id`` order. A ``delete`` has no ``run_id``: it is final and the member's only remaining entry.
    """
    return store.read(
        MEMBER_CHANGES,
        {
            partition
            for partition in store.parts(MEMBER_CHANGES)
            if partition >= since.isoformat()
        },
    )
