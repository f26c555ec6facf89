"""Read a table as a stream, and commit each micro-batch to a store exactly once."""

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from guildbook.sources import filesystem
from guildbook.sources.scratch import new_scratch_path, temporary_scratch
from guildbook.sources.store import Changes, Store
from guildbook.sources.tables import Table


def read_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the table's declared schema."""
    filesystem.require_exists(spark, path)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so build a glob that matches only this path.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", filesystem.escape_glob(path)))


def get_last_batch_key(stream_name: str) -> str:
    """Return the ``Store.marks`` key that records a stream's last committed batch."""
    return f"stream:{stream_name}"


def create_store_writer(
    stream_df: DataFrame,
    store_path: str,
    stream_name: str,
    process_batch: Callable[[Store, DataFrame], Changes],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return an unstarted writer that commits the changes ``process_batch`` returns for each micro-batch.

    The batch ID is committed with the data, making writes idempotent. If the job stops before Spark
    checkpoints the batch, the replayed batch is detected and skipped.
    """
    spark = stream_df.sparkSession
    last_batch_key = get_last_batch_key(stream_name)
    checkpoint_path = f"{store_path}/_streams/{stream_name}"

    @temporary_scratch(spark)
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so stateful operators run once per batch, even if the batch is then skipped.
        staging_path = new_scratch_path(spark, stream_name)
        batch_df.write.parquet(staging_path)
        store = Store.open(spark, store_path, missing_ok=True)
        query_id = json.loads(
            filesystem.read_text(spark, f"{checkpoint_path}/metadata")
        )["id"]
        last_query_id, last_batch_id = store.marks.get(last_batch_key, [query_id, -1])
        if last_query_id != query_id:
            raise RuntimeError(
                f"{checkpoint_path} is not the checkpoint from which this store has been fed"
            )
        if batch_id > last_batch_id:
            changes = process_batch(
                store, spark.read.schema(batch_df.schema).parquet(staging_path)
            )
            store.commit(
                changes | Changes(marks={last_batch_key: [query_id, batch_id]})
            )

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    return writer.option("checkpointLocation", checkpoint_path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
