"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from guildbook.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dir_override: ContextVar[str | None] = ContextVar(
    "temporary_folder", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="guildbook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_scratch_dir(spark: SparkSession) -> str:
    return (
        _scratch_dir_override.get()
        or f"{get_shared_dir(spark)}/guildbook-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit. DataFrames created in the context must not be used afterwards."""
    with filesystem.temporary_folder(spark, _get_scratch_dir(spark)) as temp_dir:
        token = _scratch_dir_override.set(temp_dir)
        try:
            yield
        finally:
            _scratch_dir_override.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, the table supports column pruning and has a known size, which
    downstream joins check before broadcasting it.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "stage")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
