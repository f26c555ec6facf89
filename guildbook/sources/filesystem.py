"""Small-file utilities for any Hadoop-compatible file system (HDFS, object store or local disk)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark readers do not treat ``path`` as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Return the full path of every file at or under ``path``, including hidden files. The listing stays in the JVM.

    Folders are listed breadth-first. Hadoop's ``listFiles`` also fetches each file's owner and permissions, which can
    spawn a process per file on a mounted disk, so it is used only on S3, where it saves a request per folder.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    java = spark._jvm.java
    apache = spark._jvm.org.apache
    commons = apache.commons.collections4

    def to_typed_array(element_type, values):
        array = spark.sparkContext._gateway.new_array(element_type, len(values))
        java.lang.System.arraycopy(values, 0, array, 0, len(values))
        return array

    def invoke_on_each(values, method_name: str):
        return commons.CollectionUtils.collect(
            values, commons.TransformerUtils.invokerTransformer(method_name)
        )

    if fs.getUri().getScheme() == "s3a":
        files = apache.hadoop.util.functional.RemoteIterators.toList(
            fs.listFiles(hadoop_path, True)
        )
    else:
        is_directory = commons.PredicateUtils.invokerPredicate("isDirectory")
        files = java.util.ArrayList()
        statuses = fs.listStatus(hadoop_path)
        while len(statuses):
            entries = java.util.Arrays.asList(
                to_typed_array(java.lang.Object, statuses)
            )
            folders = java.util.ArrayList()
            commons.CollectionUtils.select(entries, is_directory, folders, files)
            statuses = fs.listStatus(
                to_typed_array(
                    apache.hadoop.fs.Path, invoke_on_each(folders, "getPath").toArray()
                )
            )
    file_paths = invoke_on_each(invoke_on_each(files, "getPath"), "toString")
    return DataFrame(
        spark._jsparkSession.createDataset(
            file_paths, apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/temporary-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer has published {path}")
