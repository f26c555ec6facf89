"""Distribute this library to executors that do not have it installed."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from guildbook.sources import filesystem
from guildbook.sources.scratch import get_shared_dir

_shipping_lock = Lock()
_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on Python workers, zipping it to the shared directory once per application."""
    application_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if application_id in _shipped_application_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(__package__), __package__)
        path = f"{get_shared_dir(spark)}/{__package__}-{application_id}.zip"
        if not filesystem.exists(spark, path):
            filesystem.create_file_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_application_ids.add(application_id)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
