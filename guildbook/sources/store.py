"""Versioned table store: immutable Parquet folders, plus a numbered manifest listing the active ones.

A job writes its output to new folders and then publishes the next manifest with a single rename. Commits are
therefore atomic: readers see all of a job's changes or none, and an interrupted job leaves the store unchanged.

Upserts are merge-on-read: only changed rows are written, and readers take the latest row per key until compaction.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from guildbook.operators.joins import fits_broadcast, union_all
from guildbook.parallelism import run_concurrently
from guildbook.sources import filesystem, layout, tables
from guildbook.sources.json_files import read_json, write_json
from guildbook.sources.tables import Table

# Partition holding upserted rows that supersede earlier rows with the same key.
_CHANGED_PARTITION = "changed"


@dataclass(frozen=True)
class Changes:
    """The changes applied by a single commit.

    ``append`` adds rows and ``replace`` overwrites whole tables. ``upsert`` inserts or updates rows by key; an optional
    ``is_new`` column flags known inserts, which readers then need not merge. ``revise`` overwrites the given partitions
    of an unkeyed table, replacing only what ``Store.read`` returns for them. ``adopt`` replaces a table with folders
    the job has written itself. ``marks`` are small progress markers, committed with the data, that tell a restarted
    job which work is already complete.
    """

    append: dict[Table, DataFrame] = field(default_factory=dict)
    replace: dict[Table, DataFrame] = field(default_factory=dict)
    upsert: dict[Table, DataFrame] = field(default_factory=dict)
    revise: dict[Table, tuple[Collection[str], DataFrame]] = field(default_factory=dict)
    adopt: dict[Table, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(table.key for table in self.revise) or not all(
            table.key for table in self.upsert
        ):
            raise ValueError(
                "A table is changed by rows if it has a key, and by parts only if it has none"
            )

    def __or__(self, other: Changes) -> Changes:
        return Changes(
            *(
                getattr(self, attr.name) | getattr(other, attr.name)
                for attr in fields(self)
            )
        )


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of the stored tables. A table that was never written reads as empty."""

    spark: SparkSession
    path: str
    version: int
    folders: dict[str, list[str]]
    marks: dict[str, Any]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        missing_ok: bool = False,
        imported: Sequence[Table] = tables.STORED_TABLES,
    ) -> Store:
        """Open the latest version of the store at ``path``.

        Without a manifest, a folder holding the ``imported`` tables as ``NAME.parquet`` is treated as version 0.
        If neither exists, raise ``FileNotFoundError``, or return an empty store when ``missing_ok`` is set.
        """
        path = filesystem.qualify_path(spark, path)
        version = _get_latest_version(spark, path)
        if version:
            manifest = json.loads(
                filesystem.read_text(spark, _get_version_file_path(path, version))
            )
            return cls(spark, path, version, manifest["folders"], manifest["marks"])
        existing_tables = [
            table for table in imported if filesystem.exists(spark, table.path_in(path))
        ]
        if not existing_tables and not missing_ok:
            raise FileNotFoundError(f"No store at {path}")
        return cls(
            spark,
            path,
            0,
            {table.name: [table.path_in(".")] for table in existing_tables},
            {},
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``. Imported rows, not yet partitioned, are always included."""
        folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if _may_contain_partitions(folder, partitions)
        ]
        changed_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) == _CHANGED_PARTITION
        ]
        bucketed_folders = [folder for folder in folders if layout.buckets_of(folder)]
        unbucketed_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) != _CHANGED_PARTITION
            and not layout.buckets_of(folder)
        ]

        dfs = [
            layout.read_buckets(self.spark, table.schema, self.locate(folder))
            for folder in bucketed_folders
        ]
        dfs += (
            [self._load(table, unbucketed_folders)]
            if unbucketed_folders or not dfs
            else []
        )
        if changed_folders:
            changed_keys, latest_df = self._changed_rows(table, changed_folders)
            unchanged_dfs = (
                df.join(changed_keys, list(table.key), "left_anti").select(
                    *table.columns
                )
                for df in dfs
            )
            dfs = [*unchanged_dfs, latest_df]
        if (
            bucketed_folders
            and dfs[1:]
            and fits_broadcast(incremental_df := union_all(dfs[1:]))
        ):
            # Repartition small increments to match the buckets, so that the base data still joins without a shuffle.
            # Spark only preserves bucketing through a union if the columns of its first input are re-aliased.
            repartitioned_df = incremental_df.repartition(
                layout.buckets_of(bucketed_folders[0]), layout.BUCKET_COLUMN
            )
            dfs = [dfs[0].toDF(*table.columns), repartitioned_df]
        return union_all(dfs)

    def read_except(self, table: Table, excluded_folders: Collection[str]) -> DataFrame:
        """Read all rows outside the given folders of an earlier version, including rows that were later superseded."""
        return self._load(
            table,
            [
                folder
                for folder in self.folders.get(table.name, [])
                if folder not in excluded_folders
            ],
        )

    def parts(self, table: Table) -> set[str]:
        """Return the table's non-empty partitions."""
        return {
            _parse_partition_value(folder)
            for folder in self.folders.get(table.name, [])
        } - {None, _CHANGED_PARTITION}

    @property
    def members(self) -> DataFrame:
        return self.read(tables.MEMBERS)

    @property
    def skills(self) -> DataFrame:
        return self.read(tables.SKILLS)

    @property
    def links(self) -> DataFrame:
        return self.read(tables.MEMBER_SKILLS)

    @property
    def personas(self) -> DataFrame:
        return self.read(tables.MEMBER_PERSONAS)

    @property
    def live_personas(self) -> DataFrame:
        """The persona rows where ``is_current`` is true or null, read without scanning the superseded partition."""
        live_df = self.read(
            tables.MEMBER_PERSONAS,
            self.parts(tables.MEMBER_PERSONAS) - {tables.SUPERSEDED},
        )
        return live_df.filter("is_current OR is_current IS NULL")

    @property
    def flagged_personas(self) -> DataFrame:
        """The persona rows flagged as current."""
        return self.live_personas.filter("is_current")

    @property
    def runs(self) -> DataFrame:
        return self.read(tables.ENRICHMENT_RUNS)

    @property
    def log(self) -> DataFrame:
        return self.read(tables.PROCESSING_LOG)

    def commit(self, changes: Changes) -> Store:
        """Write the changes and publish them as the next version.

        Raises ``FileExistsError`` and leaves the store unchanged if a concurrent writer committed that version first.
        """
        return replace(self.draft(changes), version=self.version + 1)._publish()

    def draft(self, changes: Changes) -> Store:
        """Write the changes without publishing them. Only the returned store sees them until its next commit."""
        folders = self.folders | {table.name: [] for table in changes.replace}
        folders |= {
            table.name: prewritten_folders
            for table, prewritten_folders in changes.adopt.items()
        }
        outputs = [
            (table, df, False)
            for table, df in (*changes.replace.items(), *changes.append.items())
        ]
        outputs += [(table, df, True) for table, df in changes.upsert.items()]
        for table, (partitions, df) in changes.revise.items():
            folders[table.name] = [
                folder
                for folder in folders.get(table.name, [])
                if not _may_contain_partitions(folder, partitions)
            ]
            outputs.append((table, df, False))
        written_folders = run_concurrently(
            self.spark, *(partial(self._write, *output) for output in outputs)
        )
        for (table, *_), new_folders in zip(outputs, written_folders):
            folders[table.name] = folders.get(table.name, []) + new_folders
        return replace(self, folders=folders, marks=self.marks | changes.marks)

    def copy_to(self, path: str) -> Store:
        """Create a shallow clone of this version at ``path``, sharing the existing immutable data files."""
        folders = {
            table: [self.locate(name) for name in names]
            for table, names in self.folders.items()
        }
        return Store(
            self.spark,
            filesystem.qualify_path(self.spark, path),
            1,
            folders,
            self.marks,
        )._publish()

    def new_folder(self, table: Table) -> str:
        """Return a unique relative folder path for the table's data in the next version."""
        return f"./{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def locate(self, folder: str) -> str:
        """Resolve a store folder to its full path."""
        return self.path + folder[1:] if folder.startswith("./") else folder

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [filesystem.escape_glob(self.locate(folder)) for folder in folders]
        if table.format == "json":
            return read_json(self.spark, paths, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _changed_rows(
        self, table: Table, folders: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the changed keys and the latest row for each key."""
        df = self._load(
            replace(table, columns=table.columns | {"turn": "int"}), folders
        )
        if len(folders) == 1:
            return df.select(*table.key), df.drop("turn")
        recency_rank = row_number().over(
            Window.partitionBy(*table.key).orderBy(desc("turn"))
        )
        return df.select(*table.key), df.withColumn("age", recency_rank).filter(
            "age = 1"
        ).drop("turn", "age")

    def _write(self, table: Table, df: DataFrame, is_upsert: bool) -> list[str]:
        folder = self.new_folder(table)
        partition_expr = table.part
        extra_exprs = []
        if is_upsert:
            extra_exprs.append(f"{len(self.folders.get(table.name, []))} AS turn")
            is_new_expr = "is_new" if "is_new" in df.columns else "false"
            partition_expr = f"if({is_new_expr}, {partition_expr or repr('new')}, '{_CHANGED_PARTITION}')"
        path = self.locate(folder)
        if partition_expr:
            partitioned_df = table.conform(
                df, *extra_exprs, f"{partition_expr} AS part"
            ).hint("rebalance", "part")
            partitioned_df.write.parquet(path, partitionBy="part")
            return [
                f"{folder}/{name}"
                for name in filesystem.list_directory(self.spark, path)
                if name.startswith("part=")
            ]
        df = table.conform(df)
        if table.format == "json":
            write_json(df, path)
        else:
            df.write.parquet(path)
        return [folder]

    def _publish(self) -> Store:
        manifest = json.dumps({"folders": self.folders, "marks": self.marks}, indent=1)
        filesystem.create_file_atomically(
            self.spark,
            _get_version_file_path(self.path, self.version),
            manifest.encode(),
        )
        return self


def _parse_partition_value(folder: str) -> str | None:
    name = folder.rpartition("/")[2]
    return name.removeprefix("part=") if name.startswith("part=") else None


def _may_contain_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return (
        partitions is None
        or _parse_partition_value(folder) in (None, _CHANGED_PARTITION)
        or _parse_partition_value(folder) in partitions
    )


def _get_version_file_path(path: str, version: int) -> str:
    return f"{path}/_versions/{version:08d}.json"


def _get_latest_version(spark: SparkSession, path: str) -> int:
    names = filesystem.list_directory(spark, f"{path}/_versions")
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )
