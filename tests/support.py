"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from guildbook.operators.profiles import DICTIONARY_SETTING
from guildbook.sources import tables
from guildbook.sources.store import Store
from guildbook.sources.tables import Table

ALL_TABLES = (*tables.INPUT_TABLES, *tables.STORED_TABLES)

LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    DICTIONARY_SETTING: "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def stop_at_commit(number: int, published: bool = False):
    """Inject a failure at the n-th commit and assert that the wrapped job raises.

    The data files are already written when it fails. The version is published only if `published` is true.
    """
    original_publish = Store._publish
    commit_counter = count(1)

    def publish_or_fail(store: Store) -> Store:
        if next(commit_counter) != number:
            return original_publish(store)
        if published:
            original_publish(store)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Store, "_publish", publish_or_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        jsc.sc().env().blockManager().blockManagerId().host()
    )
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def _get_sql_executions(spark: SparkSession, query: Callable[[], DataFrame]) -> list:
    """Run a query and return the Spark SQL executions it triggers, including intermediate writes."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [recent.apply(index) for index in range(recent.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    query().write.format("noop").mode("overwrite").save()
    return [
        execution
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def get_executed_plans(spark, query, data_dir: str) -> str:
    """Run a query and return the physical plans of all actions it triggers."""
    return "\n".join(
        execution.physicalPlanDescription()
        for execution in _get_sql_executions(spark, lambda: query(spark, data_dir))
    )


def count_rows_read(
    spark: SparkSession, query: Callable[[], DataFrame], table: Table
) -> int:
    """Count the rows a query reads across all scans of a stored table, before any filter or join."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        executions = _get_sql_executions(spark, query)
    for execution_id in (execution.executionId() for execution in executions):
        scans = [
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan")
        ]
        metrics = [
            metric
            for node in scans
            if f"/{table.name}/" in node.desc()
            for metric in as_java(node.metrics())
        ]
        accumulator_ids = {
            metric.accumulatorId()
            for metric in metrics
            if metric.name() == "number of output rows"
        }
        values = (
            as_java(status_store.executionMetrics(execution_id).toList())
            if accumulator_ids
            else []
        )
        total += sum(
            int(pair._2().replace(",", ""))
            for pair in values
            if pair._1() in accumulator_ids
        )
    return total


def count_shuffle_records(spark: SparkSession, query: Callable[[], DataFrame]) -> int:
    """Count the shuffle records written across all exchanges of a query."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in _get_sql_executions(spark, query):
        metrics = as_java(execution.metrics())
        accumulator_ids = {
            metric.accumulatorId()
            for metric in metrics
            if metric.name() == "shuffle records written"
        }
        values = as_java(
            status_store.executionMetrics(execution.executionId()).toList()
        )
        total += sum(
            int(pair._2().replace(",", ""))
            for pair in values
            if pair._1() in accumulator_ids
        )
    return total


def count_rows_written(before: Store, after: Store) -> dict[str, int]:
    """Count the rows per table in files added between two store versions."""
    counts = {}
    for name, folders in after.folders.items():
        added_folders = {*map(after.locate, folders)} - {
            *map(before.locate, before.folders.get(name, []))
        }
        files = (
            file
            for folder in added_folders
            for file in Path(folder.removeprefix("file:")).glob("*.parquet")
        )
        counts[name] = sum(pq.read_metadata(file).num_rows for file in files)
    return {name: row_count for name, row_count in counts.items() if row_count}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_arrow(columns: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, schema: str | Table, rows: Iterable[tuple]
) -> DataFrame:
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(field.split() for field in schema.split(","))
    )
    return spark.createDataFrame(to_arrow(columns, rows))


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables as plain Parquet and return the folder path. Tables with no rows given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow(table.columns, rows_by_table.pop(table.name, [])),
            table.path_in(str(folder)),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: list
) -> list:
    """Apply a column function to each string and return the results in input order."""
    input_df = create_dataframe(
        spark, "place int, text string", enumerate(texts)
    ).repartition(2)
    results = collect_dicts(
        input_df.select("place", function(col("text")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def collect_store_contents(store: Store) -> dict[str, list]:
    return {
        table.name: collect_sorted_tuples(store.read(table))
        for table in tables.STORED_TABLES
    }


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over a folder of plain Parquet tables."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path_in(str(data_dir))}'"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_tuples(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(folder.glob("*.json"))
        for line in part.read_bytes().splitlines()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles within a tolerance."""
    assert [(field.name, _base_type_name(field.type)) for field in actual.schema] == [
        (field.name, _base_type_name(field.type)) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _base_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_base_type_name(data_type.value_type)}"
    return str(data_type).partition("[")[0].partition("<")[0]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-14)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not determine row order."""
    ordered = [*(None if isinstance(value, float) else value for value in row), *row]
    return tuple(
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in ordered
    )
