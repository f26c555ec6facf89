"""Tests for member erasure and replication of loads and erasures. All members and files are synthetic."""

import json
import pkgutil
from datetime import date
from importlib import import_module

import pytest

import guildbook
from guildbook.jobs import runs
from guildbook.jobs.change_feed import read_feed
from guildbook.jobs.erasure import PII_TABLES, erase_members
from guildbook.jobs.replica import PROFILE_COPIES, sync_replica
from guildbook.operators.places import PLACE_TRIGRAMS
from guildbook.operators.profiles import full_profiles
from guildbook.plans.setting import REFERENCE_TIME
from guildbook.sources import tables
from guildbook.sources.store import Changes, Store
from guildbook.streaming.intake import REJECTED_PROFILES
from tests.support import collect_sorted_tuples


def assert_replica_matches_source(replica: Store, source: Store) -> None:
    assert collect_sorted_tuples(replica.read(PROFILE_COPIES)) == collect_sorted_tuples(
        full_profiles(source), *PROFILE_COPIES.columns
    )


def test_erasure_removes_only_requested_members_from_all_pii_tables(spark, tmp_path):
    def create_member_rows(table: tables.Table):
        raw_name_expr = "elt(int(id), ' ann  LEE', 'bo')"
        overrides = {
            "member_name": (
                raw_name_expr
                if table is REJECTED_PROFILES
                else "elt(int(id), 'Ann Lee', 'Bo')"
            )
        }
        overrides |= {
            "raw_data": f"map('member_name', {raw_name_expr})",
            "load_date": "'2025-06-01'",
        }
        column_exprs = {
            name: overrides.get(name, "id" if dtype == "bigint" else "NULL")
            for name, dtype in table.columns.items()
        }
        return spark.range(1, 3, numPartitions=1).selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )

    path = str(tmp_path / "store")
    seed_changes = Changes(
        append={table: create_member_rows(table) for table in PII_TABLES}
    )
    report_df = erase_members(
        Store.open(spark, path, missing_ok=True).commit(seed_changes),
        ["ANN lee", "ann lee", "N/A"],
        REFERENCE_TIME,
    )
    assert collect_sorted_tuples(report_df, "table_name", "erased_rows") == sorted(
        (table.name, 1) for table in PII_TABLES
    )

    after = Store.open(spark, path)
    for table in PII_TABLES:
        remaining_rows = [
            row
            for row in collect_sorted_tuples(after.read(table))
            if "delete" not in row
        ]
        assert remaining_rows == collect_sorted_tuples(
            table.conform(create_member_rows(table)).offset(1)
        ), table.name
    assert (
        erase_members(after, ["Ann Lee"], REFERENCE_TIME).isEmpty()
        and Store.open(spark, path).version == after.version
    )


def test_all_member_tables_are_registered_as_pii_or_exempt():
    packages = [
        import_module(f"{guildbook.__name__}.{name}")
        for name in ("sources", "operators", "jobs", "streaming")
    ]
    module_names = [
        module.name
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    module_attrs = [
        value for name in module_names for value in vars(import_module(name)).values()
    ]
    member_tables = {
        table
        for table in module_attrs
        if isinstance(table, tables.Table) and "member_" in table.schema
    }
    # The index is rebuilt and the replica syncs from the change feed. The other two, an input and a result, are never stored.
    exempt_names = {
        PLACE_TRIGRAMS.name,
        PROFILE_COPIES.name,
        tables.RAW_PROFILES.name,
        "logged_records",
    }
    assert {
        table.name for table in member_tables.difference(PII_TABLES)
    } == exempt_names
