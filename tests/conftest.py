"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from guildbook import build_session
from guildbook.jobs import upkeep
from guildbook.sources.store import Store
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_CLUSTER_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def compacted(spark, large_dir, tmp_path_factory) -> Store:
    """Return the large dataset compacted into many small row groups. Tests that write must use a copy."""
    store_copy = Store.open(spark, large_dir).copy_to(
        str(tmp_path_factory.mktemp("compacted") / "it's [a] store")
    )
    return upkeep.compact(store_copy, buckets=4, group_rows=200)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so small inputs use the same code paths as large ones."""
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        yield
