"""Fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
