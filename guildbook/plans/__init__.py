"""Built-in queries: each takes a session and a directory of tables, and runs a job or operator on them.

Parameters and the current time are fixed, so results are reproducible and comparable. Queries that
write use a copy of the store in the shared scratch directory and never modify the input directory.
Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "intake",
    "enrichment",
    "writes",
    "repairs",
    "search",
    "views",
    "reports",
    "skills",
    "learning",
    "streams",
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries by name: the public functions of this package's query modules."""
    return {
        name: member
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
        )
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
