"""Discover the named queries and their reference SQL.

Each package's `queries` module exposes functions that take `(spark, archive)`. If a query can be
expressed in SQL, `sql/<name>.sql` next to that module holds a DuckDB reference implementation,
written for simplicity rather than scale. The tests check each query against its reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "dimensions",
    "revisions",
    "reports",
    "audit",
    "learning",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [import_module(f"quarterbook.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def result_sql(query: Query) -> str | None:
    """Return the query's reference SQL statement over the archive tables, or None if absent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not (sql_file and sql_file.is_file()):
        return None
    common_sql = (resources.files("quarterbook") / "common.sql").read_text("utf-8")
    return f"{common_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
