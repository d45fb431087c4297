"""Expose every plan and job as a named query: a function of a SparkSession and an input directory.

The directory stores each table as ``<name>.parquet`` (a file or a directory), so a warehouse root
is a valid input. It is never modified. A query that runs a job creates a fresh warehouse in the
cluster's shared directory and returns the job's output from there.

``sql/<query>.sql`` computes the same result in plain DuckDB SQL, without optimising for scale. It
is the query's concise reference implementation, and the tests check the query against it.
"""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f".{module_info.name}", __name__)
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Load the named SQL file, or return None if it does not exist.

    Each ``{{other}}`` placeholder is expanded recursively to that file's SQL as a subquery.
    """
    file = resources.files(__name__).joinpath("sql", f"{name}.sql")
    if not file.is_file():
        return None
    sql = file.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
