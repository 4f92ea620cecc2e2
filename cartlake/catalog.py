"""Registry of built-in queries: the public functions in each package's ``queries`` module.

Each query takes a Spark session and a data directory (see ``cartlake.sources.inputs``) and returns
a DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "analytics",
    "functions",
    "incremental",
    "jobs",
    "models",
    "operators",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"cartlake.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
