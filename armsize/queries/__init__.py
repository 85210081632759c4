"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries only define settings and delegate to the operators and jobs, so they also serve as usage
examples. Each module has a companion ``_sql`` module with a row-level reference implementation in
DuckDB SQL that omits the optimizations needed at scale.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries in this package, keyed by function name."""
    modules = [
        import_module(info.name) for info in iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
