"""Predefined queries that run each job and analysis against a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output run in a
new scratch directory and return that output. Where a result can be expressed in SQL, the matching
``*_sql`` module provides a DuckDB reference query as an independent test.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingestion",
    "loading",
    "catalog",
    "prices",
    "orders",
    "charts",
    "reports",
    "models",
    "monitoring",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions of the ``AREAS`` modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }
