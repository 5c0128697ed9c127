"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from libgauge.queries import (
    downloads,
    estimates,
    history,
    libraries,
    quality,
    refresh,
    registry,
    steps,
    streams,
    warehouse,
)

QUERY_MODULES = (
    refresh,
    warehouse,
    steps,
    registry,
    downloads,
    history,
    quality,
    libraries,
    streams,
    estimates,
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in discover_queries(module).items()
    }
