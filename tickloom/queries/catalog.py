"""Discovery and lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    activity,
    bars,
    cleaning,
    estimates,
    indicators,
    labels,
    lateness,
    lines,
    markets,
    quotes,
    rollups,
    stored,
    suppliers,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bars,
    labels,
    lateness,
    lines,
    stored,
    rollups,
    activity,
    cleaning,
    suppliers,
    quotes,
    indicators,
    markets,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return discover_queries(*_MODULES)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
