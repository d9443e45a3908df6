"""Predefined queries and jobs over a directory of audit tables.

Each public function in these modules takes a SparkSession and the directory, or a ``Dataset``, and
returns a DataFrame. Inputs are never modified: jobs that write use a copy in the scratch directory.

``sql/`` contains equivalent queries in plain SQL for DuckDB, as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gatebook.queries import (
    access,
    capture,
    events,
    examples,
    failures,
    learned,
    live,
    lookups,
    runs,
    upkeep,
)

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return _discover_queries(
        runs, capture, events, upkeep, lookups, access, failures, live, learned
    )


def example_queries() -> dict[str, Query]:
    """Return all queries in a form that needs no extra arguments, using examples where defined."""
    return all_queries() | _discover_queries(examples)


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
