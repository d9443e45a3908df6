"""DuckDB reference SQL for the queries, used to validate the Spark jobs on small datasets.

Each ``<name>.sql`` file defines one result and references input tables and other results by name.
The statements prioritize clarity and correctness over performance.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named result."""
    return with_dependencies(f"SELECT * FROM {name}")


def has_statement(name: str) -> bool:
    """Return whether the result has exact reference SQL. Approximations and models do not."""
    return name in _load_definitions()


def with_dependencies(query: str) -> str:
    """Prefix ``query`` with CTEs for all the results it depends on."""
    dependencies = dict.fromkeys(_resolve_dependencies(query))
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_definitions()[name]})"
        for name in dependencies
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query})"


def _resolve_dependencies(query: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
    direct_deps = [
        name for name in dict.fromkeys(referenced_tables) if name in _load_definitions()
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
    ]


@cache
def _load_definitions() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
