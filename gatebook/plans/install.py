"""Initialize a store, and reset the results of servers whose tracking is reinstalled."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from gatebook.operators.servers import ON_PREMISES, exclude_platform, filter_by_platform
from gatebook.sources.store import Store
from gatebook.sources.table import Table


def ensure_tables(store: Store) -> None:
    """Create any missing result and cursor tables. Existing ones are left untouched."""
    for table in (store.connections, store.failures, store.cursors):
        table.create()


def adopt(store: Store, **tables: DataFrame) -> None:
    """Import rows from a legacy system into the named tables, which must be missing or empty."""
    targets = store.tables()
    non_empty = [
        name
        for name in tables
        if targets[name].exists() and not targets[name].read().isEmpty()
    ]
    if non_empty:
        raise ValueError(
            f"cannot adopt rows into tables that already hold some: {non_empty}"
        )
    for name, df in tables.items():
        targets[name].replace(df)
    store.lookups.refresh()


def reinstall(store: Store, servers: DataFrame, archive_suffix: str) -> None:
    """Create missing tables, and archive the results of on-premises servers.

    Those servers restart with an empty inventory and log. Other servers' results and all cursors
    are preserved. The archive is written first, so an interrupted call is safe to retry.
    """
    ensure_tables(store)
    for table in (store.connections, store.failures):
        df = table.read()
        archive = get_archive_table(table, archive_suffix)
        to_archive = filter_by_platform(df, servers, ON_PREMISES)
        archive.append(
            to_archive.exceptAll(archive.read()) if archive.exists() else to_archive
        )
        table.replace(exclude_platform(df, servers, ON_PREMISES))
    store.lookups.refresh()


def get_archive_table(table: Table, suffix: str) -> Table:
    """Return the archive table for ``table``, located at ``<path>_<suffix>``."""
    return replace(table, path=f"{table.path}_{suffix}")


def count_live_and_archived(
    tables: Mapping[str, Table], archive_suffix: str
) -> DataFrame:
    """Count the live and archived rows per table and server."""
    tagged_dfs = [
        source.read().select(
            lit(name).alias("table_name"), "server_name", lit(is_live).alias("live")
        )
        for name, table in tables.items()
        for source, is_live in (
            (table, True),
            (get_archive_table(table, archive_suffix), False),
        )
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "server_name")
        .agg(
            count_if("live").alias("live_rows"),
            count_if(~col("live")).alias("archived_rows"),
        )
    )
