"""Queries that look up stored rows by login, time range or recency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatebook.operators import previews
from gatebook.plans.incremental import process_failures, process_logins
from gatebook.queries.inputs import create_temp_store
from gatebook.sources.dataset import Dataset, Source
from gatebook.sources.lookups import BY_LOGIN, BY_TIME
from gatebook.sources.store import Store


def lookup_by_login(
    spark: SparkSession, source: Source, login: str, program: str | None = None
) -> DataFrame:
    """Return the inventory and failure rows for a login, optionally filtered by program."""
    data = Dataset.of(spark, source)
    return (data.store or _copy_store_with_lookups(data)).lookups.find(login, program)


def lookup_by_time(
    spark: SparkSession, source: Source, start: datetime, end: datetime
) -> DataFrame:
    """Return the identities first seen and the failures logged within a time range."""
    data = Dataset.of(spark, source)
    return (data.store or _copy_store_with_lookups(data)).lookups.between(start, end)


def lookup_upkeep(spark: SparkSession, source: Source) -> DataFrame:
    """Run both incremental jobs once and return all rows accessible through each lookup."""
    data = Dataset.of(spark, source)
    store = _copy_store_with_lookups(data, cursors=data.cursors)
    for job in (process_logins, process_failures):
        job(data.export, data.catalog, store)
    by_login, by_time = (
        store.lookups.rows(lookup_kind).select(
            lit(lookup_kind).alias("lookup_kind"), "*"
        )
        for lookup_kind in (BY_LOGIN, BY_TIME)
    )
    return by_login.unionByName(by_time)


def recent_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 250 most recently seen inventory rows per server."""
    return previews.recent_connections(Dataset.of(spark, source).connections)


def recent_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 100 most recent failed logins per server."""
    return previews.recent_failures(Dataset.of(spark, source).failures)


def _copy_store_with_lookups(data: Dataset, **extra_tables: DataFrame) -> Store:
    tables = {
        "connections": data.connections,
        "failures": data.failures,
        **extra_tables,
    }
    store = create_temp_store(data.spark, **tables)
    store.lookups.build()
    return store
