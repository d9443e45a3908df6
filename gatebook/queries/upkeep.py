"""Queries for individual update steps, maintenance and audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.distributed.workspace import checkpoint
from gatebook.operators import inventory, inventory_steps
from gatebook.plans import maintenance
from gatebook.queries.inputs import (
    create_temp_store,
    load_logins_with_duplicates,
    staged_logins,
)
from gatebook.sources.dataset import Dataset, Source


def inventory_touch(spark: SparkSession, source: Source) -> DataFrame:
    """Update ``last_seen`` for stored identities that logged in again on a later day."""
    data = Dataset.of(spark, source)
    table = create_temp_store(spark, connections=data.connections).connections
    updated_connections = checkpoint(
        inventory_steps.update_last_seen(
            table.read(), load_logins_with_duplicates(data)
        )
    )
    table.replace(updated_connections)
    return updated_connections


def inventory_insert_new(spark: SparkSession, source: Source) -> DataFrame:
    """Append staged logins for identities not yet in the inventory, and return the new rows."""
    data = Dataset.of(spark, source)
    table = create_temp_store(spark, connections=data.connections).connections
    new_connections = inventory_steps.build_new_connections(
        staged_logins(data), table.read()
    )
    return table.read_commit(table.append(new_connections))


def inventory_compact(spark: SparkSession, source: Source) -> DataFrame:
    """Merge duplicate identities inserted by earlier runs."""
    store = create_temp_store(spark, connections=Dataset.of(spark, source).connections)
    return maintenance.compact_connections(store)


def apply_database_renames(spark: SparkSession, source: Source) -> DataFrame:
    """Apply database renames to the inventory, preserving history under the new names."""
    data = Dataset.of(spark, source)
    store = create_temp_store(spark, connections=data.connections)
    return maintenance.apply_database_renames(
        store, data.databases, data.later_databases
    )


def failure_log_compact(spark: SparkSession, source: Source) -> DataFrame:
    """Remove duplicates appended to the failed-login log when events were reprocessed."""
    store = create_temp_store(spark, failures=Dataset.of(spark, source).failures)
    return maintenance.compact_failures(store)


def fingerprint_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged logins that match a stored identity but have a different fingerprint."""
    data = Dataset.of(spark, source)
    return inventory_steps.fingerprint_mismatches(staged_logins(data), data.connections)


def fingerprint_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find distinct identities that share a fingerprint on the same server."""
    data = Dataset.of(spark, source)
    return inventory.fingerprint_collisions(
        data.connections, load_logins_with_duplicates(data)
    )
