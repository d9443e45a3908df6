"""Queries that run backfills and incremental jobs, each against a new temporary store."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatebook.distributed.joins import flag_matches
from gatebook.functions.identity import identity_key
from gatebook.functions.times import utc_now
from gatebook.operators.batches import Files
from gatebook.operators.servers import MANAGED, filter_by_platform
from gatebook.plans import incremental, install, loading
from gatebook.plans.incremental import RunOptions
from gatebook.plans.scheduled import run_scheduled
from gatebook.queries.inputs import create_temp_store, union_with_source
from gatebook.sources.dataset import Dataset, Source
from gatebook.sources.store import Store


def connection_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the inventory of identities per database, with first- and last-seen timestamps."""
    data = Dataset.of(spark, source)
    store = create_temp_store(spark)
    loading.load_logins(data.raw_events, data.databases, store)
    return store.connections.read()


def failed_login_log(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the failed-login log, with the account and address of every failure."""
    data = Dataset.of(spark, source)
    store = create_temp_store(spark)
    loading.load_failures(data.raw_events, data.databases, store)
    return store.failures.read()


def process_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory after one incremental run from the stored cursors."""
    return _run_login_job(Dataset.of(spark, source)).connections.read()


def inventory_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one incremental run's change feed: identity inserts and timestamp updates."""
    return (
        _run_login_job(Dataset.of(spark, source))
        .inventory_changes.read()
        .drop("run_at")
    )


def login_run_report(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Report the number of rows affected by each step of one inventory run, per server."""
    return (
        _run_login_job(Dataset.of(spark, source), now)
        .login_reports.read()
        .drop("run_at")
    )


def process_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the failed-login log after one incremental run, with appended rows flagged."""
    return _flag_new_failure_rows(_run_failure_job(Dataset.of(spark, source)))


def failure_run_report(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Report event counts by outcome for one failed-login run, per server."""
    return (
        _run_failure_job(Dataset.of(spark, source), now)
        .failure_reports.read()
        .drop("run_at")
    )


def process_logins_current_file(spark: SparkSession, source: Source) -> DataFrame:
    """Process only the managed servers' active files and return their inventory."""
    data = Dataset.of(spark, source)
    managed_connections = filter_by_platform(data.connections, data.servers, MANAGED)
    store = create_temp_store(
        spark, connections=managed_connections, cursors=data.cursors
    )
    catalog = data.catalog.of_platform(data.servers, MANAGED)
    options = RunOptions(files=Files.CURRENT)
    incremental.process_logins(data.export, catalog, store, options)
    return store.connections.read()


def process_failures_current_file(spark: SparkSession, source: Source) -> DataFrame:
    """Process only the managed servers' active files and return their failed-login log."""
    data = Dataset.of(spark, source)
    managed_failures = filter_by_platform(data.failures, data.servers, MANAGED)
    store = create_temp_store(spark, failures=managed_failures, cursors=data.cursors)
    catalog = data.catalog.of_platform(data.servers, MANAGED)
    options = RunOptions(files=Files.CURRENT)
    incremental.process_failures(data.export, catalog, store, options)
    return _flag_new_failure_rows(store)


def process_mixed_fleet(spark: SparkSession, source: Source) -> DataFrame:
    """Run both jobs with per-platform file scopes and return the inventory and failure rows."""
    data = Dataset.of(spark, source)
    store = create_temp_store(
        spark,
        connections=data.connections,
        failures=data.failures,
        cursors=data.cursors,
    )
    previous_inventory = store.connections.read()
    catalog = replace(data.catalog, servers=data.servers)
    options = RunOptions(files=Files.BY_PLATFORM)
    for outcome in run_scheduled(lambda: (data.export, catalog), store, options):
        if outcome.error:
            raise outcome.error
    inventory = _flag_new_inventory_rows(store, previous_inventory)
    return union_with_source(
        connections=inventory, failures=_flag_new_failure_rows(store)
    )


def retry_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill, reprocess rejects with the later catalog snapshot, and return all three tables."""
    data = Dataset.of(spark, source)
    store = create_temp_store(spark)
    loading.load_events(data.raw_events, data.databases, store)
    previous_inventory = store.connections.read()
    loading.retry_rejects(data.later_databases, store)
    return union_with_source(
        connections=_flag_new_inventory_rows(store, previous_inventory),
        failures=_flag_new_failure_rows(store),
        rejects=store.rejects.read().withColumn("is_new", lit(False)),
    )


def install_tracking_tables(
    spark: SparkSession, source: Source, archive_suffix: str = "archived"
) -> DataFrame:
    """Reinstall over existing tables, and count each server's live and archived rows."""
    data = Dataset.of(spark, source)
    store = create_temp_store(
        spark,
        connections=data.connections,
        failures=data.failures,
        cursors=data.cursors,
    )
    install.reinstall(store, data.servers, archive_suffix)
    tables = {
        "stored_connections": store.connections,
        "stored_failures": store.failures,
        "cursor_log": store.cursors,
    }
    return install.count_live_and_archived(tables, archive_suffix)


def _run_login_job(data: Dataset, now: datetime | None = None) -> Store:
    store = create_temp_store(
        data.spark, connections=data.connections, cursors=data.cursors
    )
    incremental.process_logins(
        data.export, data.catalog, store, RunOptions(now or utc_now())
    )
    return store


def _run_failure_job(data: Dataset, now: datetime | None = None) -> Store:
    store = create_temp_store(data.spark, failures=data.failures, cursors=data.cursors)
    incremental.process_failures(
        data.export, data.catalog, store, RunOptions(now or utc_now())
    )
    return store


def _flag_new_inventory_rows(store: Store, previous_inventory: DataFrame) -> DataFrame:
    current_inventory = store.connections.read().withColumn("id", identity_key())
    flagged = flag_matches(
        current_inventory,
        previous_inventory.withColumn("id", identity_key()),
        ["id"],
        "was_stored",
    )
    return flagged.withColumn("is_new", ~col("was_stored")).drop("id", "was_stored")


def _flag_new_failure_rows(store: Store) -> DataFrame:
    is_new = col("commit") > store.failures.commits()[0]
    return (
        store.failures.read(with_commit=True)
        .withColumn("is_new", is_new)
        .drop("commit")
    )
