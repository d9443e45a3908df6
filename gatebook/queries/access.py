"""Queries for database access, usage and access graph analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatebook.analytics import access, access_graph, sketches, usage
from gatebook.distributed.workspace import new_scratch_folder
from gatebook.functions.times import utc_now
from gatebook.operators.shred import shred_logins
from gatebook.queries.inputs import (
    load_login_attempts,
    load_distinct_logins,
    load_logins_with_duplicates,
)
from gatebook.sources.dataset import Dataset, Source
from gatebook.sources.table import TableLayout, Table


def database_dependents(spark: SparkSession, source: Source) -> DataFrame:
    """List each database's dependents, for review before a migration, upgrade or retirement."""
    data = Dataset.of(spark, source)
    return access.get_database_dependents(data.connections, data.databases)


def unused_databases(
    spark: SparkSession, source: Source, report_date: date | None = None
) -> DataFrame:
    """Find user databases with no logins for 90 days as of ``report_date`` (default: today)."""
    data = Dataset.of(spark, source)
    report_date = report_date or utc_now().date()
    return access.find_unused_databases(
        data.databases, data.connections, load_logins_with_duplicates(data), report_date
    )


def dormant_logins(
    spark: SparkSession, source: Source, report_date: date | None = None
) -> DataFrame:
    """Find accounts inactive on all servers for 90 days as of ``report_date`` (default: today)."""
    data = Dataset.of(spark, source)
    report_date = report_date or utc_now().date()
    return access.find_dormant_logins(
        data.connections, load_logins_with_duplicates(data), report_date
    )


def reactivated_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts that logged in again after at least 90 days of inactivity."""
    data = Dataset.of(spark, source)
    return access.find_reactivated_logins(
        data.connections, load_logins_with_duplicates(data)
    )


def shared_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Find password logins used from multiple hosts in one day, a sign of shared credentials."""
    return access.find_shared_logins(load_distinct_logins(Dataset.of(spark, source)))


def admin_connection_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report who used the dedicated admin connection and from where, flagging new usage."""
    data = Dataset.of(spark, source)
    return access.audit_admin_connections(data.connections, load_distinct_logins(data))


def logins_from_new_hosts(spark: SparkSession, source: Source) -> DataFrame:
    """Find known accounts that logged in from a host they had not used before."""
    data = Dataset.of(spark, source)
    return access.find_logins_from_new_hosts(
        data.connections, load_distinct_logins(data)
    )


def inventory_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly inventory growth and active identity counts per server."""
    return usage.compute_inventory_growth(Dataset.of(spark, source).connections)


def pooling_by_program(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize pooled versus newly opened connections by program."""
    return usage.summarize_pooling_by_program(
        shred_logins(Dataset.of(spark, source).raw_events)
    )


def login_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count successful and failed logins by day, server and database, with subtotals."""
    return usage.roll_up_login_activity(load_login_attempts(Dataset.of(spark, source)))


def volatile_program_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find program names whose embedded IDs inflate the inventory's cardinality."""
    return usage.find_volatile_program_names(Dataset.of(spark, source).connections)


def approx_distinct_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and weekly distinct hosts and accounts per server from stored sketches."""
    table = Table(
        spark,
        new_scratch_folder(spark, "sketches"),
        TableLayout(sketches.CLIENT_SKETCHES_SCHEMA),
    )
    table.append(
        sketches.build_daily_client_sketches(
            load_distinct_logins(Dataset.of(spark, source))
        )
    )
    return sketches.estimate_distinct_clients(table.read())


def approx_reconnect_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the interval between an identity's consecutive logins."""
    return sketches.compute_reconnect_gap_quantiles(
        load_logins_with_duplicates(Dataset.of(spark, source))
    )


def credential_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find clusters of accounts connected through shared hosts."""
    return access_graph.find_credential_clusters(Dataset.of(spark, source).connections)


def admin_exposure_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Count the shared-host hops from each account to a user of the admin connection."""
    return access_graph.compute_admin_exposure_hops(
        Dataset.of(spark, source).connections
    )


def server_dependency_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the transitive closure of dependencies between servers."""
    data = Dataset.of(spark, source)
    return access_graph.compute_server_dependency_closure(
        data.connections, data.servers
    )


def access_graph_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score hosts, accounts and databases by their centrality in the access graph."""
    return access_graph.rank_access_graph(Dataset.of(spark, source).connections)
