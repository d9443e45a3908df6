"""Example calls to the queries that take a date or a name, for a fleet as of January 2024.

Each function calls the query of the same name with fixed arguments that match its reference SQL.
These values are used nowhere else; the queries default to the current time or require arguments.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gatebook.queries import access, capture, learned, lookups, runs
from gatebook.sources.dataset import Source

RUN_AT = datetime(2024, 1, 31, 0, 1)


def login_run_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report for an inventory run just after midnight on 31 January."""
    return runs.login_run_report(spark, source, RUN_AT)


def failure_run_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report for a failed-login run just after midnight on 31 January."""
    return runs.failure_run_report(spark, source, RUN_AT)


def cursor_purge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cursor log after a purge on the morning of 3 January."""
    return capture.cursor_purge(spark, source, datetime(2024, 1, 3, 6, 34, 56))


def lookup_by_login(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored rows for the portal's service account and API program."""
    return lookups.lookup_by_login(spark, source, "svc_portal", "Portal API")


def lookup_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the new identities and failures recorded during two weeks of December."""
    start = datetime(2023, 12, 4, 6)
    end = datetime(2023, 12, 18, 18)
    return lookups.lookup_by_time(spark, source, start, end)


def unused_databases(spark: SparkSession, source: Source) -> DataFrame:
    """Find unused databases as of 31 January."""
    return access.unused_databases(spark, source, RUN_AT.date())


def dormant_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Find dormant accounts as of 31 January."""
    return access.dormant_logins(spark, source, RUN_AT.date())


def classify_attack_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Compute attack scores from 1 December onward with a model trained on earlier labels."""
    return learned.classify_attack_sources(spark, source, date(2023, 12, 1))


def forecast_login_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast login volume for the week starting 24 January."""
    return learned.forecast_login_volume(spark, source, date(2024, 1, 24))
