"""Queries for the causes of failed logins: attacks, stale passwords and typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatebook.analytics import (
    correlation,
    failure_bursts,
    failure_causes,
    failure_sources,
    sketches,
)
from gatebook.operators.event_log import compact_failure_log, deduplicate_failures
from gatebook.queries.inputs import load_login_attempts
from gatebook.sources.dataset import Dataset, Source


def failure_states_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count each server's daily failures by state code, which identifies the cause."""
    failures = compact_failure_log(Dataset.of(spark, source).failures)
    return failure_causes.count_daily_failures_by_state(failures)


def periodic_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Detect services and jobs that retry a stale password at a regular interval."""
    return failure_causes.detect_periodic_failures(
        _load_distinct_failures(spark, source)
    )


def unknown_login_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Find login names that fail on a server where they have never succeeded."""
    data = Dataset.of(spark, source)
    return failure_causes.find_unknown_login_failures(
        deduplicate_failures(data.failures), data.connections
    )


def mistyped_login_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match unknown names in failed logins to known accounts."""
    data = Dataset.of(spark, source)
    return failure_causes.find_mistyped_login_names(
        deduplicate_failures(data.failures), data.connections
    )


def top_failing_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten addresses with the most failed logins on each day."""
    return failure_sources.get_top_failing_sources(
        _load_distinct_failures(spark, source)
    )


def password_spray_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Detect password spraying: addresses that try many accounts a few times each."""
    return failure_sources.detect_password_spray_sources(
        _load_distinct_failures(spark, source)
    )


def failures_by_subnet(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed logins by client subnet."""
    return failure_sources.count_failures_by_subnet(
        _load_distinct_failures(spark, source)
    )


def similar_attack_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Find address pairs that target nearly the same accounts, suggesting a single campaign."""
    return failure_sources.find_similar_attack_sources(
        Dataset.of(spark, source).failures
    )


def approx_heavy_failure_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: addresses and accounts with at least 1% of the failed-login log."""
    return sketches.find_failure_heavy_hitters(Dataset.of(spark, source).failures)


def brute_force_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Detect ten or more failures for one account from one address within five minutes."""
    return failure_bursts.detect_brute_force_peaks(
        _load_distinct_failures(spark, source)
    )


def failure_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each address's failures using a 30-minute inactivity gap."""
    return failure_bursts.sessionize_failures(_load_distinct_failures(spark, source))


def failure_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect hours in which a server's failures far exceed its previous week's baseline."""
    return failure_bursts.detect_failure_spikes(_load_distinct_failures(spark, source))


def success_after_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Find successful logins that occur shortly after repeated failures."""
    return correlation.find_successes_after_failures(
        load_login_attempts(Dataset.of(spark, source))
    )


def failure_nearest_success(spark: SparkSession, source: Source) -> DataFrame:
    """Match each failed login to its account's previous and next successful login."""
    return correlation.match_failures_to_nearest_successes(
        load_login_attempts(Dataset.of(spark, source))
    )


def _load_distinct_failures(spark: SparkSession, source: Source) -> DataFrame:
    return deduplicate_failures(Dataset.of(spark, source).failures)
