"""Queries that run the streaming monitors until all available raw events are processed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatebook.distributed.workspace import new_scratch_folder
from gatebook.sources.dataset import Dataset, Source
from gatebook.sources.exports import read_event_stream
from gatebook.streaming import monitors, settled
from gatebook.streaming.runner import Runner


def stream_first_login_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first login per identity and day."""
    return _run_monitor_to_completion(
        monitors.FirstLoginMonitor, Dataset.of(spark, source)
    )


def stream_new_identity_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Emit one alert for each identity that is not in the stored inventory."""
    return _run_monitor_to_completion(
        monitors.NewIdentityMonitor, Dataset.of(spark, source)
    )


def stream_failure_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Find addresses with ten or more failures in a 15-minute sliding window."""
    return _run_monitor_to_completion(
        monitors.FailureRateMonitor, Dataset.of(spark, source)
    )


def stream_success_after_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Join each successful login to its client's failures in the preceding two minutes."""
    return _run_monitor_to_completion(
        monitors.SuccessAfterFailureMonitor, Dataset.of(spark, source)
    )


def stream_settled_first_logins(
    spark: SparkSession, source: Source, max_late_days: int = settled.MAX_LATENESS.days
) -> DataFrame:
    """Emit each server's finalized daily first logins once, after the allowed lateness expires."""
    monitor_factory = partial(
        settled.SettledFirstLogins, max_lateness=timedelta(days=max_late_days)
    )
    return _run_monitor_to_completion(monitor_factory, Dataset.of(spark, source))


def _run_monitor_to_completion(
    kind: Callable[[Dataset, str], monitors.Monitor], data: Dataset
) -> DataFrame:
    monitor_path = new_scratch_folder(data.spark, "monitor")
    monitor = kind(data, monitor_path)
    events = read_event_stream(data.spark, data.path("raw_events"))
    monitor.start(
        events, Runner(f"{monitor_path}/progress", drain=True)
    ).awaitTermination()
    return monitor.result()
