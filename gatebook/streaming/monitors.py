"""Streaming monitors whose results match the batch computation, however late an event arrives.

A watermark would drop late events, and without one Spark's state store grows unbounded. Each monitor
therefore persists its history in tables under its folder. A micro-batch reads only the affected date
partitions, shuffles only the affected keys and time buckets, and appends only new rows, which also
makes batch replays idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from gatebook.analytics import correlation, failure_bursts
from gatebook.distributed.joins import join_dimension
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.identity import identity_columns
from gatebook.functions.times import period_number
from gatebook.operators.inventory import get_affected_rows
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRules
from gatebook.operators.triage import (
    extract_failed_logins,
    extract_login_attempts,
    clean_logins_with_duplicates,
)
from gatebook.schemas import (
    EVENT_KEY,
    EVENT_KEY_FIELDS,
    FIRST_LOGINS,
    IDENTITY,
    IDENTITY_FIELDS,
    TEXT,
    TIME,
    schema,
)
from gatebook.sources.dataset import Dataset
from gatebook.sources.table import (
    TableLayout,
    Table,
    get_partition_dates,
    date_partition_filter,
)
from gatebook.streaming.runner import Runner


class Monitor(ABC):
    """Base class for monitors that process raw events in batches and can be queried at any time.

    ``data`` is re-read for each batch, so a catalog refresh takes effect immediately.
    """

    findings_layout: ClassVar[TableLayout]
    history_layout: ClassVar[TableLayout | None] = None

    def __init__(
        self, data: Dataset, base_path: str, rules: ProgramRules = DEFAULT_RULES
    ):
        self._data = data
        self._rules = rules
        self._findings = Table(
            data.spark, f"{base_path}/findings", self.findings_layout
        )
        if self.history_layout:
            self._history = Table(
                data.spark, f"{base_path}/history", self.history_layout
            )

    def start(self, events: DataFrame, runner: Runner) -> StreamingQuery:
        """Start the monitor on a stream of raw events."""
        return runner.for_each_batch(events, self.add_batch)

    @abstractmethod
    def add_batch(self, batch_df: DataFrame) -> None:
        """Process one micro-batch of raw events."""

    def result(self) -> DataFrame:
        """Return the findings from all batches processed so far."""
        return self._findings.read()

    def compact(self) -> None:
        """Compact the files appended by each batch. Call only while the stream is stopped."""
        self._findings.compact()
        if self.history_layout:
            self._history.compact()


class FirstLoginMonitor(Monitor):
    """Tracks each identity's first login per day. A late, earlier login appends a correction."""

    findings_layout = TableLayout(FIRST_LOGINS, by_day_of="first_login")

    def add_batch(self, batch_df: DataFrame) -> None:
        self._record(batch_df)

    def result(self) -> DataFrame:
        return self._earliest()

    def _record(self, batch_df: DataFrame) -> DataFrame:
        """Append new or earlier first logins; return the batch's first and last per identity and day."""
        logins = clean_logins_with_duplicates(
            batch_df, self._data.databases, self._rules
        )
        daily_logins = checkpoint(
            logins.groupBy(*identity_columns(), "event_date").agg(
                F.min("event_ts").alias("first_login"),
                F.max("event_ts").alias("last_login"),
            )
        )
        existing = self._earliest(
            date_partition_filter(get_partition_dates(daily_logins, "first_login"))
        )
        existing = existing.withColumnRenamed("first_login", "known")
        joined = daily_logins.join(existing, [*IDENTITY, "event_date"], "left")
        is_new_or_earlier = isnull("known") | (col("first_login") < col("known"))
        self._findings.append(joined.filter(is_new_or_earlier))
        return daily_logins

    def _earliest(self, predicate: Column | None = None) -> DataFrame:
        grouped = self._findings.read(only=predicate).groupBy(*IDENTITY, "event_date")
        return grouped.agg(F.min("first_login").alias("first_login"))


class NewIdentityMonitor(Monitor):
    """Alerts once for each identity that logs in and was not in the inventory at first startup.

    The history table holds that baseline snapshot. The live inventory cannot be used, because a run
    may store an identity before the monitor processes its login.
    """

    findings_layout = TableLayout(schema(IDENTITY_FIELDS, seen_at=TIME))
    history_layout = TableLayout(IDENTITY_FIELDS)

    def __init__(
        self, data: Dataset, base_path: str, rules: ProgramRules = DEFAULT_RULES
    ):
        super().__init__(data, base_path, rules)
        if not self._history.exists():
            self._history.append(
                data.connections.select(*identity_columns()).distinct()
            )

    def add_batch(self, batch_df: DataFrame) -> None:
        logins = clean_logins_with_duplicates(
            batch_df, self._data.databases, self._rules
        )
        incoming = checkpoint(
            logins.groupBy(*identity_columns()).agg(F.min("event_ts").alias("seen_at"))
        )
        existing = self._history.read().unionByName(
            self._findings.read().select(*IDENTITY)
        )
        self._findings.append(
            incoming.join(get_affected_rows(existing, incoming), IDENTITY, "left_anti")
        )


class FailureRateMonitor(Monitor):
    """Detects 15-minute sliding windows with ten or more failed logins per address and server."""

    findings_layout = TableLayout(
        failure_bursts.BURST_WINDOWS_SCHEMA,
        upsert_key=lambda: struct(*failure_bursts.WINDOW_KEY),
    )
    history_layout = TableLayout(
        schema(EVENT_KEY_FIELDS, client_address=TEXT, event_ts=TIME),
        by_day_of="event_ts",
    )
    window = timedelta(minutes=15)

    def add_batch(self, batch_df: DataFrame) -> None:
        failures = extract_failed_logins(batch_df, self._data.databases)
        incoming = checkpoint(failures.select(*self.history_layout.schema.names))
        existing = _append_and_get_nearby_events(
            self._history, incoming, failure_bursts.SOURCE_KEY, self.window
        )

        window_key = failure_bursts.WINDOW_KEY
        affected_windows = (
            failure_bursts.assign_sliding_windows(incoming)
            .select(*window_key)
            .distinct()
        )
        windowed = failure_bursts.assign_sliding_windows(existing.unionByName(incoming))
        self._findings.append(
            failure_bursts.find_burst_windows(windowed).join(
                affected_windows, window_key, "left_semi"
            )
        )


class SuccessAfterFailureMonitor(Monitor):
    """Pairs each successful login with its client's recent failures, regardless of arrival order."""

    findings_layout = TableLayout(
        correlation.SUCCESS_FAILURE_PAIRS_SCHEMA, by_day_of="success_ts"
    )
    history_layout = TableLayout(
        correlation.CLIENT_ATTEMPTS_SCHEMA, by_day_of="event_ts"
    )
    within = timedelta(minutes=2)

    def add_batch(self, batch_df: DataFrame) -> None:
        attempts = extract_login_attempts(batch_df, self._data.databases, self._rules)
        incoming = checkpoint(correlation.select_client_attempts(attempts))
        existing = _append_and_get_nearby_events(
            self._history, incoming, correlation.CLIENT_KEY, self.within
        )

        new_success_pairs = self._pair(incoming, existing.unionByName(incoming))
        pairs = new_success_pairs.unionByName(self._pair(existing, incoming))
        existing_pairs = _read_nearby_events(
            self._findings, "success_ts", incoming, correlation.CLIENT_KEY, self.within
        )
        pair_key = [*EVENT_KEY, *correlation.FAILURE_KEY]
        self._findings.append(pairs.join(existing_pairs, pair_key, "left_anti"))

    def _pair(self, success_source: DataFrame, failure_source: DataFrame) -> DataFrame:
        succeeded = col("succeeded")
        return correlation.pair_with_recent_failures(
            success_source.filter(succeeded),
            failure_source.filter(~succeeded),
            self.within,
        )


MONITORS = {
    "first-logins": FirstLoginMonitor,
    "new-identities": NewIdentityMonitor,
    "failure-rates": FailureRateMonitor,
    "success-after-failure": SuccessAfterFailureMonitor,
}


def _append_and_get_nearby_events(
    history: Table, incoming: DataFrame, join_keys: list[str], bucket_width: timedelta
) -> DataFrame:
    """Append new ``incoming`` events to ``history`` and return nearby events not in this batch."""
    nearby = checkpoint(
        _read_nearby_events(history, "event_ts", incoming, join_keys, bucket_width)
    )
    history.append(incoming.join(nearby, EVENT_KEY, "left_anti"))
    return checkpoint(nearby.join(incoming, EVENT_KEY, "left_anti"))


def _read_nearby_events(
    table: Table,
    time_col: str,
    incoming: DataFrame,
    join_keys: list[str],
    bucket_width: timedelta,
) -> DataFrame:
    """Read rows matching an incoming event on ``join_keys``, in the same or an adjacent time bucket."""
    if not table.exists():
        return table.read()
    bucket = period_number(col("event_ts"), bucket_width)
    affected_buckets = incoming.select(
        *join_keys, explode(sequence(bucket - 1, bucket + 1)).alias("period")
    )
    existing = table.read(get_partition_dates(incoming, "event_ts", bucket_width))
    bucketed = existing.withColumn("period", period_number(col(time_col), bucket_width))
    nearby = join_dimension(
        bucketed,
        checkpoint(affected_buckets.distinct()),
        [*join_keys, "period"],
        "left_semi",
    )
    return nearby.select(*existing.columns)
