"""Correlate failed logins with the successful logins before and after them.

``attempts`` holds both kinds, as returned by ``triage.extract_login_attempts``. Names are normalized
for both comparison and output. Joining failures to successes on the account would be quadratic for
hot keys, so they are merged into one timeline and processed with running aggregates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from gatebook.distributed.joins import join_skewed_lookup, join_many_to_many
from gatebook.distributed.running import (
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold, fold_columns
from gatebook.functions.times import interval, period_number
from gatebook.schemas import EVENT_KEY, EVENT_KEY_FIELDS, FLAG, LONG, TEXT, TIME, schema

CLIENT_KEY = ["server_name", "host_name", "login_name"]
FAILURE_KEY = ["failure_file_name", "failure_file_offset", "failure_event_seq"]
CLIENT_ATTEMPTS_SCHEMA = schema(
    EVENT_KEY_FIELDS, host_name=TEXT, login_name=TEXT, event_ts=TIME, succeeded=FLAG
)
SUCCESS_FAILURE_PAIRS_SCHEMA = schema(
    EVENT_KEY_FIELDS,
    success_ts=TIME,
    failure_file_name=TEXT,
    failure_file_offset=LONG,
    failure_event_seq=LONG,
    failure_ts=TIME,
    host_name=TEXT,
    login_name=TEXT,
)

_POSITION_COLUMNS = ["file_name", "file_offset", "event_seq"]


def select_client_attempts(attempts: DataFrame) -> DataFrame:
    """Select the columns needed for correlation, with host and login names normalized."""
    return attempts.select(
        *EVENT_KEY, *fold_columns("host_name", "login_name"), "event_ts", "succeeded"
    )


def find_successes_after_failures(
    attempts: DataFrame,
    min_failures: int = 5,
    lookback: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Return successful logins preceded by at least ``min_failures`` failures from the same client.

    These may indicate a guessed password. Each login probes the running failure count at the start
    and end of its lookback window. The difference is the number of failures in the window.
    """
    attempts = checkpoint(select_client_attempts(attempts))
    failures = attempts.filter(~col("succeeded"))
    candidate_clients = (
        failures.groupBy(*CLIENT_KEY).count().filter(col("count") >= min_failures)
    )
    successes = join_skewed_lookup(
        attempts.filter("succeeded"), candidate_clients, CLIENT_KEY, "left_semi"
    )

    event_ts = col("event_ts")
    probes = successes.withColumn(
        "at", explode(array(event_ts - interval(lookback), event_ts))
    )
    failure_increments = failures.withColumns(
        {"at": event_ts, "failed_at": event_ts, "one": lit(1)}
    )
    # Probe rows have a null ``failed_at``, so they sort before failures with the same timestamp.
    timeline = with_running_aggregates(
        probes.unionByName(failure_increments, allowMissingColumns=True),
        CLIENT_KEY,
        order=["at", "failed_at", *_POSITION_COLUMNS],
        failures_before=running_sum("one"),
        previous_failure=running_max("failed_at"),
        next_failure=running_min("failed_at", WindowFrame.LATER),
    )
    return (
        timeline.filter("succeeded")
        .groupBy(*EVENT_KEY, "host_name", "login_name", "event_ts")
        .agg(
            (F.max("failures_before") - F.min("failures_before")).alias("n_failures"),
            F.min("next_failure").alias("first_failure_ts"),
            F.max("previous_failure").alias("last_failure_ts"),
        )
        .filter(col("n_failures") >= min_failures)
    )


def match_failures_to_nearest_successes(attempts: DataFrame) -> DataFrame:
    """Match each failure to the previous and next successful login for its account and server."""
    account_key = ["server_name", "login_name"]
    # Null out the file position of successes only, so successes with the same timestamp collapse
    # into one row and sort before the failures at that timestamp.
    position_columns = [
        when(~col("succeeded"), col(name)).alias(name) for name in _POSITION_COLUMNS
    ]
    deduplicated_attempts = attempts.groupBy(
        "server_name",
        *fold_columns("login_name"),
        "event_ts",
        "succeeded",
        *position_columns,
    ).agg(F.min(fold("host_name")).alias("host_name"))
    is_success = col("succeeded") & (col("login_name") != "")
    timeline = with_running_aggregates(
        deduplicated_attempts.withColumn(
            "success", when(is_success, struct("event_ts", "host_name"))
        ),
        account_key,
        order=["event_ts", *_POSITION_COLUMNS],
        previous=running_max("success"),
        next=running_min("success", WindowFrame.LATER),
    )
    return timeline.filter(~col("succeeded")).select(
        *EVENT_KEY,
        "login_name",
        "event_ts",
        col("previous.event_ts").alias("previous_success_ts"),
        col("previous.host_name").alias("previous_host"),
        col("next.event_ts").alias("next_success_ts"),
    )


def pair_with_recent_failures(
    successes: DataFrame, failures: DataFrame, lookback: timedelta
) -> DataFrame:
    """Join each success to every failure from the same client at most ``lookback`` earlier.

    Both inputs come from ``select_client_attempts``. The range join uses time buckets of length
    ``lookback``. A failure can only match its own bucket and the next, so few non-matching rows are
    compared. The pairs from a burst are distributed across all tasks.
    """
    time_bucket = period_number(col("event_ts"), lookback)
    bucketed_successes = successes.select(
        *CLIENT_KEY,
        time_bucket.alias("period"),
        *_POSITION_COLUMNS,
        col("event_ts").alias("success_ts"),
    )
    bucketed_failures = failures.select(
        *CLIENT_KEY,
        explode(array(time_bucket, time_bucket + 1)).alias("period"),
        *[
            col(name).alias(alias)
            for name, alias in zip(_POSITION_COLUMNS, FAILURE_KEY)
        ],
        col("event_ts").alias("failure_ts"),
    )
    delay = col("success_ts") - col("failure_ts")
    return (
        join_many_to_many(
            bucketed_successes, bucketed_failures, [*CLIENT_KEY, "period"]
        )
        .filter((delay > interval(timedelta(0))) & (delay <= interval(lookback)))
        .select(*SUCCESS_FAILURE_PAIRS_SCHEMA.names)
    )
