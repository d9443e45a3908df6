"""Detect bursts of failed logins: peaks, sliding-window rates, sessions and spikes.

``failures`` has one row per event, as returned by ``event_log.deduplicate_failures``. One attacker
can heavily skew the log, so no operator here sorts an address's or a server's events in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    window,
    zeroifnull,
)

from gatebook.distributed.joins import join_skewed_lookup
from gatebook.distributed.running import running_sum, with_running_aggregates
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold_columns
from gatebook.functions.times import interval, period_number, period_start
from gatebook.schemas import LONG, TEXT, TIME, schema

HOUR = timedelta(hours=1)
SOURCE_KEY = ["server_name", "client_address"]
WINDOW_KEY = [*SOURCE_KEY, "window_start"]
BURST_WINDOWS_SCHEMA = schema(
    server_name=TEXT,
    client_address=TEXT,
    window_start=TIME,
    n_failures=LONG,
    first_ts=TIME,
    last_ts=TIME,
)


def detect_brute_force_peaks(
    failures: DataFrame,
    min_failures: int = 10,
    lookback: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return accounts with at least ``min_failures`` failures from one address within ``lookback``.

    Each failure emits +1 when it enters the trailing window and -1 when it leaves, so a running sum
    gives every trailing count in one pass.
    """
    group_key = [*SOURCE_KEY, "login_name"]
    window_entry = struct(col("event_ts").alias("at"), lit(1).alias("change"))
    window_exit = struct(
        (col("event_ts") + interval(lookback)).alias("at"), lit(-1).alias("change")
    )
    deltas = (
        failures.select(
            *SOURCE_KEY,
            *fold_columns("login_name"),
            inline(array(window_entry, window_exit)),
        )
        .groupBy(*group_key, "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
    )
    running_counts = with_running_aggregates(
        deltas, group_key, ["at"], in_window=running_sum("change")
    )
    window_count = col("in_window")
    return (
        running_counts.filter(col("arrivals") > 0)
        .groupBy(*group_key)
        .agg(
            F.max(window_count).alias("peak_failures"),
            min_by("at", struct(-window_count, "at")).alias("peak_ts"),
            F.min(when(window_count >= min_failures, col("at"))).alias(
                "first_alert_ts"
            ),
            F.sum("arrivals").alias("n_failures"),
        )
        .filter(col("peak_failures") >= min_failures)
    )


def assign_sliding_windows(
    failures: DataFrame,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Return one row per failure and sliding window containing it, identified by ``window_start``."""
    windowed_failures = failures.select(
        *SOURCE_KEY, "event_ts", window("event_ts", window_duration, slide_duration)
    )
    return windowed_failures.select(
        *SOURCE_KEY, col("window.start").alias("window_start"), "event_ts"
    )


def find_burst_windows(
    windowed_failures: DataFrame, min_failures: int = 10
) -> DataFrame:
    """Return the windows from ``assign_sliding_windows`` where an address reaches ``min_failures``."""
    return (
        windowed_failures.groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("n_failures"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(col("n_failures") >= min_failures)
    )


def sessionize_failures(
    failures: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group failures per server and address into sessions more than ``session_gap`` apart.

    A time bucket of that length cannot contain two sessions, so only the buckets are sorted.
    """
    bucket_key = [*SOURCE_KEY, "period"]
    account_buckets = checkpoint(
        failures.groupBy(
            *SOURCE_KEY,
            period_number(col("event_ts"), session_gap).alias("period"),
            *fold_columns("login_name"),
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("failures"),
        )
    )
    source_window = Window.partitionBy(*SOURCE_KEY).orderBy("period")
    gap = col("first_ts") - lag("last_ts").over(source_window)
    session_ids = (
        account_buckets.groupBy(*bucket_key)
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("follows_quiet", gap > interval(session_gap))
        .select(
            *bucket_key, count_if("follows_quiet").over(source_window).alias("episode")
        )
    )
    return (
        join_skewed_lookup(account_buckets, session_ids, bucket_key)
        .groupBy(*SOURCE_KEY, "episode")
        .agg(
            F.min("first_ts").alias("episode_start"),
            F.max("last_ts").alias("episode_end"),
            F.sum("failures").alias("n_failures"),
            count_distinct("login_name").alias("n_accounts"),
        )
        .drop("episode")
    )


def detect_failure_spikes(
    failures: DataFrame,
    baseline_hours: int = 168,
    min_failures: int = 10,
    z_threshold: int = 4,
) -> DataFrame:
    """Return hours in which the z-score of a server's failure count exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_hours``, in which hours without failures count as zero.
    Hours whose baseline begins before the start of the log are skipped.
    """
    hourly_counts = checkpoint(
        failures.groupBy(
            "server_name", period_start(col("event_ts"), HOUR).alias("hour_start")
        )
        .agg(count("*").alias("n_failures"))
        .withColumn("hour", period_number(col("hour_start"), HOUR))
    )
    baseline_window = (
        Window.partitionBy("server_name")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    n_failures = col("n_failures").cast("decimal(15, 0)")
    baseline_sum = zeroifnull(F.sum(n_failures).over(baseline_window))
    sum_of_squares = zeroifnull(F.sum(n_failures * n_failures).over(baseline_window))
    # Scaling by the number of hours keeps excess and variance integral, so comparisons are exact.
    scaled_stats = hourly_counts.withColumns(
        {
            "total": baseline_sum,
            "excess": baseline_hours * n_failures - baseline_sum,
            "variance": baseline_hours * sum_of_squares - baseline_sum * baseline_sum,
        }
    )
    excess = col("excess")
    variance = col("variance")
    return (
        scaled_stats.filter(
            col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + baseline_hours
        )
        .filter(
            (n_failures >= min_failures)
            & (excess > 0)
            & (excess * excess > z_threshold**2 * variance)
        )
        .select(
            "server_name",
            "hour_start",
            "n_failures",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(variance) / baseline_hours).alias("baseline_stddev"),
        )
    )
