"""Data quality checks for the audit trail: capture gaps and late, missed or rejected events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    when,
)

from gatebook.distributed.joins import join_dimension
from gatebook.distributed.running import running_max, with_running_aggregates
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.file_names import is_rollover_file
from gatebook.functions.times import interval, period_number, to_seconds
from gatebook.operators.batches import get_pending_events
from gatebook.operators.cursors import is_past_cursor, get_latest_cursors
from gatebook.operators.shred import deduplicate_events
from gatebook.operators.triage import extract_failed_logins, is_rejected
from gatebook.schemas import EVENT_KEY, FAILURE_FEED, FEED_KEY, FILE_KEY, LOGIN_FEED

LATENESS_THRESHOLDS = {
    "late_3s": timedelta(seconds=3),
    "late_15m": timedelta(minutes=15),
    "late_1d": timedelta(days=1),
}


def find_capture_gaps(
    raw_events: DataFrame,
    servers: DataFrame,
    gap_threshold: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return intervals in which a server has no events, including at either end of the export.

    A reportable gap cannot fit inside a time bucket of length ``gap_threshold``, so only each
    bucket's first and last timestamps are sorted.
    """
    time_bucket = period_number(col("timestamp_utc"), gap_threshold)
    bucket_bounds = checkpoint(
        raw_events.groupBy("server_name", time_bucket)
        .agg(array(F.min("timestamp_utc"), F.max("timestamp_utc")).alias("ends"))
        .select("server_name", explode("ends").alias("at"))
    )
    export_range = bucket_bounds.agg(array(F.min("at"), F.max("at"))).scalar()
    all_servers = (
        servers.select("server_name")
        .union(bucket_bounds.select("server_name"))
        .distinct()
    )
    export_bounds = all_servers.withColumn("span", export_range).select(
        "server_name", explode("span").alias("at")
    )
    previous_ts = lag("at").over(Window.partitionBy("server_name").orderBy("at"))
    gap_duration = col("gap_end") - col("gap_start")
    return (
        bucket_bounds.unionByName(export_bounds)
        .select(
            "server_name", previous_ts.alias("gap_start"), col("at").alias("gap_end")
        )
        .filter(gap_duration > interval(gap_threshold))
        .withColumn("gap_seconds", to_seconds(gap_duration))
    )


def profile_late_events(raw_events: DataFrame) -> DataFrame:
    """Report, per server, the count and lateness of events written out of order within a file."""
    events = with_running_aggregates(
        deduplicate_events(raw_events.select(*EVENT_KEY, "timestamp_utc")),
        FILE_KEY,
        order=["file_offset", "event_seq"],
        newest_so_far=running_max("timestamp_utc"),
    )
    lateness = col("newest_so_far") - col("timestamp_utc")
    return events.groupBy("server_name").agg(
        count("*").alias("n_events"),
        *[
            count_if(lateness > interval(threshold)).alias(name)
            for name, threshold in LATENESS_THRESHOLDS.items()
        ],
        to_seconds(F.max(lateness)).alias("max_late_seconds"),
    )


def find_missed_failures(
    raw_events: DataFrame,
    databases: DataFrame,
    cursors: DataFrame,
    stored_failures: DataFrame,
) -> DataFrame:
    """Return valid failures behind the cursor but missing from the log. No run will reprocess them."""
    latest_cursors = get_latest_cursors(cursors.filter(col("feed") == FAILURE_FEED))
    events_behind_cursor = join_dimension(
        raw_events, latest_cursors, ["server_name"]
    ).filter(~is_past_cursor())
    expected_failures = extract_failed_logins(
        events_behind_cursor.select(*raw_events.columns), databases
    ).select(*EVENT_KEY, "event_ts", "login_name", "client_address")
    return expected_failures.join(
        stored_failures.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_anti"
    )


def find_unread_trace_files(attempts: DataFrame, active_files: DataFrame) -> DataFrame:
    """Return files with valid events that incremental runs skip and only a backfill would load.

    Either the feed has no active file on that server, or the file is from an earlier installation.
    """
    feed = when(col("succeeded"), LOGIN_FEED).otherwise(FAILURE_FEED).alias("feed")
    file_stats = attempts.groupBy("server_name", feed, "file_name").agg(
        *_count_and_time_range_aggs("event_ts")
    )
    is_read_incrementally = is_rollover_file(
        col("file_name"), col("file_root")
    ).eqNullSafe(True)
    return (
        file_stats.join(active_files, FEED_KEY, "left")
        .filter(~is_read_incrementally)
        .select(*file_stats.columns, isnotnull("active_file").alias("feed_is_active"))
    )


def find_rollover_losses(raw_events: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Summarize, per file, the pending events a run would miss by reading only the active file."""
    active_files = resume_points.select(
        *FEED_KEY, col("active_file").alias("file_name")
    )
    pending_by_file = (
        get_pending_events(raw_events, resume_points)
        .groupBy(*active_files.columns)
        .agg(*_count_and_time_range_aggs("timestamp_utc"))
    )
    return pending_by_file.join(active_files, active_files.columns, "left_anti")


def summarize_rejects(triaged_events: DataFrame) -> DataFrame:
    """Count rejected events by server, kind and reason, with their share of the server's events."""
    outcome_stats = (
        deduplicate_events(triaged_events)
        .groupBy("server_name", "event_kind", "reject_reason")
        .agg(*_count_and_time_range_aggs("timestamp_utc"))
    )
    server_total = F.sum("n_events").over(Window.partitionBy("server_name"))
    return outcome_stats.withColumn(
        "server_share", col("n_events") / server_total
    ).filter(is_rejected())


def find_unknown_databases(triaged_events: DataFrame) -> DataFrame:
    """Summarize quarantined events for each database id missing from the catalog snapshot."""
    quarantined_events = triaged_events.filter(
        col("reject_reason") == "unknown_database"
    )
    return (
        deduplicate_events(quarantined_events.filter(isnotnull("database_id")))
        .groupBy("server_name", "database_id")
        .agg(*_count_and_time_range_aggs("event_ts"))
    )


def _count_and_time_range_aggs(timestamp_column: str) -> list[Column]:
    return [
        count("*").alias("n_events"),
        F.min(timestamp_column).alias("first_ts"),
        F.max(timestamp_column).alias("last_ts"),
    ]
