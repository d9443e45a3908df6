"""Queries for trace files, cursors and capture health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from gatebook.analytics import capture_health
from gatebook.distributed.workspace import new_scratch_folder
from gatebook.functions.times import utc_now
from gatebook.operators import batches, cursors, previews
from gatebook.operators.servers import MANAGED, filter_by_platform
from gatebook.operators.triage import triage_all
from gatebook.plans import maintenance
from gatebook.queries.inputs import (
    load_active_files,
    load_login_attempts,
    create_temp_store,
)
from gatebook.schemas import FAILURE_FEED, FILE_KEY
from gatebook.sources.dataset import Dataset, Source
from gatebook.sources.landing import FileLimits, LandingArea


def land_raw_events(
    spark: SparkSession, source: Source, max_file_bytes: int = FileLimits.managed
) -> DataFrame:
    """Write raw events to the landing area by server and day, and return the manifest."""
    landing = LandingArea(
        spark, new_scratch_folder(spark, "landing"), FileLimits(other=max_file_bytes)
    )
    landing.land(Dataset.of(spark, source).raw_events)
    return landing.manifest()


def landing_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Land events, advance cursors, expire old trace files, and return each file's outcome."""
    data = Dataset.of(spark, source)
    landing = LandingArea(
        spark, new_scratch_folder(spark, "landing"), servers=data.servers
    )
    landing.land(data.raw_events)
    cursor_log = create_temp_store(spark, cursors=data.cursors).cursors
    cursor_log.append(
        cursors.get_new_cursors(
            cursor_log.read(),
            batches.get_pending_rows(landing, _load_resume_points(data)),
        )
    )

    resume_points = batches.resume_points(load_active_files(data), cursor_log.read())
    outcomes = maintenance.expire_landed_files(landing, resume_points)
    remaining_files = landing.trace_files().withColumnRenamed(
        "n_rows", "remaining_rows"
    )
    return outcomes.join(remaining_files, FILE_KEY, "left").select(
        *FILE_KEY,
        "outcome",
        col("n_rows").alias("landed_rows"),
        zeroifnull("remaining_rows").alias("remaining_rows"),
    )


def active_trace_files(spark: SparkSession, source: Source) -> DataFrame:
    """List each server's active trace files and the name prefix of their rollover files."""
    return load_active_files(Dataset.of(spark, source))


def retain_rollover_files(spark: SparkSession, source: Source) -> DataFrame:
    """Copy the events from each feed's newest files, and list the retained files."""
    data = Dataset.of(spark, source)
    output_path = new_scratch_folder(spark, "retained")
    return maintenance.retain_rollover_files(
        data.raw_events, load_active_files(data), output_path
    )


def scan_from_cursor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events pending for the next run across all rollover files."""
    data = Dataset.of(spark, source)
    return batches.get_pending_events(data.export, _load_resume_points(data))


def scan_current_file(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events pending for the next run in the managed servers' active files."""
    data = Dataset.of(spark, source)
    resume_points = _load_managed_resume_points(data)
    return batches.get_pending_events(data.export, resume_points, batches.Files.CURRENT)


def cursor_advance(spark: SparkSession, source: Source) -> DataFrame:
    """Append each pending batch's high-water mark and return the updated cursor log."""
    data = Dataset.of(spark, source)
    cursor_log = create_temp_store(spark, cursors=data.cursors).cursors
    pending_rows = batches.get_pending_rows(data.export, _load_resume_points(data))
    is_new = col("commit") == cursor_log.append(
        cursors.get_new_cursors(cursor_log.read(), pending_rows)
    )
    return cursor_log.read(with_commit=True).withColumn("is_new", is_new).drop("commit")


def cursor_purge(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Delete all cursors older than a day and return the log with the latest ones flagged."""
    store = create_temp_store(spark, cursors=Dataset.of(spark, source).cursors)
    maintenance.purge_cursors(store, now or utc_now(), keep_latest=False)
    return cursors.mark_latest(store.cursors.read())


def cursor_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how far each server's processing lags behind its trace files."""
    data = Dataset.of(spark, source)
    return batches.compute_cursor_backlog(data.export, _load_resume_points(data))


def newest_raw_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 50 newest raw events per server."""
    return previews.newest_raw_events(Dataset.of(spark, source).raw_events)


def oldest_raw_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 10 oldest pending events in each server's failure batch."""
    data = Dataset.of(spark, source)
    resume_points = _load_resume_points(data).filter(col("feed") == FAILURE_FEED)
    return previews.oldest_raw_events(
        batches.get_pending_rows(data.export, resume_points)
    )


def capture_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods of more than six hours in which a server delivered no events."""
    data = Dataset.of(spark, source)
    return capture_health.find_capture_gaps(data.raw_events, data.servers)


def late_event_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lateness of out-of-order events per server."""
    return capture_health.profile_late_events(Dataset.of(spark, source).raw_events)


def lost_failures_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find failed logins that precede the cursor but are missing from the stored log."""
    data = Dataset.of(spark, source)
    return capture_health.find_missed_failures(
        data.raw_events, data.databases, data.cursors, data.failures
    )


def unread_trace_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find trace files with valid events that no incremental run will ever read."""
    data = Dataset.of(spark, source)
    return capture_health.find_unread_trace_files(
        load_login_attempts(data), load_active_files(data)
    )


def rollover_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data loss from reading only the active files on managed servers."""
    data = Dataset.of(spark, source)
    return capture_health.find_rollover_losses(
        data.raw_events, _load_managed_resume_points(data)
    )


def reject_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected events by server and reason."""
    data = Dataset.of(spark, source)
    return capture_health.summarize_rejects(triage_all(data.raw_events, data.databases))


def unknown_databases(spark: SparkSession, source: Source) -> DataFrame:
    """Find database IDs referenced by events but missing from the catalog snapshot."""
    data = Dataset.of(spark, source)
    return capture_health.find_unknown_databases(
        triage_all(data.raw_events, data.databases)
    )


def _load_managed_resume_points(data: Dataset) -> DataFrame:
    managed_files = filter_by_platform(load_active_files(data), data.servers, MANAGED)
    return batches.resume_points(managed_files, data.cursors)


def _load_resume_points(data: Dataset) -> DataFrame:
    return batches.resume_points(load_active_files(data), data.cursors)
