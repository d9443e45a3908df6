"""Maintenance jobs. Run them between incremental runs, as tables allow one writer at a time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatebook.distributed.workspace import checkpoint
from gatebook.operators import inventory, trace_files
from gatebook.operators.cursors import mark_expired
from gatebook.operators.event_log import compact_failure_log
from gatebook.operators.staging import number_staged_logins
from gatebook.schemas import EVENT_KEY
from gatebook.sources.exports import write_events
from gatebook.sources.landing import LandingArea
from gatebook.sources.store import Store


def compact_connections(store: Store) -> DataFrame:
    """Merge duplicate identities in the inventory.

    Returns the new rows with ``merged_rows``, computed lazily from the previous table version.
    """
    compacted = inventory.compact_inventory(store.connections.read())
    store.connections.replace(compacted)
    store.lookups.refresh()
    return compacted


def compact_failures(store: Store) -> DataFrame:
    """Deduplicate the failed-login log and compact it into a few files per day.

    Returns the new rows with ``copies``, computed lazily from the previous table version.
    """
    compacted = compact_failure_log(store.failures.read())
    store.failures.replace(compacted)
    store.lookups.refresh()
    return compacted


def compact_store(store: Store) -> None:
    """Compact both result tables, and merge the small appends of every other table."""
    compact_connections(store)
    compact_failures(store)
    for table in store.tables().values():
        table.compact()


def apply_database_renames(
    store: Store, old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Apply the database renames detected between two catalog snapshots to the inventory.

    Not idempotent: call it once per pair of snapshots, since a second call would revert swapped
    names. Returns the new rows with ``merged_rows`` and ``renamed_rows``.
    """
    renames = checkpoint(inventory.detect_database_renames(old_snapshot, new_snapshot))
    renamed = checkpoint(inventory.rename_databases(store.connections.read(), renames))
    store.connections.replace(renamed)
    store.lookups.refresh()
    return renamed


def expire_landed_files(
    landing: LandingArea,
    resume_points: DataFrame,
    limits: Mapping[str, int] = trace_files.ROLLOVER_LIMITS,
) -> DataFrame:
    """Remove the trace files that are beyond each feed's limit and precede its resume point.

    Returns every landed trace file with its ``n_rows`` and ``outcome``.
    """
    files = landing.trace_files()
    ranked = trace_files.rank_rollover_files(files, resume_points, limits)
    outcomes = checkpoint(
        trace_files.with_retention_outcomes(files, ranked, resume_points)
    )
    landing.remove(outcomes.filter(col("outcome") == "expired"))
    return outcomes


def purge_cursors(store: Store, now: datetime, *, keep_latest: bool = True) -> None:
    """Delete the expired cursors of both feeds."""
    cursors = mark_expired(store.cursors.read(), now, keep_latest=keep_latest)
    store.cursors.replace(cursors.filter(~col("is_expired")))


def retain_rollover_files(
    raw: DataFrame,
    active_files: DataFrame,
    target_path: str,
    limits: Mapping[str, int] = trace_files.ROLLOVER_LIMITS,
) -> DataFrame:
    """Export the events of each feed's newest files, and return the ranking of all its files."""
    files = trace_files.count_events(raw)
    ranked = checkpoint(trace_files.rank_rollover_files(files, active_files, limits))
    write_events(trace_files.filter_retained_events(raw, ranked), target_path)
    return ranked


def export_staged_logins(staged: DataFrame, path: str) -> DataFrame:
    """Write staged logins to a new directory for inspection, and return them as written.

    Reading the files in name order yields each server's rows sorted by ``sort_position``.
    """
    export_columns = [
        "event_ts",
        "fingerprint",
        "host_name",
        "program_name",
        "login_name",
    ]
    numbered = number_staged_logins(staged.select(*EVENT_KEY, *export_columns))
    export = numbered.select(*EVENT_KEY, "sort_position", *export_columns)
    export.orderBy("server_name", "sort_position").write.parquet(path)
    return staged.sparkSession.read.schema(export.schema).parquet(path)
