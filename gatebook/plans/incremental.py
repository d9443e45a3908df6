"""Incremental login and failure jobs: read new events, write them, and advance the cursors.

A run writes its data first and its cursors last. If it fails in between, the next run reprocesses
the same events. The writes are idempotent, so no event is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gatebook.distributed.workspace import checkpoint, checkpoint_to_parquet
from gatebook.functions.times import time_literal, utc_now
from gatebook.operators import previews, triage
from gatebook.operators.batches import Events, Files, get_pending_rows, resume_points
from gatebook.operators.cursors import CursorOrder, plan_cursor_changes
from gatebook.operators.inventory_steps import fingerprint_mismatches
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRules
from gatebook.operators.run_metrics import compute_run_metrics
from gatebook.operators.servers import MANAGED, flag_platform
from gatebook.operators.shred import deduplicate_events
from gatebook.operators.staging import (
    STAGING_COLUMNS,
    condense_logins,
    stage_first_daily_logins,
    number_staged_logins,
)
from gatebook.operators.trace_files import SESSION_FEEDS, active_trace_files
from gatebook.plans.loading import append_failures, quarantine, upsert_logins
from gatebook.schemas import EVENT_KEY, FAILURE_FEED, FEED_KEY, LOGIN_FEED, NAMES
from gatebook.sources.dataset import Catalog
from gatebook.sources.store import Store
from gatebook.sources.table import Table


@dataclass(frozen=True)
class RunOptions:
    """Run configuration. ``now`` is the report timestamp and the reference time for cursor expiry.

    ``session_feeds`` maps capture session names to feeds.
    """

    now: datetime = field(default_factory=utc_now)
    debug: bool = False
    files: Files = Files.ROLLOVER
    cursor_order: CursorOrder = CursorOrder.TIME
    program_rules: ProgramRules = DEFAULT_RULES
    session_feeds: Mapping[str, str] = field(default_factory=SESSION_FEEDS.copy)


@dataclass(frozen=True)
class RunResult:
    """Row counts per server and step, plus data samples for a debug run."""

    report: DataFrame
    samples: dict[str, DataFrame] = field(default_factory=dict)


def process_logins(
    raw: Events, catalog: Catalog, store: Store, options: RunOptions | None = None
) -> RunResult:
    """Merge the logins after each server's cursor into the inventory, and publish the changes."""
    options = options or RunOptions()
    resume_points = _load_resume_points(LOGIN_FEED, catalog, store, options)
    pending = get_pending_rows(raw, resume_points, options.files)
    triaged = triage.triage_logins(pending, catalog.databases, options.program_rules)
    batch = _materialize_batch(triaged, STAGING_COLUMNS)
    condensed = checkpoint(condense_logins(batch))
    previous_inventory = store.connections.read()
    # An imported inventory can contain duplicate identities, so the first run does a full rewrite.
    is_first_run = not store.login_reports.exists()

    quarantine(condensed, store)
    logins = triage.select_accepted_logins(condensed)
    changes = upsert_logins(logins, store, rewrite=is_first_run, now=options.now)
    summary = _summarise_batch(batch, options)
    cursor_steps = _advance_cursors(LOGIN_FEED, summary, store, options)

    staged = stage_first_daily_logins(batch)
    metrics = compute_run_metrics(
        resume_points,
        summary.select("server_name", "events_read", "events_rejected"),
        logins_staged=staged,
        identities_updated=changes.filter(col("change_type") == "updated"),
        identities_inserted=changes.filter(col("change_type") == "inserted"),
        **cursor_steps,
    )
    report = _write_run_report(metrics, store.login_reports, options)
    if not options.debug:
        return RunResult(report)
    samples = {
        "resume_points": resume_points,
        "newest_raw_events": _sort_sample(previews.newest_raw_events(pending)),
        "staged_logins": _sort_sample(number_staged_logins(staged), "sort_position"),
        "fingerprint_mismatches": fingerprint_mismatches(staged, previous_inventory),
        "recent_connections": _sort_sample(
            previews.recent_connections(store.connections.read())
        ),
    }
    return RunResult(report, samples)


def process_failures(
    raw: Events, catalog: Catalog, store: Store, options: RunOptions | None = None
) -> RunResult:
    """Append the failed logins after each server's cursor to the log."""
    options = options or RunOptions()
    resume_points = _load_resume_points(FAILURE_FEED, catalog, store, options)
    pending = get_pending_rows(raw, resume_points, options.files)
    triaged = triage.triage_failures(pending, catalog.databases)
    batch = _materialize_batch(triaged, [*NAMES, "client_address", "event_ts"])

    quarantine(batch, store)
    appended = append_failures(
        deduplicate_events(triage.select_accepted_failures(batch)), store
    )
    summary = _summarise_batch(batch, options)
    cursor_steps = _advance_cursors(FAILURE_FEED, summary, store, options)

    metrics = compute_run_metrics(
        resume_points,
        summary.drop("feed", "mark"),
        failures_appended=appended,
        **cursor_steps,
    ).withColumn("already_stored", col("accepted") - col("failures_appended"))
    report = _write_run_report(metrics, store.failure_reports, options)
    if not options.debug:
        return RunResult(report)
    samples = {
        "resume_points": resume_points,
        "oldest_raw_events": _sort_sample(previews.oldest_raw_events(pending)),
        "recent_failures": _sort_sample(
            previews.recent_failures(store.failures.read())
        ),
    }
    return RunResult(report, samples)


def _load_resume_points(
    feed: str, catalog: Catalog, store: Store, options: RunOptions
) -> DataFrame:
    active_files = active_trace_files(
        catalog.sessions, catalog.targets, options.session_feeds
    )
    if options.files is Files.BY_PLATFORM:
        if catalog.servers is None:
            raise ValueError(
                "reading by platform needs a catalog with the list of servers"
            )
        active_files = flag_platform(
            active_files, catalog.servers, MANAGED, "is_managed"
        )
    feed_files = active_files.filter(col("feed") == feed)
    return resume_points(feed_files, store.cursors.read(), options.cursor_order)


def _materialize_batch(triaged: DataFrame, detail_columns: Sequence[str]) -> DataFrame:
    """Checkpoint a triaged batch without a shuffle. Filtered events keep only their position."""
    masked_columns = [
        when(~triage.is_filtered(), col(name)).alias(name) for name in detail_columns
    ]
    base_columns = [
        "feed",
        *EVENT_KEY,
        "timestamp_utc",
        *triage.TRIAGE_COLUMNS,
        "event_data",
    ]
    return checkpoint_to_parquet(triaged.select(*base_columns, *masked_columns))


def _summarise_batch(batch: DataFrame, options: RunOptions) -> DataFrame:
    """Compute each server's high-water ``mark`` and event counts by triage outcome."""
    events = batch.select(
        "feed",
        *EVENT_KEY,
        "timestamp_utc",
        triage.is_rejected().alias("is_rejected"),
        triage.is_filtered().alias("is_filtered"),
    )
    return checkpoint(
        events.distinct()
        .groupBy(*FEED_KEY)
        .agg(
            F.max(options.cursor_order.key()).alias("mark"),
            count("*").alias("events_read"),
            count_if("is_rejected").alias("events_rejected"),
            count_if("is_filtered").alias("events_filtered"),
            count_if(~col("is_rejected") & ~col("is_filtered")).alias("accepted"),
        )
    )


def _advance_cursors(
    feed: str, summary: DataFrame, store: Store, options: RunOptions
) -> dict[str, DataFrame]:
    """Add the feed's new cursors and purge expired ones in a single write.

    Each server's latest cursor is never purged.
    """
    high_water_marks = summary.select(*FEED_KEY, "mark.*")
    action = col("fate")
    cursors = checkpoint(
        plan_cursor_changes(
            store.cursors.read(),
            high_water_marks,
            feed,
            options.now,
            options.cursor_order,
        )
    )
    if not cursors.filter(action != "kept").isEmpty():
        store.cursors.replace(cursors.filter(action != "purged"))
    return {
        "cursors_purged": cursors.filter(action == "purged"),
        "cursors_written": cursors.filter(action == "written"),
    }


def _write_run_report(
    metrics: DataFrame, report_table: Table, options: RunOptions
) -> DataFrame:
    commit = report_table.append(
        metrics.withColumn("run_at", time_literal(options.now))
    )
    return report_table.read_commit(commit)


def _sort_sample(sample: DataFrame, sort_col: str = "row_rank") -> DataFrame:
    return sample.orderBy("server_name", sort_col)
