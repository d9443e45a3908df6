"""Load raw events into the store. Shared by backfills, incremental runs and streams.

Every step is idempotent: rerunning it with the same events leaves the stored result unchanged. A
step with nothing to write adds no commit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from gatebook.distributed.workspace import checkpoint, checkpoint_to_parquet
from gatebook.functions.times import time_literal, utc_now
from gatebook.operators import shred, triage
from gatebook.operators.inventory import (
    get_affected_rows,
    inventory_changes,
    merge_logins,
)
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRules
from gatebook.operators.staging import condense_logins
from gatebook.schemas import EVENT_KEY, FAILURES
from gatebook.sources.event_index import filter_new_events
from gatebook.sources.store import Store
from gatebook.sources.table import Table

# One day of upserts at 15-minute intervals.
UPSERTS_PER_REWRITE = 96


def load_events(
    raw: DataFrame,
    databases: DataFrame,
    store: Store,
    rules: ProgramRules = DEFAULT_RULES,
) -> None:
    """Load the inventory, the failed-login log and the quarantine in one pass over ``raw``."""
    triaged = _triage_and_materialize(raw, databases, rules)
    quarantine(triaged, store)
    _write_accepted(triaged, store)


def load_logins(
    raw: DataFrame,
    databases: DataFrame,
    store: Store,
    rules: ProgramRules = DEFAULT_RULES,
) -> None:
    """Upsert the logins in ``raw`` into the inventory, and quarantine invalid events."""
    triaged = checkpoint(condense_logins(triage.triage_logins(raw, databases, rules)))
    quarantine(triaged, store)
    upsert_logins(triage.select_accepted_logins(triaged), store)


def load_failures(raw: DataFrame, databases: DataFrame, store: Store) -> None:
    """Append the new failures in ``raw`` to the log, and quarantine invalid events."""
    relevant_events = triage.triage_failures(raw, databases).filter(
        ~triage.is_filtered()
    )
    triaged = checkpoint(
        shred.deduplicate_events(
            relevant_events.select(*FAILURES.names, *triage.TRIAGE_COLUMNS)
        )
    )
    quarantine(triaged, store)
    append_failures(triage.select_accepted_failures(triaged), store)


def retry_rejects(
    databases: DataFrame, store: Store, rules: ProgramRules = DEFAULT_RULES
) -> None:
    """Reprocess quarantined events after a catalog or rule fix.

    Events that are now valid are written first, then removed from quarantine.
    """
    triaged = _triage_and_materialize(
        store.rejects.read().select(*EVENT_KEY, "event_data"), databases, rules
    )
    _write_accepted(triaged, store)
    store.rejects.replace(triage.rejects(triaged))


def upsert_logins(
    logins: DataFrame,
    store: Store,
    *,
    rewrite: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert clean logins into the stored inventory, and return the changes.

    Normally only the identities in ``logins`` are merged, and only changed rows are written. After
    ``UPSERTS_PER_REWRITE`` upserts, or with ``rewrite``, the full inventory is merged and rewritten.

    Changes are appended to the change feed first, timestamped ``now``, so a failure between the two
    writes can duplicate changes but never lose them (at-least-once delivery).
    """
    table = store.connections
    existing, commits = table.read(), table.commits()
    n_upserts = commits[-1] - commits[0] if commits else 0
    rewrite = (
        rewrite
        or n_upserts >= UPSERTS_PER_REWRITE
        or (not n_upserts and existing.isEmpty())
    )
    merged = checkpoint(
        merge_logins(
            existing if rewrite else get_affected_rows(existing, logins), logins
        )
    )
    changes = inventory_changes(merged)
    timestamped_changes = changes.withColumn("run_at", time_literal(now or utc_now()))
    store.inventory_changes.append_if_any(timestamped_changes)
    if rewrite:
        table.replace(merged)
    else:
        table.append_if_any(merged.filter("differs"))
    store.lookups.refresh()
    return changes


def append_failures(failures: DataFrame, store: Store) -> DataFrame:
    """Append and return the ``failures`` not yet in the log. Expects deduplicated input."""
    appended = _append_new_events(store.failures, failures)
    store.lookups.refresh()
    return appended


def quarantine(triaged: DataFrame, store: Store) -> None:
    """Append the rejected events of a materialized, triaged DataFrame to the reject table."""
    if not triaged.filter(triage.is_rejected()).isEmpty():
        _append_new_events(store.rejects, triage.rejects(triaged))


def _append_new_events(table: Table, events: DataFrame) -> DataFrame:
    if not table.exists():
        return table.read_commit(table.append(events))
    new_events = checkpoint(filter_new_events(events, table))
    table.append_if_any(new_events)
    return new_events


def _triage_and_materialize(
    raw: DataFrame, databases: DataFrame, rules: ProgramRules
) -> DataFrame:
    relevant_events = triage.triage_all(raw, databases, rules).filter(
        ~triage.is_filtered()
    )
    return checkpoint_to_parquet(
        relevant_events.select(*FAILURES.names, "is_dac", *triage.TRIAGE_COLUMNS)
    )


def _write_accepted(triaged: DataFrame, store: Store) -> None:
    logins = condense_logins(triaged.filter(triage.is_accepted(triage.LOGIN)))
    upsert_logins(triage.select_accepted_logins(checkpoint(logins)), store)
    append_failures(
        shred.deduplicate_events(triage.select_accepted_failures(triaged)), store
    )
