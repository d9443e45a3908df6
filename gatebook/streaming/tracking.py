"""Incrementally update the inventory and the failed-login log from a stream of raw events.

These streams use the target table itself as their state. They have no watermark, so late events
are never dropped, and batch replays are idempotent.

Each batch calls ``databases`` to get the catalog, so a refresh takes effect without a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from gatebook.distributed.workspace import checkpoint
from gatebook.functions.identity import identity_columns, identity_key
from gatebook.operators.inventory import get_affected_rows, build_inventory
from gatebook.operators.inventory_steps import update_last_seen
from gatebook.operators.program_rules import DEFAULT_RULES, ProgramRules
from gatebook.operators.triage import clean_logins_with_duplicates
from gatebook.plans.loading import load_events, load_failures, load_logins
from gatebook.schemas import IDENTITY, IDENTITY_FIELDS, INT, TIME, schema
from gatebook.sources.exports import repartition_small_scan
from gatebook.sources.store import Store
from gatebook.sources.table import TableLayout, Table
from gatebook.streaming.runner import Runner

FORWARD_INVENTORY = TableLayout(
    schema(IDENTITY_FIELDS, first_seen=TIME, last_seen=TIME, inserted_by_batch=INT),
    upsert_key=identity_key,
)


def stream_events(
    events: DataFrame,
    databases: Callable[[], DataFrame],
    store: Store,
    runner: Runner,
    rules: ProgramRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Combine ``stream_inventory`` and ``stream_failures``, reading each event once."""
    return runner.for_each_batch(
        events, lambda batch_df: load_events(batch_df, databases(), store, rules)
    )


def stream_inventory(
    events: DataFrame,
    databases: Callable[[], DataFrame],
    store: Store,
    runner: Runner,
    rules: ProgramRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert each batch into the inventory. A late login corrects stored timestamps it predates."""
    return runner.for_each_batch(
        events, lambda batch_df: load_logins(batch_df, databases(), store, rules)
    )


def stream_failures(
    events: DataFrame, databases: Callable[[], DataFrame], store: Store, runner: Runner
) -> StreamingQuery:
    """Append each failed login to the log exactly once, even if it is redelivered."""
    return runner.for_each_batch(
        events, lambda batch_df: load_failures(batch_df, databases(), store)
    )


def stream_forward_inventory(
    events: DataFrame,
    databases: Callable[[], DataFrame],
    table: Table,
    runner: Runner,
    rules: ProgramRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain an inventory with the ``FORWARD_INVENTORY`` layout, without retroactive corrections.

    A late login inserts a new identity but does not update an existing one. Names are stored
    normalized and batches are numbered from 1.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = build_inventory(
            clean_logins_with_duplicates(
                repartition_small_scan(batch_df), databases(), rules
            )
        )
        incoming = checkpoint(
            incoming.select(*identity_columns(), "first_seen", "last_seen")
        )
        existing = checkpoint(get_affected_rows(table.read(), incoming))
        updated = update_last_seen(
            existing, incoming.withColumnRenamed("last_seen", "event_ts")
        )
        new_identities = incoming.join(existing, IDENTITY, "left_anti")
        inserted = new_identities.withColumn("inserted_by_batch", lit(batch_id + 1))
        table.append(updated.filter("touched").drop("touched").unionByName(inserted))

    return runner.start(events.writeStream.foreachBatch(upsert_batch))


def stream_copy(
    events: DataFrame, path: str, runner: Runner, run_number: int
) -> StreamingQuery:
    """Copy each row exactly once to a Parquet sink, tagged with the run that read it."""
    tagged = events.withColumn("run_number", lit(run_number))
    return runner.start(tagged.writeStream.format("parquet").option("path", path))


def summarize_copy_runs(copied_events: DataFrame) -> DataFrame:
    """Return row counts, event counts and time ranges per ``stream_copy`` run and server."""
    return copied_events.groupBy("run_number", "server_name").agg(
        count("*").alias("n_rows"),
        count_distinct("file_name", "file_offset", "event_seq").alias("n_events"),
        F.min("timestamp_utc").alias("first_ts"),
        F.max("timestamp_utc").alias("last_ts"),
    )
