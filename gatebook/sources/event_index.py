"""Deduplicate incoming events against a table without a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from gatebook.schemas import EVENT_KEY, FILE_KEY
from gatebook.sources.mirror import MaterializedView
from gatebook.sources.table import Table


def trace_file_index(table: Table) -> MaterializedView:
    """Return an index mapping each trace file to the table partitions that contain its events."""
    return MaterializedView(
        table,
        "files",
        lambda df: df.select(*FILE_KEY, *_partition_columns(table)).distinct(),
    )


def filter_new_events(events: DataFrame, table: Table) -> DataFrame:
    """Filter ``events`` (one row per event) to those whose key is not already in ``table``.

    Only partitions containing events from the same trace files are read. Pruning by event date
    would miss a stored duplicate whose timestamp was rounded into the next day.
    """
    index = trace_file_index(table)
    trace_files = events.select(*FILE_KEY).distinct()
    index.refresh()
    matched_partitions = index.read(table.live()).join(
        trace_files, FILE_KEY, "left_semi"
    )
    partition_cols = _partition_columns(table)
    partition_values = matched_partitions.agg(
        *[collect_set(col(name).cast("string")) for name in partition_cols]
    ).first()
    partition_filter = lit(True)
    for name, values in zip(partition_cols, partition_values):
        partition_filter &= col(name).cast("string").isin(values)
    existing_keys = table.read(only=partition_filter).select(*EVENT_KEY).distinct()
    return events.join(existing_keys, EVENT_KEY, "left_anti")


def _partition_columns(table: Table) -> list[str]:
    return ["commit", "event_date"] if table.layout.by_day_of else ["commit"]
