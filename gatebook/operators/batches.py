"""Selection of pending events for incremental runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from gatebook.distributed.joins import join_dimension
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.file_names import is_rollover_file
from gatebook.functions.times import to_seconds
from gatebook.operators.cursors import (
    CURSOR_COLUMNS,
    CursorOrder,
    is_at_cursor,
    is_past_cursor,
    get_latest_cursors,
)
from gatebook.schemas import EVENT_KEY, FEED_KEY, FILE_KEY, RAW_EVENTS


class Files(Enum):
    """Which of a feed's trace files a run reads.

    ``CURRENT`` suits managed servers, which expose only their active file. It misses any events
    still unread when a file rolls over. ``BY_PLATFORM`` uses ``CURRENT`` for feeds marked
    ``is_managed`` and ``ROLLOVER`` for the rest.
    """

    ROLLOVER = auto()
    CURRENT = auto()
    BY_PLATFORM = auto()


class EventSource(Protocol):
    """Raw events stored in independently readable units (*holders*), e.g. files or deliveries."""

    def blocks(self) -> DataFrame:
        """Return each block's server, file name, offset and ``holder``. May contain duplicates."""

    def read_holders(self, holders: Sequence) -> DataFrame:
        """Read the raw rows from the given holders."""


Events = DataFrame | EventSource


@dataclass(frozen=True)
class _DataFrameEventSource:
    raw: DataFrame

    def blocks(self) -> DataFrame:
        return self.raw.select(*FILE_KEY, "file_offset", lit(0).alias("holder"))

    def read_holders(self, holders: Sequence) -> DataFrame:
        return self.raw if holders else self.raw.limit(0)


def resume_points(
    active_files: DataFrame, cursors: DataFrame, order: CursorOrder = CursorOrder.TIME
) -> DataFrame:
    """Add ``cursor_ts``, ``cursor_file`` and ``cursor_offset``, if any, to active trace files."""
    return checkpoint(
        active_files.join(get_latest_cursors(cursors, order), FEED_KEY, "left")
    )


def join_events_to_feeds(
    raw: DataFrame, feeds: DataFrame, scope: Files = Files.ROLLOVER
) -> DataFrame:
    """Join each raw row to every row of ``feeds`` whose trace files contain it."""
    is_current = col("file_name") == col("active_file")
    is_rollover = is_rollover_file(col("file_name"), col("file_root"))
    scope_filters = {
        Files.ROLLOVER: is_rollover,
        Files.CURRENT: is_current,
        Files.BY_PLATFORM: when(col("is_managed"), is_current).otherwise(is_rollover),
    }
    return join_dimension(raw, feeds, ["server_name"]).filter(scope_filters[scope])


def get_pending_rows(
    raw: Events, resume_points: DataFrame, scope: Files = Files.ROLLOVER
) -> DataFrame:
    """Return the pending raw rows with their ``feed`` and ``read_mode``, without deduplicating.

    A feed is ``resumed`` after the block that its cursor points to. If that block no longer exists,
    progress is unknown, so the feed is re-read as a ``fallback``. Without a cursor it is read in
    ``full``.

    Selection uses block positions only, and only the holders of pending blocks are then read.
    Their count is bounded by the number of files that Spark lists for any scan of the source.
    """
    source = _DataFrameEventSource(raw) if isinstance(raw, DataFrame) else raw
    can_resume = col("resumes")
    pending_holders = checkpoint(
        join_events_to_feeds(source.blocks(), resume_points, scope)
        .groupBy(*resume_points.columns, "holder")
        .agg(
            bool_or(is_at_cursor()).alias("holds_cursor"),
            bool_or(is_past_cursor()).alias("has_later_blocks"),
        )
        .withColumn(
            "resumes", bool_or("holds_cursor").over(Window.partitionBy(*FEED_KEY))
        )
        .filter(~can_resume | col("has_later_blocks"))
    )
    (holders,) = pending_holders.agg(collect_set("holder")).first()
    feeds = pending_holders.select(*resume_points.columns, "resumes").distinct()
    mode = (
        when(can_resume, "resumed")
        .when(isnull("cursor_file"), "full")
        .otherwise("fallback")
    )
    return (
        join_events_to_feeds(source.read_holders(sorted(holders)), feeds, scope)
        .filter(~can_resume | is_past_cursor())
        .select("feed", *RAW_EVENTS.names, mode.alias("read_mode"))
    )


def get_pending_events(
    raw: Events, resume_points: DataFrame, scope: Files = Files.ROLLOVER
) -> DataFrame:
    """Return the result of ``get_pending_rows``, deduplicated by feed and event key."""
    return get_pending_rows(raw, resume_points, scope).dropDuplicates(
        ["feed", *EVENT_KEY]
    )


def compute_cursor_backlog(raw: Events, resume_points: DataFrame) -> DataFrame:
    """Compute pending counts and the cursor's lag behind the newest event, per server and feed."""
    backlog = (
        get_pending_events(raw, resume_points)
        .groupBy(*FEED_KEY)
        .agg(
            count("*").alias("pending_events"),
            count_distinct("file_name").alias("pending_files"),
            F.max("timestamp_utc").alias("newest_ts"),
        )
    )
    return (
        resume_points.select(*FEED_KEY, *CURSOR_COLUMNS)
        .join(backlog, FEED_KEY, "left")
        .fillna(0, ["pending_events", "pending_files"])
        .withColumn("lag_seconds", to_seconds(col("newest_ts") - col("cursor_ts")))
    )
