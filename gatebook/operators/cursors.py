"""The cursor log: the read position of each server's feed, with one row per non-empty run."""

from __future__ import annotations

from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from gatebook.functions.times import as_utc, time_literal
from gatebook.schemas import CURSORS, FEED_KEY

RETENTION = timedelta(hours=24)
CURSOR_COLUMNS = ["cursor_ts", "cursor_file", "cursor_offset"]


class CursorOrder(Enum):
    """The sort order for cursors. Use the same order for the lifetime of a cursor log.

    With ``TIME``, late-written events can fall after the cursor and are re-read, which is harmless.
    ``POSITION`` avoids that, but requires file names to increase monotonically across reinstalls.
    """

    TIME = ("timestamp_utc",)
    POSITION = ("file_name", "file_offset")

    def key(self) -> Column:
        """Return the sort key for this order, a struct of the row's timestamp and position."""
        return struct(
            *dict.fromkeys([*self.value, "timestamp_utc", "file_name", "file_offset"])
        )


def get_latest_positions(
    df: DataFrame, order: CursorOrder = CursorOrder.TIME
) -> DataFrame:
    """Return the latest row for each server and feed, as a cursor.

    For the cursor log this is the resume point; for a batch of events it is the high-water mark.
    """
    latest = df.groupBy(*FEED_KEY).agg(F.max(order.key()).alias("latest"))
    return latest.select(*FEED_KEY, "latest.*").select(*CURSORS.names)


def get_latest_cursors(
    cursors: DataFrame, order: CursorOrder = CursorOrder.TIME
) -> DataFrame:
    """Return each feed's resume point as ``cursor_ts``, ``cursor_file`` and ``cursor_offset``."""
    return get_latest_positions(cursors, order).toDF(*FEED_KEY, *CURSOR_COLUMNS)


def is_at_cursor() -> Column:
    """Check whether an event joined with ``get_latest_cursors`` is in the cursor's block."""
    return _position("file_name", "file_offset") == _position(
        "cursor_file", "cursor_offset"
    )


def is_past_cursor() -> Column:
    """Check whether an event joined with ``get_latest_cursors`` is after the cursor's block."""
    return _position("file_name", "file_offset") > _position(
        "cursor_file", "cursor_offset"
    )


def get_new_cursors(
    cursors: DataFrame, batch: DataFrame, order: CursorOrder = CursorOrder.TIME
) -> DataFrame:
    """Return the high-water marks of ``batch`` that are not yet in the cursor log."""
    high_water_marks = get_latest_positions(batch, order)
    return high_water_marks.join(
        cursors, [*FEED_KEY, *order.value], "left_anti"
    ).select(*CURSORS.names)


def mark_latest(cursors: DataFrame, order: CursorOrder = CursorOrder.TIME) -> DataFrame:
    """Add ``is_latest``: whether a run would resume from this row."""
    latest = get_latest_positions(cursors, order).withColumn("is_latest", lit(True))
    return cursors.join(latest, CURSORS.names, "left").fillna({"is_latest": False})


def mark_expired(
    cursors: DataFrame,
    now: datetime,
    *,
    keep_latest: bool = True,
    retention: timedelta = RETENTION,
    order: CursorOrder = CursorOrder.TIME,
) -> DataFrame:
    """Add ``is_expired``: whether the row predates the current hour by more than ``retention``.

    Without ``keep_latest``, a server that was idle for a day loses its only cursor, and its next
    run re-reads all its files.
    """
    is_past_retention = _is_past_retention(now, retention)
    if not keep_latest:
        return cursors.withColumn("is_expired", is_past_retention)
    marked = mark_latest(cursors, order)
    return marked.withColumn("is_expired", is_past_retention & ~col("is_latest")).drop(
        "is_latest"
    )


def plan_cursor_changes(
    cursors: DataFrame,
    high_water_marks: DataFrame,
    feed: str,
    now: datetime,
    order: CursorOrder,
) -> DataFrame:
    """Assign an action (``fate``) to stored cursors and a run's high-water marks in one shuffle.

    New marks are ``written``. Expired cursors of ``feed`` are ``purged``, except for each server's
    latest, and all others are ``kept``. The log contains about a day of runs per feed.
    """
    is_stored = col("is_stored")
    combined = cursors.withColumn("is_stored", lit(True)).unionByName(
        high_water_marks.select(*CURSORS.names, lit(False).alias("is_stored"))
    )
    latest_key = F.max(when(is_stored, order.key())).over(Window.partitionBy(*FEED_KEY))
    exists_in_log = bool_or(is_stored).over(Window.partitionBy(*FEED_KEY, *order.value))
    should_purge = (
        (col("feed") == feed)
        & _is_past_retention(now, RETENTION)
        & (order.key() < latest_key)
    )
    stored_action = when(should_purge, "purged").otherwise("kept")
    action = when(is_stored, stored_action).when(~exists_in_log, "written")
    return combined.select(*CURSORS.names, action.alias("fate")).filter(
        col("fate").isNotNull()
    )


def _is_past_retention(now: datetime, retention: timedelta) -> Column:
    cutoff = as_utc(now).replace(minute=0, second=0, microsecond=0) - retention
    return col("timestamp_utc") < time_literal(cutoff)


def _position(file_col: str, offset_col: str) -> Column:
    return struct(col(file_col).alias("file"), col(offset_col).alias("offset"))
