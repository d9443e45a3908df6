"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_micros`` and ``datetime`` literals all involve a time zone conversion. These
helpers use intervals instead, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    regexp_extract,
    timestamp_seconds,
)

MICROSECOND = timedelta(microseconds=1)
LEGACY_TICKS_PER_SECOND = 300


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def time_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def to_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return duration.cast("decimal(18, 6)").cast("double")


def to_instant(timestamp: Column) -> Column:
    """Convert a naive UTC timestamp to the timezone-aware type that watermarks require."""
    epoch_seconds = (timestamp - time_literal(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    return timestamp_seconds(epoch_seconds)


def to_event_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column, aliased as ``event_date``."""
    return col(timestamp_column).cast("date").alias("event_date")


def start_of_day(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the tumbling window index of ``timestamp``. ``duration`` must be whole seconds."""
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(
            f"a period must be a positive number of whole seconds, not {duration}"
        )
    elapsed_seconds = (timestamp - time_literal(datetime.min)).cast("long")
    return floor(elapsed_seconds / duration.total_seconds())


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its period, such as a minute or an hour."""
    return time_literal(datetime.min) + interval(duration) * period_number(
        timestamp, duration
    )


def parse_event_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction]Z``, truncating to microseconds; null if invalid."""
    naive_text = regexp_extract(
        text, r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}|(?=Z)))\d*Z\z", 1
    )
    return naive_text.try_cast("timestamp_ntz")


def legacy_time(time: Column) -> Column:
    """Round to the 1/300-second precision of legacy stores, then to the nearest millisecond."""
    second_start = period_start(time, timedelta(seconds=1))
    ticks = F.round(
        (time - second_start).cast("decimal(7, 6)") * LEGACY_TICKS_PER_SECOND
    )
    milliseconds = F.round(ticks * 1000 / LEGACY_TICKS_PER_SECOND).cast("int")
    return second_start + interval(timedelta(milliseconds=1)) * milliseconds
