"""Helpers for identities: a server, six normalized names and the admin connection (DAC) flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    max_by,
    md5,
    struct,
    substring,
    when,
)

from gatebook.functions.text import fold, fold_columns
from gatebook.functions.times import start_of_day
from gatebook.schemas import NAMES


def identity_columns() -> list[Column]:
    """Return the identity columns, with the names normalized."""
    return [col("server_name"), *fold_columns(*NAMES), col("is_dac")]


def identity_key() -> Column:
    """Return the identity as a struct join key, so rows can keep their unnormalized names."""
    return struct(*identity_columns())


def identity_fingerprint() -> Column:
    """Return a 32-bit hash of the normalized names and the DAC flag.

    For display and auditing only. Hashes can collide, so this is never used as a join key.
    """
    hash_input = concat_ws(
        "|", *map(fold, NAMES), when(col("is_dac"), "1").otherwise("0")
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long")


def earliest_time_on_latest_day(timestamp: Column) -> Column:
    """Aggregate to the earliest timestamp on the latest day present. This defines ``last_seen``."""
    day = start_of_day(timestamp)
    return max_by(timestamp, struct(day, day - timestamp))
