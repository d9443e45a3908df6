"""Reduce triaged logins to the rows that can change the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gatebook.distributed.ranking import first_per_group
from gatebook.distributed.running import running_sum, with_running_aggregates
from gatebook.functions.identity import identity_fingerprint
from gatebook.functions.text import fold
from gatebook.functions.times import to_event_date
from gatebook.operators.triage import (
    LOGIN,
    TRIAGE_COLUMNS,
    select_accepted_logins,
    is_filtered,
    is_rejected,
)
from gatebook.schemas import EVENT_KEY, NAMES

_REPORTED_TEXT_COLUMNS = [
    "host_name",
    "client_app_name",
    "username",
    "nt_user_name",
    "original_login_name",
    "is_dac",
    "is_cached",
]
# Columns of triaged logins required for staging and condensing.
STAGING_COLUMNS = list(
    dict.fromkeys([*NAMES, *_REPORTED_TEXT_COLUMNS, "database_id", "event_ts"])
)


def stage_first_daily_logins(triaged: DataFrame) -> DataFrame:
    """Stage the first login per day and combination of client attributes, with its fingerprint.

    Grouping uses the values the server reported, before program names are normalized, so the same
    identity can be staged more than once per day.
    """
    group_key = struct(
        to_event_date("event_ts"), "database_id", *map(fold, _REPORTED_TEXT_COLUMNS)
    )
    logins = triaged.filter(col("event_kind") == LOGIN).select(
        *EVENT_KEY,
        *NAMES,
        "is_dac",
        "event_ts",
        *TRIAGE_COLUMNS,
        group_key.alias("combination"),
    )
    first_logins = first_per_group(
        logins, ["server_name", "combination"], ["event_ts", *EVENT_KEY]
    )
    return select_accepted_logins(first_logins).withColumn(
        "fingerprint", identity_fingerprint()
    )


def number_staged_logins(staged: DataFrame) -> DataFrame:
    """Add ``sort_position``, a per-server row number ordered by time, fingerprint and event key."""
    numbered = with_running_aggregates(
        staged.withColumn("one", lit(1)),
        keys=["server_name"],
        order=["event_ts", "fingerprint", "file_name", "file_offset", "event_seq"],
        sort_position=running_sum("one"),
    )
    return numbered.drop("one")


def condense_logins(triaged: DataFrame) -> DataFrame:
    """Pre-aggregate triaged logins for the inventory and quarantine writes.

    Rejected events keep their event key and XML. Accepted events are reduced to the earliest
    timestamp per day and exact spelling of the names, without an event key. The result is small
    enough to persist while both tables are written.
    """
    reject_only_columns = [
        when(is_rejected(), col(name)).alias(name)
        for name in ("file_name", "file_offset", "event_seq", "event_data")
    ]
    return (
        triaged.filter(~is_filtered())
        .groupBy(
            "server_name",
            *NAMES,
            "is_dac",
            to_event_date("event_ts"),
            *TRIAGE_COLUMNS,
            *reject_only_columns,
        )
        .agg(F.min("event_ts").alias("event_ts"))
    )
