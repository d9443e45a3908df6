"""The connection inventory: one row per identity, with when it was first and last seen.

``last_seen`` is the *first* login of the latest active day, so a row changes at most once a day.

A login is one sighting of its identity and a stored row is two, at ``first_seen`` and at
``last_seen``. The inventory is an aggregate over sightings that ignores order and repeats, which is
why batches may be cut anywhere, arrive late, or be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from gatebook.distributed.joins import broadcast_if_small, join_dimension
from gatebook.functions.identity import (
    identity_fingerprint,
    earliest_time_on_latest_day,
    identity_columns,
    identity_key,
)
from gatebook.functions.text import fold
from gatebook.operators.triage import MAX_NAME_LENGTH
from gatebook.schemas import CONNECTIONS, IDENTITY, NAMES


def build_inventory(logins: DataFrame) -> DataFrame:
    """The inventory that clean ``logins`` give on their own."""
    return _aggregate_by_identity(_login_observations(logins))


def compact_inventory(connections: DataFrame) -> DataFrame:
    """Merge the rows that repeat an identity; ``merged_rows`` says how many there were."""
    return _aggregate_by_identity(
        _stored_observations(connections), merged_rows=expr("count(*) div 2")
    )


def detect_database_renames(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per server, each folded ``old_name`` whose id has a storable ``new_name`` in ``later``.

    A name that several ids share goes with the smallest. A mere respelling is no rename.
    """
    by_name = earlier.groupBy("server_name", fold("database_name").alias("old_name"))
    new_name = col("database_name")
    return (
        by_name.agg(F.min("database_id").alias("database_id"))
        .join(later, ["server_name", "database_id"])
        .filter(
            (fold(new_name) != col("old_name")) & (length(new_name) <= MAX_NAME_LENGTH)
        )
        .select("server_name", "old_name", new_name.alias("new_name"))
    )


def rename_databases(connections: DataFrame, renames: DataFrame) -> DataFrame:
    """``compact_inventory`` after all ``renames`` at once, with a count of ``renamed_rows``."""
    keyed = connections.withColumn("old_name", fold("database_name"))
    renamed = join_dimension(
        keyed, renames, ["server_name", "old_name"], "left"
    ).withColumn("database_name", coalesce("new_name", "database_name"))
    return _aggregate_by_identity(
        _stored_observations(renamed, "new_name"),
        merged_rows=expr("count(*) div 2"),
        renamed_rows=expr("count(new_name) div 2"),
    )


def merge_logins(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """The inventory after clean ``logins``, beside each identity's times before them.

    ``old_first_seen`` and ``old_last_seen`` are null for an identity that was not stored, and
    ``differs`` says whether the logins changed a time or the spelling.
    """
    is_stored = col("is_stored")
    merged = _aggregate_by_identity(
        _stored_observations(connections).unionByName(_login_observations(logins)),
        old=F.min(when(is_stored, _first_seen_struct())),
        old_last_seen=earliest_time_on_latest_day(when(is_stored, col("seen_at"))),
    )
    same_start = col("old").eqNullSafe(struct("first_seen", *NAMES))
    differs = ~same_start | (col("last_seen") != col("old_last_seen"))
    before = {"old_first_seen": col("old.first_seen"), "differs": differs}
    return merged.withColumns(before).drop("old")


def get_affected_rows(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """The inventory rows of the identities that occur in ``logins``."""
    seen = broadcast_if_small(
        logins.select(identity_key().alias("identity")).distinct()
    )
    keyed = connections.withColumn("identity", identity_key())
    return keyed.join(seen, "identity", "left_semi").drop("identity")


def inventory_changes(merged: DataFrame) -> DataFrame:
    """The identities, folded, that ``merge_logins`` inserted or whose times it moved."""
    moved = (col("first_seen") != col("old_first_seen")) | (
        col("last_seen") != col("old_last_seen")
    )
    change = when(col("old_first_seen").isNull(), "inserted").when(moved, "updated")
    return merged.select(
        *identity_columns(),
        change.alias("change_type"),
        "old_first_seen",
        "old_last_seen",
        col("first_seen").alias("new_first_seen"),
        col("last_seen").alias("new_last_seen"),
    ).filter(col("change_type").isNotNull())


def fingerprint_collisions(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """The identities, folded, that share their fingerprint with another on the same server."""
    stored = connections.select(*identity_columns(), lit(True).alias("is_stored"))
    seen = logins.select(*identity_columns(), lit(False).alias("is_stored"))
    identities = (
        stored.unionByName(seen)
        .groupBy(*IDENTITY)
        .agg(bool_or("is_stored").alias("is_stored"))
        .withColumn("fingerprint", identity_fingerprint())
    )
    group_size = count("*").over(Window.partitionBy("server_name", "fingerprint"))
    return identities.select(
        *IDENTITY, "fingerprint", group_size.alias("group_size"), "is_stored"
    ).filter(col("group_size") > 1)


def _login_observations(logins: DataFrame) -> DataFrame:
    seen_at = col("event_ts").alias("seen_at")
    return logins.select(*IDENTITY, seen_at, lit(False).alias("is_stored"))


def _stored_observations(connections: DataFrame, *extras: str) -> DataFrame:
    seen_at = explode(array("first_seen", "last_seen")).alias("seen_at")
    return connections.select(*IDENTITY, seen_at, lit(True).alias("is_stored"), *extras)


def _first_seen_struct() -> Column:
    return struct(col("seen_at").alias("first_seen"), *NAMES)


def _aggregate_by_identity(sightings: DataFrame, **extras: Column) -> DataFrame:
    """One inventory row per identity, spelled as in its earliest sighting."""
    reduced = sightings.groupBy(*identity_columns()).agg(
        F.min(_first_seen_struct()).alias("earliest"),
        earliest_time_on_latest_day(col("seen_at")).alias("last_seen"),
        *[aggregate.alias(name) for name, aggregate in extras.items()],
    )
    spelled = reduced.select(
        "server_name", "is_dac", "earliest.*", "last_seen", *extras
    )
    return spelled.withColumn("fingerprint", identity_fingerprint()).select(
        *CONNECTIONS.names, *extras
    )
