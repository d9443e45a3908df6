"""Incremental inventory updates that do not rewrite history.

``inventory.merge_logins`` corrects history for late-arriving logins and merges duplicate rows.
These operators do neither: stored rows are unchanged, except that ``last_seen`` advances.
Identities are always matched on their columns, never on the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from gatebook.distributed.joins import join_skewed_lookup
from gatebook.distributed.running import (
    WindowFrame,
    running_min,
    running_sum,
    with_running_aggregates,
)
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.identity import (
    identity_fingerprint,
    earliest_time_on_latest_day,
    identity_key,
)
from gatebook.functions.times import start_of_day
from gatebook.schemas import CONNECTIONS, EVENT_KEY


def update_last_seen(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """Return all stored rows, updating ``last_seen`` and setting ``touched`` if a login qualifies.

    A login qualifies if it is after its identity's ``first_seen`` and on a later day than
    ``last_seen``. The first qualifying login of the latest day becomes the new ``last_seen``.
    """
    stored = _with_identity_key(connections)
    logins = _with_identity_key(logins).select("identity", "event_ts")
    latest = logins.groupBy("identity").agg(
        earliest_time_on_latest_day(col("event_ts")).alias("latest")
    )
    joined = join_skewed_lookup(stored, latest, ["identity"], "left")
    candidate_ts = when(col("latest") > col("first_seen"), col("latest"))

    # Only a corrupt row (last_seen before first_seen) can need a later login from that day.
    corrupt_rows = stored.filter(col("first_seen") > col("last_seen"))
    if not corrupt_rows.isEmpty():
        next_logins = _find_next_logins(corrupt_rows, logins)
        joined = join_skewed_lookup(
            checkpoint(joined), next_logins, ["identity", "first_seen"], "left"
        )
        candidate_ts = coalesce(candidate_ts, "next_login")

    should_update = candidate_ts.isNotNull() & (
        col("last_seen") < start_of_day(candidate_ts)
    )
    return joined.withColumns(
        {
            "last_seen": when(should_update, candidate_ts).otherwise(col("last_seen")),
            "touched": should_update,
        }
    ).select(*connections.columns, "touched")


def filter_new_identities(df: DataFrame, connections: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose identity is not in ``connections``."""
    existing_keys = _with_identity_key(connections).select("identity").distinct()
    return join_skewed_lookup(
        _with_identity_key(checkpoint(df)), existing_keys, ["identity"], "left_anti"
    ).drop("identity")


def build_new_connections(staged: DataFrame, connections: DataFrame) -> DataFrame:
    """Build an inventory row per staged login of a new identity, timestamped with ``event_ts``."""
    timestamp_cols = dict.fromkeys(["first_seen", "last_seen"], col("event_ts"))
    return (
        filter_new_identities(staged, connections)
        .withColumns(timestamp_cols)
        .select(*CONNECTIONS.names)
    )


def fingerprint_mismatches(staged: DataFrame, connections: DataFrame) -> DataFrame:
    """Find staged logins whose identity was already stored with a different fingerprint.

    Returns one row per login and mismatched fingerprint. ``stored_rows`` is a running count of rows
    with that fingerprint as of the login: joining each login to those rows would be quadratic.
    """
    keys = ["identity", "stored_fingerprint"]
    mismatched = _with_identity_key(
        connections.filter(col("fingerprint") != identity_fingerprint())
    ).select(
        "identity",
        col("fingerprint").alias("stored_fingerprint"),
        col("first_seen").alias("event_ts"),
    )
    first_mismatches = mismatched.groupBy(*keys).agg(F.min("event_ts").alias("since"))
    logins = (
        _with_identity_key(staged)
        .join(first_mismatches, "identity")
        .filter(col("since") <= col("event_ts"))
        .select(*keys, *EVENT_KEY, "fingerprint", "host_name", "login_name", "event_ts")
        .withColumn("is_login", lit(True))
    )
    mismatch_counts = (
        mismatched.groupBy(*keys, "event_ts").count().withColumn("is_login", lit(False))
    )
    timeline = with_running_aggregates(
        logins.unionByName(mismatch_counts, allowMissingColumns=True),
        keys,
        order=["event_ts", "is_login", *EVENT_KEY],
        stored_rows=running_sum("count"),
    )
    return timeline.filter("is_login").select(
        *EVENT_KEY,
        "stored_fingerprint",
        "fingerprint",
        "stored_rows",
        "host_name",
        "login_name",
        "event_ts",
    )


def _with_identity_key(df: DataFrame) -> DataFrame:
    return df.withColumn("identity", identity_key())


def _find_next_logins(stored: DataFrame, logins: DataFrame) -> DataFrame:
    """Find each identity's ``next_login`` strictly after each ``first_seen`` in ``stored``."""
    first_seen_times = stored.select(
        "identity", col("first_seen").alias("at"), "first_seen"
    )
    login_times = logins.withColumn("at", col("event_ts"))
    # Logins have a null ``first_seen``, so they sort before stored rows with the same timestamp.
    timeline = with_running_aggregates(
        first_seen_times.unionByName(login_times, allowMissingColumns=True).distinct(),
        ["identity"],
        order=["at", "first_seen"],
        next_login=running_min("event_ts", WindowFrame.LATER),
    )
    return timeline.filter(isnotnull("first_seen")).select(
        "identity", "first_seen", "next_login"
    )
