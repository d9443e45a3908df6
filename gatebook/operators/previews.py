"""Previews of the newest or oldest rows per server, ranked in ``row_rank``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from gatebook.distributed.joins import broadcast_if_small
from gatebook.distributed.ranking import top_n_per_group
from gatebook.distributed.workspace import checkpoint
from gatebook.operators.event_log import compact_failure_log, deduplicate_failures
from gatebook.operators.shred import deduplicate_events
from gatebook.schemas import CONNECTIONS, EVENT_KEY, FAILURES


def newest_raw_events(raw: DataFrame, n: int = 50) -> DataFrame:
    """Return each server's ``n`` newest events, for inspecting incoming data."""
    return _top_raw_events(raw, desc, n)


def oldest_raw_events(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return each server's ``n`` oldest events, for inspecting the backlog."""
    return _top_raw_events(raw, asc, n)


def recent_connections(connections: DataFrame, n: int = 250) -> DataFrame:
    """Return each server's ``n`` most recently seen inventory rows."""
    tiebreakers = [
        name for name in CONNECTIONS.names if name not in ("server_name", "last_seen")
    ]
    return top_n_per_group(
        connections, ["server_name"], [desc("last_seen"), *tiebreakers], n
    )


def recent_failures(failures: DataFrame, n: int = 100) -> DataFrame:
    """Return each server's ``n`` newest failed logins."""
    ranks = _rank_events(deduplicate_failures(failures), "event_ts", desc, n)
    return compact_failure_log(failures.join(ranks, EVENT_KEY)).select(
        *FAILURES.names, "row_rank"
    )


def _top_raw_events(
    raw: DataFrame, direction: Callable[[str], Column], n: int
) -> DataFrame:
    ranks = _rank_events(deduplicate_events(raw), "timestamp_utc", direction, n)
    return deduplicate_events(raw.join(ranks, EVENT_KEY)).select(
        *EVENT_KEY, "row_rank", "timestamp_utc", "event_data"
    )


def _rank_events(
    events: DataFrame, time_col: str, direction: Callable[[str], Column], n: int
) -> DataFrame:
    """Rank on keys and timestamps only, so that XML is shuffled only for the top ``n`` events."""
    sort_cols = [direction(name) for name in (time_col, *EVENT_KEY)]
    top_events = top_n_per_group(
        events.select(*EVENT_KEY, time_col), ["server_name"], sort_cols, n
    )
    return broadcast_if_small(checkpoint(top_events.drop(time_col)))
