"""Identify each server's trace files and apply rollover retention."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from gatebook.distributed.joins import join_dimension
from gatebook.distributed.running import (
    WindowFrame,
    running_sum,
    with_running_aggregates,
)
from gatebook.functions.documents import target_file_name
from gatebook.functions.file_names import is_rollover_file, trace_file_root
from gatebook.functions.text import fold
from gatebook.schemas import FAILURE_FEED, FEED_KEY, FILE_KEY, LOGIN_FEED

# Number of rollover files that a capture session retains.
ROLLOVER_LIMITS = {LOGIN_FEED: 3, FAILURE_FEED: 5}
# Default mapping of capture session name to feed. Override it for fleets with other session names.
SESSION_FEEDS = {LOGIN_FEED: LOGIN_FEED, FAILURE_FEED: FAILURE_FEED}


def get_session_targets(
    sessions: DataFrame,
    targets: DataFrame,
    session_feeds: Mapping[str, str] = SESSION_FEEDS,
) -> DataFrame:
    """Return each target's XML for the sessions in ``session_feeds``, matched on folded names."""
    if not session_feeds or not {*session_feeds.values()} <= {LOGIN_FEED, FAILURE_FEED}:
        raise ValueError(f"map session names to {LOGIN_FEED!r} or {FAILURE_FEED!r}")
    cases = [
        when(fold("name") == fold(lit(name)), feed)
        for name, feed in session_feeds.items()
    ]
    feeds = sessions.select("server_name", "address", coalesce(*cases).alias("feed"))
    keyed_targets = targets.withColumnRenamed("event_session_address", "address")
    return (
        feeds.filter(col("feed").isNotNull())
        .join(keyed_targets, ["server_name", "address"])
        .select(*FEED_KEY, "target_data")
    )


def active_trace_files(
    sessions: DataFrame,
    targets: DataFrame,
    session_feeds: Mapping[str, str] = SESSION_FEEDS,
) -> DataFrame:
    """Return the ``active_file`` and the rollover ``file_root`` for each server and feed."""
    return (
        get_session_targets(sessions, targets, session_feeds)
        .groupBy(*FEED_KEY)
        .agg(F.min(target_file_name(col("target_data"))).alias("active_file"))
        .filter(col("active_file").isNotNull())
        .withColumn("file_root", trace_file_root(col("active_file")))
    )


def count_events(raw: DataFrame) -> DataFrame:
    """Count the distinct events in each trace file as ``n_events``."""
    return raw.groupBy(*FILE_KEY).agg(
        count_distinct("file_offset", "event_seq").alias("n_events")
    )


def rank_rollover_files(
    files: DataFrame,
    active_files: DataFrame,
    limits: Mapping[str, int] = ROLLOVER_LIMITS,
) -> DataFrame:
    """Rank each feed's ``files`` newest first and flag those within its limit as ``kept``.

    File names sort in creation order, so event timestamps are not used.
    """
    feed_files = (
        files.join(active_files, "server_name")
        .filter(is_rollover_file(col("file_name"), col("file_root")))
        .withColumn("one", lit(1))
    )
    with_newer_count = with_running_aggregates(
        feed_files, FEED_KEY, ["file_name"], newer=running_sum("one", WindowFrame.LATER)
    )
    rank = (col("newer") + 1).cast("int")
    limit = coalesce(
        *[when(col("feed") == feed, n) for feed, n in limits.items()], rank
    )
    non_key_columns = files.drop(*FILE_KEY).columns
    return with_newer_count.select(
        *FEED_KEY,
        "file_name",
        rank.alias("file_rank"),
        (rank <= limit).alias("kept"),
        *non_key_columns,
    )


def with_retention_outcomes(
    files: DataFrame, ranked_files: DataFrame, resume_points: DataFrame
) -> DataFrame:
    """Add each file's ``outcome``: ``expired``, ``kept``, or ``untracked`` if it is in no feed.

    A file expires once, in every feed it belongs to, it is beyond the retention limit and the
    cursor has advanced to a later file.
    """
    is_expired = ~col("kept") & (col("file_name") < col("cursor_file"))
    outcome = when(count_if(is_expired) == count("*"), "expired").otherwise("kept")
    file_outcomes = (
        ranked_files.join(resume_points, FEED_KEY)
        .groupBy(*FILE_KEY)
        .agg(outcome.alias("outcome"))
    )
    return files.join(file_outcomes, FILE_KEY, "left").fillna({"outcome": "untracked"})


def filter_retained_events(raw: DataFrame, ranked_files: DataFrame) -> DataFrame:
    """Keep the raw events from files within the rollover retention limit."""
    return join_dimension(
        raw, ranked_files.filter("kept").select(*FILE_KEY), FILE_KEY, "left_semi"
    )
