"""Root cause analysis for failed logins: server-side causes, stale passwords, unknown accounts, typos.

``failures`` has one row per event, as returned by ``event_log.deduplicate_failures``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    levenshtein,
    size,
    sort_array,
    zip_with,
)

from gatebook.distributed.columns import with_columns_evaluated_once
from gatebook.distributed.joins import flag_matches, join_skewed_lookup
from gatebook.distributed.similarity import one_edit_join_keys
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.documents import extract_event_fields
from gatebook.functions.text import fold, fold_columns, to_int
from gatebook.functions.times import to_event_date, interval, to_seconds
from gatebook.operators.shred import STATE_FIELD

# Retry loop criteria: a minimum gap count and period, with most gaps within 10% of the median.
MIN_RETRY_GAPS = 9
MIN_RETRY_PERIOD = timedelta(seconds=30)
MIN_PERIODIC_FRACTION = 0.8
PERIOD_TOLERANCE_DIVISOR = 10


def count_daily_failures_by_state(failures: DataFrame) -> DataFrame:
    """Count each server's daily failures by the state code (failure cause) in ``event_data``."""
    state = to_int(element_at("texts", -1)).alias("state")
    state_counts = (
        with_columns_evaluated_once(
            failures, texts=extract_event_fields(col("event_data"), [STATE_FIELD])
        )
        .groupBy("server_name", to_event_date("event_ts"), state)
        .agg(
            count("*").alias("n_failures"),
            count_distinct(fold("login_name")).alias("n_accounts"),
        )
    )
    daily_total = F.sum("n_failures").over(
        Window.partitionBy("server_name", "event_date")
    )
    return state_counts.withColumn("day_share", col("n_failures") / daily_total)


def detect_periodic_failures(failures: DataFrame) -> DataFrame:
    """Return clients that fail at regular intervals within a day, such as jobs with stale passwords."""
    client_day_key = [
        "server_name",
        "host_name",
        "program_name",
        "login_name",
        "event_date",
    ]
    failure_times = checkpoint(
        failures.select(
            "server_name",
            *fold_columns(*client_day_key[1:4]),
            to_event_date("event_ts"),
            "event_ts",
        ).distinct()
    )
    # Half of the gaps are at least the median and must fit into one day. A client with more gaps
    # than that allows cannot qualify, which bounds the size of the ``collect_list`` below.
    max_gaps = 2 * (timedelta(days=1) // MIN_RETRY_PERIOD)
    candidates = (
        failure_times.groupBy(*client_day_key)
        .agg((count("*") - 1).alias("n_gaps"))
        .filter(col("n_gaps").between(MIN_RETRY_GAPS, max_gaps))
    )
    time_series = (
        join_skewed_lookup(failure_times, candidates, client_day_key)
        .groupBy(*client_day_key, "n_gaps")
        .agg(sort_array(collect_list("event_ts")).alias("times"))
    )

    n_gaps = col("n_gaps").cast("int")
    period = col("period")
    gaps = zip_with(
        F.slice("times", 2, n_gaps), F.slice("times", 1, n_gaps), lambda a, b: a - b
    )
    periodic_gaps = F.filter(
        "gaps", lambda gap: F.abs(gap - period) * PERIOD_TOLERANCE_DIVISOR <= period
    )
    lower_median = element_at("gaps", ceil(n_gaps / 2).cast("int"))
    return (
        with_columns_evaluated_once(
            time_series, gaps=sort_array(gaps), period=lower_median
        )
        .filter(period >= interval(MIN_RETRY_PERIOD))
        .select(
            *client_day_key,
            "n_gaps",
            to_seconds(period).alias("period_seconds"),
            (size(periodic_gaps) / n_gaps).alias("steady_share"),
        )
        .filter(col("steady_share") >= MIN_PERIODIC_FRACTION)
    )


def find_unknown_login_failures(
    failures: DataFrame, connections: DataFrame
) -> DataFrame:
    """Summarize failures for accounts with no successful login to that server in the inventory."""
    account_key = ["server_name", "login_name"]
    known_accounts = _get_known_accounts(connections)
    unknown_accounts = (
        failures.groupBy("server_name", *fold_columns("login_name"))
        .agg(
            count("*").alias("n_failures"),
            count_distinct("client_address").alias("n_addresses"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .join(known_accounts, account_key, "left_anti")
    )
    return flag_matches(
        unknown_accounts, known_accounts, ["login_name"], "known_elsewhere"
    )


def find_mistyped_login_names(failures: DataFrame, connections: DataFrame) -> DataFrame:
    """Match each unknown failed login name to all accounts on that server at edit distance 1."""

    def with_edit_keys(accounts: DataFrame, login_column: str) -> DataFrame:
        renamed_accounts = accounts.filter(col("login_name") != "").withColumnRenamed(
            "login_name", login_column
        )
        return renamed_accounts.withColumn(
            "edit_key", explode(one_edit_join_keys(col(login_column)))
        )

    unknown_accounts = with_edit_keys(
        find_unknown_login_failures(failures, connections), "failed_login"
    )
    known_accounts = with_edit_keys(_get_known_accounts(connections), "known_login")
    # Hint a sort-merge join to prevent a broadcast: Spark's size estimate ignores that each name
    # explodes into dozens of keys.
    return (
        unknown_accounts.join(known_accounts.hint("merge"), ["edit_key", "server_name"])
        .filter(levenshtein("failed_login", "known_login") == 1)
        .select("server_name", "failed_login", "known_login", "n_failures")
        .distinct()
    )


def _get_known_accounts(connections: DataFrame) -> DataFrame:
    return connections.select("server_name", *fold_columns("login_name")).distinct()
