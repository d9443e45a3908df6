"""Usage reports for access reviews, migrations and audits.

``connections`` is the connection inventory, which may contain duplicate identities, and ``logins``
holds cleaned login events. Names are normalized with ``fold`` for both comparison and output.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_diff,
    extract,
    greatest,
    lit,
    min_by,
    struct,
)

from gatebook.distributed.joins import flag_matches, join_skewed_lookup
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold, fold_columns
from gatebook.functions.times import interval
from gatebook.schemas import EVENT_KEY

LAST_SYSTEM_DATABASE_ID = 4
DEFAULT_IDLE_DAYS = 90

_DATABASE_KEY = ["server_name", "database_name"]


def get_database_dependents(connections: DataFrame, databases: DataFrame) -> DataFrame:
    """Summarize each database's clients, including the program that connects from the most hosts."""
    usage = connections.select(
        "server_name",
        *fold_columns("database_name", "host_name", "program_name", "login_name"),
        "first_seen",
        "last_seen",
    )
    totals = usage.groupBy(*_DATABASE_KEY).agg(
        count_distinct("host_name").alias("n_hosts"),
        count_distinct("program_name").alias("n_programs"),
        count_distinct("login_name").alias("n_accounts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    program_with_most_hosts = min_by(
        "program_name", struct(-col("n_hosts"), "program_name")
    )
    top_programs = (
        usage.groupBy(*_DATABASE_KEY, "program_name")
        .agg(count_distinct("host_name").alias("n_hosts"))
        .groupBy(*_DATABASE_KEY)
        .agg(program_with_most_hosts.alias("top_program"))
    )
    catalog = databases.select("server_name", *fold_columns("database_name"))
    return flag_matches(
        totals.join(top_programs, _DATABASE_KEY), catalog, _DATABASE_KEY, "in_catalog"
    )


def find_unused_databases(
    databases: DataFrame,
    connections: DataFrame,
    logins: DataFrame,
    report_date: date,
    idle_days: int = DEFAULT_IDLE_DAYS,
) -> DataFrame:
    """Return user databases never used or with no login in the ``idle_days`` before ``report_date``."""
    key_columns = ["server_name", fold("database_name").alias("database_key")]
    usage = connections.select(
        *key_columns, col("last_seen").alias("used_at")
    ).unionByName(logins.select(*key_columns, col("event_ts").alias("used_at")))
    latest_usage = usage.groupBy("server_name", "database_key").agg(
        F.max("used_at").alias("last_used")
    )
    return (
        databases.filter(col("database_id") > LAST_SYSTEM_DATABASE_ID)
        .select(*key_columns, "database_id", "database_name")
        .join(latest_usage, ["server_name", "database_key"], "left")
        .withColumn("idle_days", _days_until(report_date, "last_used"))
        .filter(col("last_used").isNull() | (col("idle_days") > idle_days))
        .drop("database_key")
    )


def find_dormant_logins(
    connections: DataFrame,
    logins: DataFrame,
    report_date: date,
    idle_days: int = DEFAULT_IDLE_DAYS,
) -> DataFrame:
    """Return known accounts with no login on any server in the ``idle_days`` before ``report_date``."""
    known_accounts = (
        _normalize_and_filter_logins(connections)
        .groupBy("login_name")
        .agg(
            F.max("last_seen").alias("last_seen"),
            count_distinct("server_name").alias("n_servers"),
            bool_or("is_dac").alias("had_dac"),
        )
    )
    latest_logins = logins.groupBy(*fold_columns("login_name")).agg(
        F.max("event_ts").alias("last_login")
    )
    return (
        known_accounts.join(latest_logins, "login_name", "left")
        .withColumn("last_active", greatest("last_seen", "last_login"))
        .withColumn("idle_days", _days_until(report_date, "last_active"))
        .filter(col("idle_days") > idle_days)
        .select("login_name", "last_active", "idle_days", "n_servers", "had_dac")
    )


def find_reactivated_logins(
    connections: DataFrame, logins: DataFrame, idle_days: int = DEFAULT_IDLE_DAYS
) -> DataFrame:
    """Return accounts whose next login came at least ``idle_days`` after their stored ``last_seen``.

    Logins are pre-aggregated to one row per account and day before the join. This does not affect
    the result, because an account that logs in on the day of its ``last_seen`` was idle under a day.
    """
    if idle_days < 1:
        raise ValueError(f"idle_days must be at least 1, not {idle_days}")
    previous_activity = (
        _normalize_and_filter_logins(connections)
        .groupBy("login_name")
        .agg(F.max("last_seen").alias("previous_seen"))
    )
    login_struct = struct(
        col("event_ts").alias("returned_at"), *EVENT_KEY, *fold_columns("host_name")
    )
    daily_logins = logins.groupBy(*fold_columns("login_name"), "event_date").agg(
        F.min(login_struct).alias("first_login"), F.max("event_ts").alias("last_ts")
    )
    idle_duration = col("returned_at") - col("previous_seen")
    return (
        daily_logins.join(previous_activity, "login_name")
        .filter(col("last_ts") > col("previous_seen"))
        .groupBy("login_name", "previous_seen")
        .agg(F.min("first_login").alias("comeback"))
        .select(
            "login_name",
            "previous_seen",
            "comeback.returned_at",
            "comeback.server_name",
            "comeback.host_name",
        )
        .filter(idle_duration >= interval(timedelta(days=idle_days)))
        .withColumn("idle_days", extract(lit("DAY"), idle_duration))
    )


def find_shared_logins(logins: DataFrame, min_hosts: int = 3) -> DataFrame:
    """Return password-authenticated accounts used from at least ``min_hosts`` hosts in one day."""
    name_columns = fold_columns(
        "login_name", "host_name", "program_name", "nt_user_name"
    )
    usage = logins.select("server_name", "event_date", *name_columns)
    return (
        usage.filter((col("nt_user_name") == "") & (col("login_name") != ""))
        .filter(col("host_name") != "")
        .groupBy("login_name", "event_date")
        .agg(
            count_distinct("host_name").alias("n_hosts"),
            count_distinct("program_name").alias("n_programs"),
            count_distinct("server_name").alias("n_servers"),
            count("*").alias("n_logins"),
        )
        .filter(col("n_hosts") >= min_hosts)
    )


def audit_admin_connections(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """Summarize dedicated admin connection (DAC) logins per client and flag prior DAC use."""
    key_columns = ["server_name", *fold_columns("login_name", "host_name")]
    dac_usage = (
        logins.filter("is_dac")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("n_logins"),
            count_distinct("event_date").alias("n_days"),
            F.min("event_ts").alias("first_login"),
            F.max("event_ts").alias("last_login"),
        )
    )
    known_dac_clients = connections.filter("is_dac").select(*key_columns)
    return flag_matches(
        dac_usage, known_dac_clients, known_dac_clients.columns, "seen_before"
    )


def find_logins_from_new_hosts(connections: DataFrame, logins: DataFrame) -> DataFrame:
    """Return known accounts that logged in from a host not recorded for them in the inventory."""
    pair_key = ["login_name", "host_name"]
    known_pairs = checkpoint(connections.select(*fold_columns(*pair_key)).distinct())
    login_struct = struct(
        col("event_ts").alias("first_login"), col("server_name").alias("first_server")
    )
    new_pairs = (
        _normalize_and_filter_logins(logins)
        .groupBy(*fold_columns(*pair_key))
        .agg(F.min(login_struct).alias("first"), count("*").alias("n_logins"))
        .join(known_pairs, pair_key, "left_anti")
    )
    known_accounts = known_pairs.groupBy("login_name").agg(
        count("*").alias("known_hosts")
    )
    known_hosts = known_pairs.groupBy("host_name").agg(lit(True).alias("host_is_known"))
    matched_pairs = join_skewed_lookup(
        checkpoint(new_pairs), known_accounts, ["login_name"]
    )
    return (
        join_skewed_lookup(
            checkpoint(matched_pairs), known_hosts, ["host_name"], "left"
        )
        .fillna({"host_is_known": False})
        .select(*pair_key, "first.*", "n_logins", "known_hosts", "host_is_known")
    )


def _normalize_and_filter_logins(df: DataFrame) -> DataFrame:
    return df.withColumn("login_name", fold("login_name")).filter(
        col("login_name") != ""
    )


def _days_until(end_date: date, timestamp_column: str) -> Column:
    return date_diff(lit(end_date), col(timestamp_column).cast("date"))
