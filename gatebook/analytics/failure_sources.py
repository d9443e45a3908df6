"""Analyze failed logins by source. Addresses are compared exactly; account names are normalized.

``failures`` has one row per event, as returned by ``event_log.deduplicate_failures``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    sha2,
    substring,
)

from gatebook.distributed.joins import join_skewed_lookup, join_many_to_many
from gatebook.distributed.ranking import top_n_per_group
from gatebook.distributed.similarity import find_similar_sets
from gatebook.distributed.workspace import checkpoint
from gatebook.functions.addresses import address_kind, subnet
from gatebook.functions.text import fold
from gatebook.functions.times import to_event_date


def summarize_sources_by_day(failures: DataFrame) -> DataFrame:
    """Aggregate failures by client address and day, across all servers."""
    return failures.groupBy("client_address", to_event_date("event_ts")).agg(
        _count_distinct_accounts(),
        count("*").alias("n_failures"),
        count_distinct("server_name").alias("n_servers"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def get_top_failing_sources(failures: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` addresses with the most failures on each day."""
    sort_order = [desc("n_failures"), "client_address"]
    return top_n_per_group(
        summarize_sources_by_day(failures), ["event_date"], sort_order, n
    ).select(
        "event_date",
        "row_rank",
        "client_address",
        "n_failures",
        "n_servers",
        "n_accounts",
    )


def detect_password_spray_sources(
    failures: DataFrame, min_accounts: int = 8, max_attempts_per_account: int = 3
) -> DataFrame:
    """Return addresses that try many accounts in a day, with too few attempts to trigger lockouts."""
    n_accounts = col("n_accounts")
    return summarize_sources_by_day(failures).filter(
        (n_accounts >= min_accounts)
        & (col("n_failures") <= max_attempts_per_account * n_accounts)
    )


def count_failures_by_subnet(failures: DataFrame) -> DataFrame:
    """Count failures per IPv4 /24 subnet, with one total for each other kind of address."""
    address = col("client_address")
    return failures.groupBy(
        address_kind(address).alias("address_kind"), subnet(address).alias("subnet")
    ).agg(
        count("*").alias("n_failures"),
        count_distinct(address).alias("n_addresses"),
        _count_distinct_accounts(),
    )


def find_similar_attack_sources(
    failures: DataFrame, min_accounts: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return address pairs whose targeted accounts have Jaccard similarity of at least ``threshold``.

    Identical account sets are deduplicated before the similarity join, so a large campaign adds
    output rows but no comparisons, and generating those rows is distributed across all tasks.
    Duplicate failures do not affect the result.
    """
    targeted_accounts = checkpoint(
        failures.select("client_address", fold("login_name").alias("item")).distinct()
    )
    address_sets = checkpoint(
        targeted_accounts.groupBy("client_address")
        .agg(_set_digest("item").alias("set_id"), count("*").alias("size"))
        .filter(col("size") >= min_accounts)
    )
    distinct_sets = address_sets.groupBy("set_id", "size").agg(
        F.min("client_address").alias("client_address"), count("*").alias("n_addresses")
    )
    set_members = join_skewed_lookup(
        targeted_accounts, distinct_sets, ["client_address"]
    ).select("set_id", "size", "item")
    exact_matches = distinct_sets.filter(col("n_addresses") > 1).select(
        col("set_id").alias("set_a"),
        col("set_id").alias("set_b"),
        col("size").alias("n_shared"),
        lit(1.0).alias("jaccard"),
    )
    addresses_by_set = address_sets.select("set_id", "client_address")
    set_pairs = checkpoint(
        find_similar_sets(set_members, threshold).unionByName(exact_matches)
    )
    pairs_with_address_a = checkpoint(
        join_many_to_many(set_pairs, addresses_by_set.toDF("set_a", "a"), ["set_a"])
    )
    address_pairs = join_many_to_many(
        pairs_with_address_a, addresses_by_set.toDF("set_b", "b"), ["set_b"]
    ).filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
    return address_pairs.select(
        least("a", "b").alias("address_a"),
        greatest("a", "b").alias("address_b"),
        "n_shared",
        "jaccard",
    )


def _count_distinct_accounts() -> Column:
    return count_distinct(fold("login_name")).alias("n_accounts")


def _set_digest(item_column: str) -> Column:
    """Aggregate already distinct items into an order-independent 120-bit digest."""
    hash_parts = [
        conv(substring(sha2(item_column, 256), start, 15), 16, 10) for start in (1, 16)
    ]
    return concat_ws("-", *[F.sum(part.cast("decimal(28, 0)")) for part in hash_parts])
