"""Anomaly scoring for an account's first access to a database.

The model estimates the probability of the next database that an account accesses, as an equally
weighted mixture of two components:

* account-based: a server that the account already uses, and a database that is popular there;
* host-based: a database that accounts on the same client host already use.

Both back off to fleet-wide popularity when data is sparse, so a new account or host still gets a
score. The model consists of a few count tables, so every score is explainable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log2, struct, zeroifnull

from gatebook.distributed.workspace import checkpoint
from gatebook.functions.text import fold_columns

PAIRING_KEY = ["server_name", "database_name", "login_name"]

# Weight of the fleet-wide prior, as a pseudo-count added to an account's or host's observations.
PRIOR_WEIGHT = 1.0

# Grouping keys for each table of known account-database pairing counts.
_COUNT_KEYS = {
    "server_pairings": ["server_name"],
    "database_accounts": ["server_name", "database_name"],
    "account_databases": ["login_name"],
    "account_databases_on_server": ["login_name", "server_name"],
    "host_pairings": ["host_name"],
    "host_accounts_in_database": ["host_name", "server_name", "database_name"],
}


@dataclass(frozen=True)
class AccessModel:
    """Count tables of account-database pairings, keyed by count name."""

    counts: dict[str, DataFrame]

    @classmethod
    def fit(cls, connections: DataFrame) -> AccessModel:
        """Fit the model on an inventory, counting each distinct pairing once."""
        host_pairings = checkpoint(
            _select_pairings(connections, "host_name").distinct()
        )
        pairings = checkpoint(host_pairings.select(*PAIRING_KEY).distinct())
        return cls(
            {
                name: (host_pairings if "host_name" in keys else pairings)
                .groupBy(*keys)
                .agg(count("*").alias(name))
                for name, keys in _COUNT_KEYS.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AccessModel:
        """Load a model written by ``save``."""
        return cls({name: spark.read.parquet(f"{path}/{name}") for name in _COUNT_KEYS})

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        for name, table in self.counts.items():
            table.write.parquet(f"{path}/{name}")

    def score(self, pairings: DataFrame) -> DataFrame:
        """Add supporting counts and ``surprise_bits`` to normalized pairings with a ``host_name``.

        Each additional bit halves the probability. Use a loaded model for scoring: its tables are
        plain scans, so adaptive query execution can split joins skewed by server, account or host.
        """
        scored = pairings
        for name, keys in _COUNT_KEYS.items():
            scored = scored.join(self.counts[name], keys, "left")
        server_counts = self.counts["server_pairings"]
        total_pairings = zeroifnull(
            server_counts.agg(F.sum("server_pairings")).scalar()
        )

        # Pseudo-counts of 0.5 give unseen servers and databases a non-zero probability.
        p_server = _smoothed_rate("server_pairings", total_pairings, lit(0.5))
        p_db_given_server = _smoothed_rate(
            "database_accounts", col("server_pairings"), lit(0.5)
        )
        p_db_given_account = p_db_given_server * _smoothed_rate(
            "account_databases_on_server", col("account_databases"), p_server
        )
        p_db_given_host = _smoothed_rate(
            "host_accounts_in_database",
            col("host_pairings"),
            p_server * p_db_given_server,
        )
        return scored.fillna(0, list(_COUNT_KEYS)).select(
            *pairings.columns,
            "account_databases",
            "account_databases_on_server",
            "database_accounts",
            "host_accounts_in_database",
            (-log2((p_db_given_account + p_db_given_host) / 2)).alias("surprise_bits"),
        )


def find_new_pairings(logins: DataFrame, connections: DataFrame) -> DataFrame:
    """Return account-database pairings not in the inventory, with their first login's host."""
    login_struct = struct(
        col("event_ts").alias("first_login"), *fold_columns("host_name")
    )
    return (
        logins.groupBy("server_name", *fold_columns("database_name", "login_name"))
        .agg(F.min(login_struct).alias("first"), count("*").alias("n_logins"))
        .filter(col("login_name") != "")
        .join(_select_pairings(connections).distinct(), PAIRING_KEY, "left_anti")
        .select(*PAIRING_KEY, "first.*", "n_logins")
    )


def _select_pairings(connections: DataFrame, *extra_cols: str) -> DataFrame:
    pairings = connections.select(
        "server_name", *fold_columns("database_name", "login_name", *extra_cols)
    )
    return pairings.filter(col("login_name") != "")


def _smoothed_rate(count_col: str, total: Column, prior: Column) -> Column:
    return (col(count_col) + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)
