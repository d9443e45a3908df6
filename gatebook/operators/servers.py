"""Filter and flag rows by server platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatebook.distributed.joins import flag_matches, join_dimension

ON_PREMISES = "on_premises"
MANAGED = "managed"


def filter_by_platform(df: DataFrame, servers: DataFrame, platform: str) -> DataFrame:
    """Keep rows whose server is registered with ``platform``."""
    return join_dimension(
        df, _platform_server_names(servers, platform), ["server_name"], "left_semi"
    )


def exclude_platform(df: DataFrame, servers: DataFrame, platform: str) -> DataFrame:
    """Drop rows whose server is registered with ``platform``. Unregistered servers are kept."""
    return join_dimension(
        df, _platform_server_names(servers, platform), ["server_name"], "left_anti"
    )


def flag_platform(
    df: DataFrame, servers: DataFrame, platform: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's server is registered with ``platform``.

    Intended for DataFrames with only a few rows per server.
    """
    return flag_matches(
        df, _platform_server_names(servers, platform), ["server_name"], flag_col
    )


def _platform_server_names(servers: DataFrame, platform: str) -> DataFrame:
    return servers.filter(col("platform") == platform).select("server_name")
