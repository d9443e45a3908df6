"""Per-server row counts for each step of a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull


def compute_run_metrics(
    servers: DataFrame, base_counts: DataFrame, **steps: DataFrame
) -> DataFrame:
    """Return one row per server in ``servers``, with a row count column for each step.

    ``base_counts`` holds precomputed per-server counts for additional steps.
    """
    tagged_dfs = [
        df.select("server_name", lit(1).alias(step))
        for step, df in {"listed": servers, **steps}.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        tagged_dfs,
        base_counts,
    )
    sums = [
        zeroifnull(F.sum(step)).alias(step)
        for step in combined.drop("server_name").columns
    ]
    return (
        combined.groupBy("server_name")
        .agg(*sums)
        .filter(col("listed") > 0)
        .drop("listed")
    )
