"""Top-N selection per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct

SHARDS_PER_GROUP = 256


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ascending by ``order``, using map-side aggregation."""
    value_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    first_rows = df.groupBy(*keys).agg(F.min(struct(*value_cols)).alias("_first"))
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``row_rank``.

    Each input task keeps ``n`` rows per group and each shard merges the partial results of several
    tasks, so the final ranking processes at most ``n * SHARDS_PER_GROUP`` rows per group.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("row_rank", rank).filter(col("row_rank") <= n)

    sharded = df.withColumn("_shard", spark_partition_id() % SHARDS_PER_GROUP)
    return keep_top_n(keep_top_n(sharded, *keys, "_shard").drop("_shard"), *keys)
