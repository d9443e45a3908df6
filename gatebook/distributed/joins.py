"""Skew-aware joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from gatebook.distributed.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32_000_000
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
ROWS_PER_CELL = 500


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the row count and estimated size of ``df`` are within the broadcast limits.

    The check runs in a single task and stops once the row limit is exceeded.
    """
    var_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    row_size = sum(
        (zeroifnull(octet_length(name)) for name in var_width_cols),
        lit(8 * len(df.columns)),
    )
    row_sizes = (
        df.select(row_size.alias("size")).coalesce(1).limit(MAX_BROADCAST_ROWS + 1)
    )
    ((n_rows, n_bytes),) = row_sizes.agg(
        count("*"), zeroifnull(F.sum("size"))
    ).collect()
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes the size check; otherwise the join shuffles.

    Intended for narrow DataFrames that are cheap to compute, as the check recomputes them.
    """
    return broadcast(df) if is_broadcastable(df) else df


class SkewedRows:
    """A skewed DataFrame prepared for joins with lookups that have at most one row per key.

    Hot keys use a broadcast join, bounded by ``MAX_HOT_KEYS``, so their rows are not shuffled.
    All other rows use a regular join, in which no key exceeds both ``HOT_KEY_ROWS`` rows and
    ``1 / MAX_HOT_KEYS`` of the input. ``df`` is read several times, so pass a table or a
    checkpoint.

    For repeated joins, use it as a context manager. The rows are then partitioned by key and
    cached, so each join shuffles only its lookup. Cached partitions on a lost executor are
    recomputed from ``df``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._rest = df
        self._hot = None
        self._hot_keys = None
        self._is_cached = False
        key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
        hot_key_counts = key_counts.filter(col("_size") > HOT_KEY_ROWS)
        if not hot_key_counts.isEmpty():
            top_keys = (
                hot_key_counts.orderBy(desc("_size")).limit(MAX_HOT_KEYS).drop("_size")
            )
            self._hot_keys = broadcast(checkpoint(top_keys))
            self._hot = df.join(self._hot_keys, self._keys, "left_semi")
            self._rest = df.join(self._hot_keys, self._keys, "left_anti")

    def __enter__(self) -> SkewedRows:
        if not is_broadcastable(self._rest):
            partitioned = self._rest.repartition(*self._keys).sortWithinPartitions(
                *self._keys
            )
            self._rest, self._is_cached = partitioned.persist(), True
        return self

    def __exit__(self, *_: object) -> None:
        if self._is_cached:
            self._rest.unpersist()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Equivalent to ``df.join(lookup, keys, how)`` for inner, left, semi and anti joins."""
        if self._hot is None:
            return self._rest.join(lookup, self._keys, how)
        lookup = checkpoint(lookup)
        hot_lookup = broadcast(lookup.join(self._hot_keys, self._keys, "left_semi"))
        hot_joined = self._hot.join(hot_lookup, self._keys, how)
        return self._rest.join(lookup, self._keys, how).unionByName(hot_joined)


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with a lookup that has at most one row per key."""
    return SkewedRows(df, keys).join(lookup, how)


def join_dimension(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a narrow lookup if it is small enough, else use ``join_skewed_lookup``."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_skewed_lookup(df, lookup, keys, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames in which a key may have many rows on both sides.

    Each such key is salted into a grid of cells with about ``ROWS_PER_CELL`` rows from each side,
    and the cells are assigned to tasks round-robin. Adaptive query execution cannot do this, as it
    sees only the small input. Both sides are read several times, so pass tables or checkpoints.
    """

    def count_salt_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / ROWS_PER_CELL).alias(name))

    grid_sizes = count_salt_buckets(left, "_across").join(
        count_salt_buckets(right, "_down"), list(keys)
    )
    grid_sizes = checkpoint(grid_sizes.filter(col("_across") * col("_down") > 1))
    if grid_sizes.isEmpty():
        return left.join(right, list(keys))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(
        F.hash(*keys) + col("_column") * col("_down") + col("_row"), n_partitions
    )
    bucket_counts = {"_column": col("_across"), "_row": col("_down")}

    def salt_and_replicate(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        return (
            join_dimension(df, grid_sizes, keys, "left")
            .fillna(1, ["_across", "_down"])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), bucket_counts[salt_col]))
            .withColumn(other, explode(sequence(lit(0), bucket_counts[other] - 1)))
            .select(
                *df.columns, *bucket_counts, partition_id.cast("int").alias("_task")
            )
            .repartitionById(n_partitions, "_task")
        )

    cell_keys = [*bucket_counts, "_task"]
    left = salt_and_replicate(left, "_column", "_row")
    right = salt_and_replicate(right, "_row", "_column")
    return left.join(right, [*keys, *cell_keys]).drop(*cell_keys)


def flag_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether a row's keys occur in ``other``.

    Intended for input that is already reduced to a few rows per key.
    """
    other_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return (
        df.join(other_keys, list(keys), "left")
        .fillna({flag_col: False})
        .select(*df.columns, flag_col)
    )
