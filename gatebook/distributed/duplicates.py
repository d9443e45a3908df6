"""Deduplication of wide rows without a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast duplicate-key bitmap at this many 64-bit rows, regardless of input size.
BITMAP_WORDS = 2**20


def drop_wide_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but shuffle only the potential duplicates.

    Key hashes that occur more than once are recorded in a bitmap, so a row whose bit is unset is
    unique. Hash collisions cause extra shuffling but never data loss.
    ``df`` is read three times and must be deterministic, as a file scan is.
    """
    key_hash = xxhash64(*keys)
    hash_col = col("key_hash")
    duplicate_hashes = (
        df.groupBy(key_hash.alias("key_hash")).count().filter("count > 1")
    )
    bitmap = duplicate_hashes.groupBy(_word(hash_col).alias("_word")).agg(
        bit_or(_bit_mask(hash_col)).alias("_bits")
    )
    in_bitmap = (_word(key_hash) == col("_word")) & (
        _bit_mask(key_hash).bitwiseAND(col("_bits")) != 0
    )
    unique_rows = df.join(broadcast(bitmap), in_bitmap, "left_anti")
    potential_duplicates = df.join(broadcast(bitmap), in_bitmap, "left_semi")
    return unique_rows.unionByName(potential_duplicates.dropDuplicates(list(keys)))


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
