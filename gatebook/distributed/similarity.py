"""Exact similarity joins that avoid an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    pmod,
    sequence,
    substr,
    transform,
    xxhash64,
)

from gatebook.distributed.joins import join_skewed_lookup, join_many_to_many
from gatebook.distributed.running import running_sum, with_running_aggregates
from gatebook.distributed.workspace import checkpoint

CROWD = 50
SETS_PER_SHARD = 1_000

# Keeps rounding errors from making a filter stricter than its exact bound.
_FLOAT_TOLERANCE = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find all distinct pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has one row per ``set_id`` and ``item``, with the ``size`` of the set. The result
    has ``set_a``, ``set_b``, ``n_shared`` and ``jaccard``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items ordered by ascending frequency,
    similar sets must share an item in their prefixes. If that item is frequent (see ``CROWD``),
    they must also share a second prefix item. Sets of any size stay as one row per item.
    """
    members = checkpoint(members)
    signatures = _build_prefix_signatures(_rank_items_by_rarity(members), threshold)
    candidate_pairs = checkpoint(_candidates(signatures, threshold))
    items_a = members.select(col("set_id").alias("set_a"), "item")
    items_b = members.select(col("set_id").alias("set_b"), "item")
    overlap_counts = (
        join_many_to_many(candidate_pairs, items_b, ["set_b"])
        .join(items_a, ["set_a", "item"], "left_semi")
        .groupBy(*candidate_pairs.columns)
        .agg(count("*").alias("n_shared"))
    )
    jaccard = col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))
    return overlap_counts.select(
        "set_a", "set_b", "n_shared", jaccard.alias("jaccard")
    ).filter(col("jaccard") >= threshold)


def one_edit_join_keys(text: Column) -> Column:
    """Build join keys that match distinct strings at edit distance 1, barring hash collisions.

    Each key hashes the text before and after a gap of zero or one characters. A match between two
    one-character gaps is a substitution; one between a one-character and an empty gap is an
    insertion.
    """
    length = F.length(text)

    def hash_around_gaps(width: int) -> Column:
        return transform(
            sequence(lit(0), greatest(length - width, lit(0))),
            lambda pos: xxhash64(left(text, pos), substr(text, pos + width + 1)),
        )

    return concat(hash_around_gaps(0), hash_around_gaps(1))


def _rank_items_by_rarity(members: DataFrame) -> DataFrame:
    """Return the items that occur in multiple sets, each with its ``reach`` within its set.

    ``reach`` is an upper bound on the overlap of two sets if this is their first shared item.
    """
    frequency = count("*")
    # Splitting an item's sets by a second item scales with their size; pairing them directly
    # scales with their number.
    is_frequent = frequency > greatest(lit(CROWD), avg("size"))
    item_stats = members.groupBy("item").agg(
        frequency.alias("frequency"), is_frequent.alias("crowded")
    )
    with_stats = join_skewed_lookup(members, item_stats, ["item"]).withColumn(
        "one", lit(1)
    )
    ranked = with_running_aggregates(
        with_stats, ["set_id"], ["frequency", "item"], rank=running_sum("one")
    )
    max_overlap = (col("size") - col("rank") + 1).alias("reach")
    return ranked.filter(col("frequency") > 1).select(
        "set_id", "size", "item", "crowded", max_overlap
    )


def _build_prefix_signatures(ranked: DataFrame, threshold: float) -> DataFrame:
    """Hash each item or item pair that could be the first a set shares with a similar set."""
    min_overlap = (threshold - _FLOAT_TOLERANCE) * col("size")
    prefix_items = checkpoint(ranked.filter(col("reach") + 1 >= min_overlap))
    first_items = prefix_items.filter(col("reach") >= min_overlap)
    second_items = prefix_items.select(
        "set_id", col("item").alias("second"), col("reach").alias("rest")
    )
    item_signatures = first_items.filter(~col("crowded") | (min_overlap <= 1)).select(
        xxhash64("item"), "set_id", "size", "reach"
    )
    pair_signatures = (
        join_many_to_many(first_items.filter("crowded"), second_items, ["set_id"])
        .filter(col("rest") < col("reach"))
        .select(xxhash64("item", "second"), "set_id", "size", col("rest") + 1)
    )
    return checkpoint(
        item_signatures.union(pair_signatures).toDF(
            "signature", "set_id", "size", "reach"
        )
    )


def _candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that could meet ``threshold``, with the larger set as ``set_a``."""
    min_overlap_ratio = threshold / (1 + threshold) - _FLOAT_TOLERANCE
    shared_signatures = signatures.groupBy("signature").count().filter(col("count") > 1)
    with_counts = join_skewed_lookup(signatures, shared_signatures, ["signature"])

    def build_join_side(df: DataFrame, suffix: str, shard: Column) -> DataFrame:
        suffixed_cols = [f"{name}_{suffix}" for name in ("set", "size", "reach")]
        projected = df.select("signature", shard, "set_id", "size", "reach")
        return projected.toDF("signature", "shard", *suffixed_cols)

    # Salt frequent signatures into shards on one side and replicate the other side to every shard.
    n_shards = ceil(col("count") / SETS_PER_SHARD)
    larger_sets = build_join_side(with_counts, "a", pmod(xxhash64("set_id"), n_shards))
    smaller_sets = build_join_side(
        with_counts.filter(col("reach") >= 2 * min_overlap_ratio * col("size")),
        "b",
        explode(sequence(lit(0), n_shards - 1)),
    )
    is_ordered = (col("size_b") < col("size_a")) | (
        (col("size_b") == col("size_a")) & (col("set_b") < col("set_a"))
    )
    can_meet_threshold = least("reach_a", "reach_b") >= min_overlap_ratio * (
        col("size_a") + col("size_b")
    )
    return (
        larger_sets.join(smaller_sets.hint("merge"), ["signature", "shard"])
        .filter(is_ordered & can_meet_threshold)
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )
