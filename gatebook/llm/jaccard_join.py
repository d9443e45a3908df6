"""Find near-duplicate pairs and groups with an exact Jaccard self-join and adaptive prefix filtering.

If two sets have ``overlap`` shingles in common, the first ``m`` of those lie among the first
``size - overlap + m`` of each. Sets are joined on the shingles that could be their first match.
A pair is then verified only if its extended prefixes share ``m`` shingles, where each set chooses
its ``m`` by cost and the pair uses the smaller value.

To avoid quadratic cost on large groups of duplicates, grouping takes three steps:

1. Deduplicate identical sets into one node.
2. Verify each node against one *pivot*, its prefix match with the highest ``commonness``. This
   clusters nearly all of a group into a star at linear cost.
3. Join all remaining pairs, except those within a star, which are already connected. A positional
   filter skips set sizes for which a node has too few shingles left to reach the required overlap.

Listing pairs skips the second step, so it also keeps the links within a star. Both results match
an all-pairs comparison, assuming no collisions between the 64-bit shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from gatebook.distributed.graphs import connected_components
from gatebook.distributed.joins import join_skewed_lookup
from gatebook.distributed.workspace import (
    new_scratch_folder,
    temporary_steps,
    checkpoint_to_parquet,
)
from gatebook.llm.shingles import SimilarityConfig, build_shingle_sets

# Nodes that share a prefix shingle are joined in slices of roughly this size.
SLICE_NODES = 256
_SIZE_BAND_RATIO = 1.03
_POSTING_COLUMNS = ("commonness", "node", "n_shingles", "remaining")


@dataclass(frozen=True)
class SimilarPairs:
    """Materialized join results. Documents with identical sets are represented by their smallest id.

    ``pairs`` has one row per link between distinct sets: the representatives ``left_id`` and
    ``right_id``, the smaller first, with ``n_common``, ``n_union`` and their ratio ``jaccard``.
    ``members`` has, per input row, ``doc_id``, ``n_shingles``, ``representative_id``, and ``n_links``:
    the number of other rows it is similar to, including exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct texts. Edge cases are handled as in ``near_copy_groups``.

    Exact duplicates add no pairs, but a group of near-duplicates produces a quadratic number.
    If only the groups are needed, use ``near_copy_groups`` to avoid that cost.
    """
    spark, percent = docs.sparkSession, config.percent
    with temporary_steps(spark):
        sets, nodes = _build_sets_and_nodes(docs, config)
        posting_pairs = _pair_across_stars(
            nodes.withColumn("star", col("node")), percent
        )
        links = checkpoint_to_parquet(
            _verify_candidate_pairs(
                _candidates(posting_pairs, nodes, percent), nodes, percent
            )
        )
        n_union = col("a.n_shingles") + col("b.n_shingles") - col("n_common")
        pairs = links.select(
            least("a.doc_id", "b.doc_id").alias("left_id"),
            greatest("a.doc_id", "b.doc_id").alias("right_id"),
            "n_common",
            n_union.alias("n_union"),
            (col("n_common") / n_union).alias("jaccard"),
        )
        defaults = {"representative_id": col("doc_id"), "n_links": lit(0)}
        members = _join_set_columns(sets, _count_links(nodes, links), defaults)
        return SimilarPairs(
            checkpoint_to_parquet(pairs, new_scratch_folder(spark, "similar-pairs")),
            checkpoint_to_parquet(members, new_scratch_folder(spark, "pair-members")),
        )


def near_copy_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Text is split on ASCII whitespace, with A to Z lowercased. A text with too few words forms one
    shingle, and a null or blank text has none and matches nothing. Long texts are never truncated.
    Rows that share a ``doc_id`` are each compared by their own text, rows with a null ``doc_id``
    are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    with temporary_steps(spark):
        sets, nodes = _build_sets_and_nodes(docs, config)
        components = _assign_components(
            nodes, _find_connecting_links(nodes, config.percent)
        )
        groups = _join_set_columns(sets, components, {"component_id": col("doc_id")})
        return checkpoint_to_parquet(groups, new_scratch_folder(spark, "near-copies"))


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Null ids are dropped.
    """
    groups = near_copy_groups(docs, config)
    representative_ids = groups.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    unique_docs = rows.withColumn("place", rank).filter(col("place") == 1)
    return unique_docs.join(representative_ids, "doc_id", "left_semi").select("row.*")


def _build_sets_and_nodes(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's shingle set, and one node per distinct set that could have a match."""
    sets = checkpoint_to_parquet(
        build_shingle_sets(docs.filter(col("doc_id").isNotNull()), config)
    )
    set_columns = [
        name for name in sets.columns if name not in ("doc_id", "fingerprint")
    ]
    by_fingerprint = sets.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_rows"),
        *[any_value(name).alias(name) for name in set_columns],
    )
    return sets, checkpoint_to_parquet(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )


def _join_set_columns(
    sets: DataFrame, lookup: DataFrame, defaults: dict[str, Column]
) -> DataFrame:
    """Join ``lookup`` on ``fingerprint``, using ``defaults`` for rows that cannot have a match."""
    rows = sets.select("doc_id", "n_shingles", "fingerprint")
    has_fingerprint = isnotnull("fingerprint")
    joined = join_skewed_lookup(rows.filter(has_fingerprint), lookup, ["fingerprint"])
    return (
        rows.filter(~has_fingerprint)
        .withColumns(defaults)
        .unionByName(joined)
        .drop("fingerprint")
    )


def _count_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``representative_id`` and per-row ``n_links`` for each ``fingerprint``."""
    endpoints = [
        struct(
            col(endpoint).alias("node"), col(f"{other_side}.n_rows").alias("n_partners")
        )
        for endpoint, other_side in (("src", "b"), ("dst", "a"))
    ]
    by_node = links.select(inline(array(*endpoints))).groupBy("node")
    node_counts = nodes.join(
        by_node.agg(F.sum("n_partners").alias("n_partners")), "node", "left"
    )
    n_links = (col("n_rows") - 1 + zeroifnull("n_partners")).alias("n_links")
    return node_counts.select(
        "fingerprint", col("doc_id").alias("representative_id"), n_links
    )


def _find_connecting_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Return enough similar pairs (``src``, ``dst``) to preserve all connected components."""
    pivot_candidates = _candidates(_pair_with_pivots(nodes), nodes, percent)
    best_pivots = pivot_candidates.groupBy("src").agg(
        F.max(struct("commonness", "dst"))["dst"].alias("dst")
    )
    star_links = checkpoint_to_parquet(_verified(best_pivots, nodes, percent))
    labelled = nodes.join(star_links.toDF("node", "star"), "node", "left")
    posting_pairs = _pair_across_stars(
        labelled.withColumn("star", coalesce("star", "node")), percent
    )
    cross_star_candidates = _candidates(posting_pairs, nodes, percent)
    return star_links.unionByName(_verified(cross_star_candidates, nodes, percent))


def _build_prefix_postings(nodes: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit a posting per ``shingle`` that could match first; ``remaining`` counts it and all after it."""
    prefix_shingles = F.slice("shared", 1, col("prefix") - col("matches") + 1)
    postings = nodes.withColumn("n_shared", F.size("shared"))
    postings = postings.select(
        "*", posexplode(prefix_shingles).alias("place", "shingle")
    )
    postings = postings.withColumn("remaining", col("n_shared") - col("place"))
    return postings.select(
        "shingle", struct(*_POSTING_COLUMNS, *extra_columns).alias("a")
    )


def _pair_with_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each posting ``a`` with pivot ``b``, its shingle's posting with the highest ``commonness``."""
    postings = _build_prefix_postings(nodes)
    pivots = postings.groupBy("shingle").agg(
        F.max("a").alias("b"), count("*").alias("size")
    )
    paired = join_skewed_lookup(postings, pivots.filter(col("size") > 1), ["shingle"])
    return paired.filter(col("a.node") != col("b.node"))


def _pair_across_stars(nodes: DataFrame, percent: int) -> DataFrame:
    """Pair postings ``a`` and ``b`` with the same shingle and a different ``star``, once per pair.

    A shingle's largest star appears on only one side of the join, so its members are never paired.
    Postings are banded by set size, and a node probes only bands where it could reach the overlap.
    """
    postings = checkpoint_to_parquet(_get_multi_star_postings(nodes))
    bands = checkpoint_to_parquet(
        postings.groupBy("shingle", "band").agg(
            F.min("a.n_shingles").alias("smallest"),
            F.max("a.remaining").alias("farthest"),
            ceil(count("*") / SLICE_NODES).alias("n_slices"),
        )
    )
    smaller_star_postings = postings.filter(col("a.star") != col("largest")).drop(
        "band"
    )
    all_salts = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
    replicated = (
        join_skewed_lookup(smaller_star_postings, bands, ["shingle"])
        .filter(
            least("a.remaining", "farthest")
            >= _min_required_overlap("a.n_shingles", "smallest", percent)
        )
        .select("shingle", "band", all_salts, "a")
    )
    salt = pmod(xxhash64("a.node"), "n_slices").alias("slice")
    salted = join_skewed_lookup(postings, bands, ["shingle", "band"]).select(
        "shingle", "band", salt, "largest", col("a").alias("b")
    )
    is_canonical_pair = (col("b.star") == col("largest")) | (
        col("a.star") < col("b.star")
    )
    return replicated.join(salted, ["shingle", "band", "slice"]).filter(
        is_canonical_pair
    )


def _get_multi_star_postings(nodes: DataFrame) -> DataFrame:
    """Return postings for shingles that occur in multiple stars, tagged with the ``largest`` star."""
    postings = _build_prefix_postings(nodes, "star")
    star_counts = postings.groupBy("shingle", "a.star").count()
    shingle_stats = star_counts.groupBy("shingle").agg(
        count("*").alias("n_stars"),
        F.max(struct("count", "star"))["star"].alias("largest"),
    )
    multi_star_postings = join_skewed_lookup(
        postings, shingle_stats.filter(col("n_stars") > 1), ["shingle"]
    )
    return multi_star_postings.withColumn(
        "band", floor(log(_SIZE_BAND_RATIO, "a.n_shingles"))
    )


def _candidates(meetings: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return pairs passing the positional and prefix filters; ``dst`` has the higher ``commonness``."""
    overlap = _min_required_overlap("a.n_shingles", "b.n_shingles", percent)
    pairs = meetings.filter(least("a.remaining", "b.remaining") >= overlap).select(
        least("a", "b")["node"].alias("src"),
        greatest("a", "b")["node"].alias("dst"),
        greatest("a.commonness", "b.commonness").alias("commonness"),
        overlap.cast("int").alias("overlap"),
    )
    prefix = F.slice("shared", 1, "prefix")
    n_shared = F.size("shared")
    attributes = struct(prefix.alias("prefix"), n_shared.alias("n_shared"), "matches")
    min_matches = least("a.matches", "b.matches")

    def slice_prefix(side: str) -> Column:
        max_mismatches = greatest(col(f"{side}.n_shared") - col("overlap"), lit(0))
        return F.slice(f"{side}.prefix", 1, max_mismatches + min_matches)

    joined = _join_endpoints(pairs.distinct(), nodes, attributes)
    return joined.filter(
        F.size(array_intersect(slice_prefix("a"), slice_prefix("b"))) >= min_matches
    ).drop("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return ``src`` and ``dst`` for the pairs whose full sets meet the similarity threshold."""
    return _verify_candidate_pairs(pairs, nodes, percent).select("src", "dst")


def _verify_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the similar pairs with their overlap ``n_common`` and node attributes ``a`` and ``b``."""
    joined = _join_endpoints(
        pairs, nodes, struct("doc_id", "n_rows", "n_shingles", "shared")
    )
    n_common = F.size(array_intersect("a.shared", "b.shared")).cast("long")
    similar = joined.filter(
        n_common >= _min_required_overlap("a.n_shingles", "b.n_shingles", percent)
    )
    endpoints = [col(side).dropFields("shared").alias(side) for side in ("a", "b")]
    return similar.select("src", "dst", *endpoints, n_common.alias("n_common"))


def _join_endpoints(
    pairs: DataFrame, nodes: DataFrame, attributes: Column
) -> DataFrame:
    """Join both endpoints' ``attributes`` as ``a`` and ``b``. AQE splits any skewed partitions."""
    for endpoint, side in (("src", "a"), ("dst", "b")):
        pairs = pairs.join(
            nodes.select(col("node").alias(endpoint), attributes.alias(side)), endpoint
        )
    return pairs


def _min_required_overlap(size: str, other_size: str, percent: int) -> Column:
    """Return how many shingles two sets of these sizes must share to meet the similarity threshold."""
    numerator = percent * (col(size) + col(other_size)) + (99 + percent)
    return call_function("div", numerator, lit(100 + percent))


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``fingerprint``."""
    members = nodes.select("node", "fingerprint", "doc_id")
    members = members.join(connected_components(links), "node", "left")
    members = checkpoint_to_parquet(
        members.withColumn("component", coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed_lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
