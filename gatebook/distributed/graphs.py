"""Graph algorithms over an edge DataFrame whose ``src`` and ``dst`` share any orderable type.

No step collects or cross-joins a node's neighbours, so the cost of a high-degree node stays linear
in its number of edges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from gatebook.distributed.joins import SkewedRows
from gatebook.distributed.workspace import checkpoint, checkpoint_to_parquet

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, a member node's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the smallest hash. The graph shrinks by a constant factor per iteration, so even
    a long chain takes a logarithmic number of iterations. Both sides of every join are plain
    tables, which lets adaptive query execution (AQE) split a high-degree node's skewed partition.
    """
    symmetric_edges = checkpoint_to_parquet(_symmetrize_edges(edges).distinct())
    mappings = []
    for iteration in count():
        hashed_src, hashed_dst = (
            struct(
                xxhash64(lit(iteration), endpoint).alias("hash"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
        mapping = checkpoint_to_parquet(
            symmetric_edges.groupBy(col("src").alias("node")).agg(
                F.min(least(hashed_src, hashed_dst))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(symmetric_edges, "src", mapping), "dst", mapping
        )
        symmetric_edges = checkpoint_to_parquet(
            contracted.filter(col("src") != col("dst")).distinct()
        )
        if symmetric_edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        previous_mapping = mapping.toDF("member", "merged_into")
        components = _relabel_merged_nodes(
            previous_mapping, "merged_into", components
        ).toDF("node", "component")
    return components


def breadth_first_search(
    start: DataFrame, expand: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return every row reachable from ``start``, with its minimum number of ``hops``.

    ``expand`` maps the frontier to its successors and must return at most one row per ``keys``.
    There is no depth limit: the search ends only when the frontier is empty.
    """
    frontier = checkpoint(start)
    visited = frontier.withColumn("hops", lit(0))
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        frontier = checkpoint(expand(frontier).join(visited, list(keys), "left_anti"))
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
        if hops % (2 * _STEPS_PER_CHECKPOINT) == 0:
            visited = checkpoint(visited.repartition(*keys))
    return visited


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in an undirected graph. Scores sum to 1."""
    symmetric_edges = checkpoint(_symmetrize_edges(edges).distinct())
    degree = F.count("*").alias("degree")
    degrees = symmetric_edges.groupBy("src").agg(degree)
    uniform_score = 1 / max(degrees.count(), 1)
    contribution = (col("score") / col("degree")).alias("share")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
        "score"
    )

    scores = degrees.withColumn("score", lit(uniform_score))
    with SkewedRows(symmetric_edges, ["src"]) as edges_by_src:
        for iteration in range(1, iterations + 1):
            contributions = edges_by_src.join(scores.select("src", contribution))
            # Edges are symmetric, so counting a node's incoming contributions gives its degree.
            scores = contributions.groupBy(col("dst").alias("src")).agg(
                degree, new_score
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.select(col("src").alias("node"), "score")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _relabel_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
