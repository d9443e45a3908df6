"""Approximate nearest neighbours by beam search over a neighbour graph, for all queries in parallel.

Each query keeps a *beam* of its best-scoring nodes so far. Each iteration expands the best unvisited
nodes and scores their neighbours. A query finishes once every node in its beam has been visited.
An iteration is two joins against the stored graph, so no task ever loads the whole graph.

The required beam width depends on the vectors and their number. A sample of *probe* queries is
therefore also searched exactly, and all beams are widened until the probes reach the target recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from gatebook.distributed.workspace import (
    new_scratch_folder,
    temporary_steps,
    checkpoint_to_parquet,
)
from gatebook.llm.batches import to_list_array
from gatebook.llm.exact_search import nearest_nodes
from gatebook.llm.neighbour_graph import (
    NeighbourGraph,
    top_distinct_indices,
    decode_unit_vectors,
    get_distinct_nodes,
    select_valid_vectors,
    quantize_embeddings,
)

_NUM_ENTRY_NODES = 16
_NUM_PROBE_QUERIES = 500
_RECALL_Z_SCORE = 3
# Half precision adds up to 2**-11 of angular error per vector, and comparing two scores involves
# four such errors. The scores themselves are summed in single precision.
_ANGLE_ERROR, _SUM_ERROR = 2**-9, 1e-5


def nearest(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 256,
    frontier_size: int = 96,
    recall: float = 0.9,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own ``vec_id``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, and ``score``: the double-precision cosine
    similarity of the original vectors. Ties go to the smaller ``vec_id``. A query gets fewer rows if
    fewer than ``k`` other vectors exist, and none if its dimension differs from the graph's.

    ``beam`` is the initial beam width, which doubles until the target ``recall`` is reached. If a
    widened beam would have as many edges as the graph has nodes, all queries fall back to exact
    search. A larger ``frontier_size`` expands more nodes per iteration and needs fewer Spark jobs.
    """
    queries = select_valid_vectors(queries).filter(
        size("embedding") == graph.dimensions
    )
    with temporary_steps(queries.sparkSession):
        queries = checkpoint_to_parquet(queries.withColumnRenamed("vec_id", "query_id"))
        vectors = checkpoint_to_parquet(_limit_rows_per_node(graph.rows, k + 1))
        probes = queries.orderBy(F.hash("query_id"), "query_id").limit(
            _NUM_PROBE_QUERIES
        )
        ground_truth = _neighbour_sets(
            _search_exact(vectors, checkpoint_to_parquet(probes), k)
        )
        n_queries = queries.count()
        n_nodes = graph.codes.count()
        beams, width = checkpoint_to_parquet(_init_beams(graph, queries)), max(
            beam, k + 1
        )
        while True:
            while not beams.filter(size("frontier") > 0).isEmpty():
                beams = checkpoint_to_parquet(
                    _advance_beams(graph, beams, width, frontier_size)
                )
            results = checkpoint_to_parquet(
                _select_top_k(vectors, queries, beams, k, width, graph.degree)
            )
            if _recall_lower_bound(results, ground_truth, n_queries) >= recall:
                break
            beams, width = _reset_visited(beams, frontier_size), 2 * width
            if width * graph.degree >= n_nodes:
                results = _search_exact(vectors, queries, k)
                break
        return checkpoint_to_parquet(
            results, new_scratch_folder(queries.sparkSession, "nearest")
        )


def _recall_lower_bound(
    results: DataFrame, ground_truth: dict[int, set[int]], n_queries: int
) -> float:
    """Return the mean recall of the probe queries minus a margin for sampling error."""
    if not ground_truth:
        return 1.0
    retrieved = _neighbour_sets(
        results.filter(col("query_id").isin(list(ground_truth)))
    )
    recalls = [
        len(expected & retrieved.get(probe, set())) / len(expected)
        for probe, expected in ground_truth.items()
    ]
    standard_error = np.std(recalls) * math.sqrt(1 / len(recalls) - 1 / n_queries)
    return np.mean(recalls) - _RECALL_Z_SCORE * standard_error


def _neighbour_sets(results: DataFrame) -> dict[int, set[int]]:
    neighbours: dict[int, set[int]] = {}
    for query_id, vec_id in sorted(results.select("query_id", "vec_id").collect()):
        neighbours.setdefault(query_id, set()).add(vec_id)
    return neighbours


def _reset_visited(beams: DataFrame, frontier_size: int) -> DataFrame:
    """Queue all nodes for another visit, since a wider beam can keep previously pruned neighbours."""
    visited = transform("nodes", lambda _, index: index < frontier_size)
    return beams.withColumns(
        {"frontier": F.slice("nodes", 1, frontier_size), "visited": visited}
    )


def _select_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    beams: DataFrame,
    k: int,
    width: int,
    degree: int,
) -> DataFrame:
    """Rescore every node that could be in the top ``k``, allowing for quantization error.

    If near-tied nodes fill the beam or a node's adjacency list, some may never have been reached,
    so that query falls back to exact search.
    """
    cutoff = array_min(F.slice("scores", 1, k + 1)).cast("double")
    error = _ANGLE_ERROR * sqrt(greatest(1 - cutoff * cutoff, lit(0.0))) + _SUM_ERROR
    beams = beams.withColumns({"low": cutoff - error, "high": cutoff + error})
    n_candidates = size(F.filter("scores", lambda score: score >= col("low")))
    n_certain = size(F.filter("scores", lambda score: score > col("high")))
    is_saturated = (n_candidates >= width) | (n_candidates - n_certain >= degree)

    candidate = explode(F.slice("nodes", 1, n_candidates)).alias("node")
    results = _rescore_candidates(
        vectors, queries, beams.filter(~is_saturated).select("query_id", candidate), k
    )
    saturated_beams = beams.filter(is_saturated)
    if saturated_beams.isEmpty():
        return results
    fallback_queries = checkpoint_to_parquet(
        queries.join(saturated_beams, "query_id", "left_semi")
    )
    return results.union(_search_exact(vectors, fallback_queries, k))


def _search_exact(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    nodes = vectors.filter(col("vec_id") == col("node"))
    return _rescore_candidates(
        vectors, queries, nearest_nodes(nodes, queries, k + 1), k
    )


def _rescore_candidates(
    vectors: DataFrame, queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    scored = (
        candidates.join(queries, "query_id")
        .select("query_id", col("embedding").alias("query"), "node")
        .join(vectors, "node")
        .filter(col("vec_id") != col("query_id"))
        .select(
            "query_id",
            "vec_id",
            _cosine_similarity("query", "embedding").alias("score"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two double array columns, or null if a norm underflows to zero."""

    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def _init_beams(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Seed each query's frontier with random entry nodes, plus the node for its own vector, if any."""
    n_buckets = max(graph.codes.count() // _NUM_ENTRY_NODES, 1)
    buckets = graph.codes.groupBy(pmod(xxhash64("node"), n_buckets).alias("gate"))
    seeded_queries = (
        queries.withColumn("gate", pmod(xxhash64("query_id"), n_buckets))
        .join(buckets.agg(collect_list("node").alias("entries")), "gate", "left")
        .join(get_distinct_nodes(graph.rows), "embedding", "left")
    )
    entry_nodes = array_append(coalesce("entries", array()), col("node"))
    return quantize_embeddings(
        seeded_queries.select(
            "query_id",
            "embedding",
            array_compact(entry_nodes).alias("frontier"),
            array().cast("array<long>").alias("nodes"),
            array().cast("array<float>").alias("scores"),
            array().cast("array<boolean>").alias("visited"),
        )
    )


def _advance_beams(
    graph: NeighbourGraph, beams: DataFrame, width: int, frontier_size: int
) -> DataFrame:
    def update_beam(beam: pa.Table, neighbours: pa.Table) -> pa.Table:
        nodes, scores, visited = (
            beam[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("nodes", "scores", "visited")
        )
        if len(neighbours):
            query = decode_unit_vectors(beam["code"].combine_chunks())[0]
            nodes = np.append(nodes, neighbours["node"])
            scores = np.append(
                scores, decode_unit_vectors(neighbours["code"].combine_chunks()) @ query
            )
            visited = np.pad(visited, (0, len(neighbours)))
        top_indices = top_distinct_indices(nodes, scores, width)
        nodes = nodes[top_indices]
        scores = scores[top_indices]
        visited = visited[top_indices]
        frontier_indices = np.flatnonzero(~visited)[:frontier_size]
        visited[frontier_indices] = True
        state = {
            "frontier": nodes[frontier_indices],
            "nodes": nodes,
            "scores": scores,
            "visited": visited,
        }
        state_columns = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in state.items()
        }
        return pa.table(
            {"query_id": beam["query_id"], **state_columns, "code": beam["code"]}
        )

    neighbours = (
        beams.select(
            col("query_id").alias("visitor"), explode("frontier").alias("node")
        )
        .join(graph.links, "node")
        .select("visitor", explode("links").alias("node"))
        .join(graph.codes, "node")
    )
    schema = (
        "query_id long, frontier array<long>, nodes array<long>, scores array<float>, "
        "visited array<boolean>, code binary"
    )
    by_query = beams.select("*").groupBy("query_id")
    return by_query.cogroup(neighbours.groupBy("visitor")).applyInArrow(
        update_beam, schema
    )


def _limit_rows_per_node(vectors: DataFrame, max_rows: int) -> DataFrame:
    """Keep the ``max_rows`` smallest ids per ``node``, since the rest always lose the tie-break."""
    window = Window.partitionBy("embedding").orderBy("vec_id")
    top_rows = vectors.withColumn("place", row_number().over(window)).filter(
        col("place") <= max_rows
    )
    return top_rows.select(
        F.min("vec_id").over(window).alias("node"), "vec_id", "embedding"
    )
