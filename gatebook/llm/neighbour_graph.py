"""Cosine nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from random groups. Each iteration compares the forward and reverse
neighbours of every node pairwise, since a neighbour's neighbour is likely to be close. Each pass is
linear in the number of vectors: identical vectors are deduplicated into one node, and the reverse
neighbours of high in-degree nodes are split into buckets to limit skew.

Vectors are shuffled as *codes*, their directions quantized to half precision. Codes only guide the
search; results are scored on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    mode,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from gatebook.distributed.workspace import (
    new_scratch_folder,
    temporary_steps,
    checkpoint_to_parquet,
)
from gatebook.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    align_batches_to_groups,
)

CODE_TYPE = np.dtype("<f2")
_FIRST_GROUP_SIZE = 200
_NUM_INITIAL_GROUPINGS = 2
_PART_SIZE = 100
_CONVERGENCE_THRESHOLD = 0.02
_CANDIDATES_SCHEMA = "node long, neighbours array<long>, scores array<float>"


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized index tables: input ``rows``, quantized ``codes`` and adjacency ``links``.

    Each node is a distinct vector, identified by its smallest ``vec_id``.
    """

    rows: DataFrame
    codes: DataFrame
    links: DataFrame
    dimensions: int
    degree: int


def build_graph(vectors: DataFrame, degree: int = 24) -> NeighbourGraph:
    """Build a neighbour graph from the ``vec_id`` and ``embedding`` columns of ``vectors``.

    Each node links to its ``degree`` nearest candidates and up to ``degree`` reverse neighbours.
    Only valid vectors of the most common dimension are indexed; see ``select_valid_vectors``.
    """
    rows = checkpoint_to_parquet(select_valid_vectors(vectors))
    dimensions = rows.agg(mode(size("embedding"), deterministic=True)).first()[0] or 0
    rows = rows.filter(size("embedding") == dimensions)
    codes = checkpoint_to_parquet(quantize_embeddings(get_distinct_nodes(rows)))
    with temporary_steps(vectors.sparkSession):
        links = _add_reverse_links(_run_nn_descent(codes, degree), codes, degree)
        links = checkpoint_to_parquet(
            links, new_scratch_folder(vectors.sparkSession, "links")
        )
    return NeighbourGraph(rows, codes, links, dimensions, degree)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one double-precision ``embedding`` per ``vec_id``, dropping all other columns.

    Filters out null ids and vectors that are null, zero, empty or contain a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def get_distinct_nodes(df: DataFrame) -> DataFrame:
    """Deduplicate by ``embedding``, using the smallest ``vec_id`` as the ``node`` id."""
    return df.groupBy("embedding").agg(F.min("vec_id").alias("node"))


def quantize_embeddings(df: DataFrame) -> DataFrame:
    """Replace ``embedding`` with its quantized ``code``. Requires valid, equal-length vectors."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            codes = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
                CODE_TYPE
            )
            packed = to_binary_array(
                codes.ravel(), np.arange(len(batch) + 1) * codes[0].nbytes
            )
            yield batch.drop_columns("embedding").append_column("code", packed)

    return map_batches(
        df, encode, df.drop("embedding").withColumn("code", lit(b"")).schema
    )


def decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    """Decode ``codes`` into a matrix of L2-normalized row vectors."""
    vectors = (
        flatten_bytes(codes)[0]
        .view(CODE_TYPE)
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def top_distinct_indices(nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` distinct nodes in descending score order.

    Only the first occurrence of a duplicate node is considered.
    """
    _, first_indices = np.unique(nodes, return_index=True)
    return first_indices[np.argsort(-scores[first_indices], kind="stable")[:k]]


def _run_nn_descent(codes: DataFrame, degree: int) -> DataFrame:
    """Refine the graph until it converges.

    Convergence is guaranteed because each new neighbour must exceed the node's score threshold.
    """
    graph = _refine_graph(None, _assign_random_groups(codes), degree)
    while True:
        graph = _refine_graph(graph, _build_neighbourhoods(graph, codes), degree)
        n_new = size(F.filter("fresh", lambda is_new: is_new))
        if (graph.agg(avg(n_new)).first()[0] or 0) < _CONVERGENCE_THRESHOLD * degree:
            return graph


def _assign_random_groups(codes: DataFrame) -> DataFrame:
    n_groups = max(math.ceil(codes.count() / _FIRST_GROUP_SIZE), 1)
    groups = [
        pmod(xxhash64("node", lit(grouping)), n_groups) + grouping * n_groups
        for grouping in range(_NUM_INITIAL_GROUPINGS)
    ]
    members = codes.withColumns({"fresh": lit(True), "bar": lit(-math.inf)})
    return members.withColumn("group", explode(array(*groups)))


def _build_neighbourhoods(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """Group each node's neighbours and join in their codes and score thresholds (``bar``)."""
    edges = graph.select(
        "node", inline(arrays_zip("neighbours", "fresh")).alias("to", "fresh")
    )
    n_parts = ceil(count("*") / _PART_SIZE).alias("n_parts")
    hot_keys = edges.groupBy("to").agg(n_parts).filter(col("n_parts") > 1)
    salt = pmod(xxhash64("node"), coalesce("n_parts", lit(1)))

    def to_member(node: str, centre: str, salt: Column) -> Column:
        return struct(
            col(node).alias("node"), xxhash64(centre, salt).alias("group"), "fresh"
        )

    endpoints = array(
        to_member("node", "to", salt), to_member("to", "node", lit(0).cast("long"))
    )
    members = edges.join(checkpoint_to_parquet(hot_keys), "to", "left").select(
        inline(endpoints)
    )
    return members.join(codes, "node").join(graph.select("node", "bar"), "node")


def _refine_graph(
    graph: DataFrame | None, members: DataFrame, degree: int
) -> DataFrame:
    """Score pairs within each group and update every node's top ``degree`` neighbours."""
    candidates = _map_group_batches(
        members, ["group", "node"], _generate_candidates, _CANDIDATES_SCHEMA
    )
    candidates = candidates.withColumn("is_offer", lit(True))
    if graph is not None:
        candidates = candidates.union(
            graph.select("node", "neighbours", "scores", lit(False))
        )
    schema = f"{_CANDIDATES_SCHEMA}, fresh array<boolean>, bar float"
    return checkpoint_to_parquet(
        _map_group_batches(
            candidates,
            ["node", "is_offer"],
            lambda batch: _keep_top_neighbours(batch, degree),
            schema,
        )
    )


def _map_group_batches(
    df: DataFrame,
    order: list[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete ``order[0]`` groups to avoid per-group overhead."""
    sorted_df = df.repartition(order[0]).sortWithinPartitions(*order)
    return map_batches(
        sorted_df,
        lambda batches: map(func, align_batches_to_groups(batches, order[0])),
        schema,
    )


def _generate_candidates(members: pa.RecordBatch) -> pa.RecordBatch:
    """For each member, return the candidates in its group that exceed its score threshold.

    Pairs in which neither member is ``fresh`` were compared earlier and are skipped.
    """
    nodes = members["node"].to_numpy()
    thresholds = members["bar"].to_numpy()
    is_new = members["fresh"].to_numpy(zero_copy_only=False)
    vectors = decode_unit_vectors(members["code"])
    candidates = []
    for start, end in pairwise(
        [*find_run_starts(members["group"].to_numpy()), len(members)]
    ):
        group = slice(start, end)
        scores = vectors[group] @ vectors[group].T
        is_new_pair = (is_new[group, None] | is_new[group]) & (
            nodes[group, None] != nodes[group]
        )
        src_idx, dst_idx = np.nonzero(is_new_pair & (scores > thresholds[group, None]))
        candidates.append(
            (src_idx + start, nodes[dst_idx + start], scores[src_idx, dst_idx])
        )
    src_idx, neighbours, scores = map(np.concatenate, zip(*candidates))
    offsets = np.append(find_run_starts(src_idx), len(src_idx))
    return pa.record_batch(
        {
            "node": nodes[src_idx[offsets[:-1]]],
            "neighbours": to_list_array(neighbours, offsets),
            "scores": to_list_array(scores, offsets),
        }
    )


def _keep_top_neighbours(candidates: pa.RecordBatch, degree: int) -> pa.RecordBatch:
    """Keep the top ``degree`` distinct neighbours of each node.

    Existing neighbours must precede new candidates so that only additions are marked ``fresh``.
    """
    nodes = candidates["node"].to_numpy()
    sizes = candidates["scores"].value_lengths().to_numpy()
    neighbours, scores = (
        candidates[name].flatten().to_numpy() for name in ("neighbours", "scores")
    )
    is_new = np.repeat(candidates["is_offer"].to_numpy(zero_copy_only=False), sizes)
    node_starts = find_run_starts(nodes)
    top_idx = [
        start + top_distinct_indices(neighbours[start:end], scores[start:end], degree)
        for start, end in pairwise(
            lengths_to_offsets(sizes)[np.append(node_starts, len(nodes))]
        )
    ]
    offsets, top_idx = lengths_to_offsets(
        [len(idx) for idx in top_idx]
    ), np.concatenate(top_idx)
    return pa.record_batch(
        {
            "node": nodes[node_starts],
            "neighbours": to_list_array(neighbours[top_idx], offsets),
            "scores": to_list_array(scores[top_idx], offsets),
            "fresh": to_list_array(is_new[top_idx], offsets),
            "bar": np.where(
                np.diff(offsets) == degree, scores[top_idx[offsets[1:] - 1]], -np.inf
            ),
        }
    )


def _add_reverse_links(graph: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """Return each node's ``links``: a self-loop, its neighbours and its top reverse neighbours."""
    scored = inline(arrays_zip("neighbours", "scores")).alias("to", "score")
    edges = graph.select("node", scored)
    rank = row_number().over(Window.partitionBy("to").orderBy(desc("score"), "node"))
    reverse_edges = edges.withColumn("place", rank).filter(col("place") <= degree)
    pairs = edges.select("node", "to").union(reverse_edges.select("to", "node"))
    pairs = pairs.union(codes.select("node", "node"))
    return pairs.groupBy("node").agg(collect_set("to").alias("links"))
