"""Exact nearest neighbour search by blockwise brute-force comparison of queries and vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gatebook.llm.batches import add_package_to_worker_path

_QUERIES_PER_BLOCK, _NODES_PER_BLOCK = 1000, 2000


def nearest_nodes(nodes: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest nodes by ``embedding``, one row per ``query_id`` and ``node``.

    Cosine similarity uses double precision. The cost is the product of the input sizes, but each task
    holds at most one block of each. Both inputs are read twice, so materialize them first.
    """

    def search_block(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(node_block):
            return pa.table(
                {"query_id": np.int64([]), "node": np.int64([]), "score": np.zeros(0)}
            )
        node_block = node_block.sort_by("node")
        scores = _unit_vectors(query_block) @ _unit_vectors(node_block).T
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return pa.table(
            {
                "query_id": np.repeat(
                    query_block["query_id"].to_numpy(), top_indices.shape[1]
                ),
                "node": node_block["node"].to_numpy()[top_indices].ravel(),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )

    n_blocks = {
        "query_id": max(math.ceil(queries.count() / _QUERIES_PER_BLOCK), 1),
        "node": max(math.ceil(nodes.count() / _NODES_PER_BLOCK), 1),
    }

    def assign_blocks(df: DataFrame, id_col: str, other_id_col: str) -> DataFrame:
        return df.select(
            id_col,
            "embedding",
            pmod(xxhash64(id_col), n_blocks[id_col])
            .cast("int")
            .alias(f"{id_col}_block"),
            explode(sequence(lit(0), lit(n_blocks[other_id_col] - 1))).alias(
                f"{other_id_col}_block"
            ),
        )

    add_package_to_worker_path(nodes.sparkSession)
    query_blocks = assign_blocks(queries, "query_id", "node").groupBy(
        "query_id_block", "node_block"
    )
    node_blocks = assign_blocks(nodes, "node", "query_id").groupBy(
        "query_id_block", "node_block"
    )
    candidates = query_blocks.cogroup(node_blocks).applyInArrow(
        search_block, "query_id long, node long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "node")
    )
    top_nodes = candidates.withColumn("place", rank).filter(col("place") <= count)
    return top_nodes.select("query_id", "node")


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
