"""Tests for the k-NN graph and approximate search, compared against brute-force search."""

import math
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from gatebook.llm import exact_search, graph_search, neighbour_graph, queries
from gatebook.llm.graph_search import nearest
from gatebook.llm.neighbour_graph import build_graph
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def recall(result_df, vectors, query_ids):
    """Validate the scores and ranking, then return recall@5 against brute-force search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    rows = result_df.orderBy("query_id", "rank").collect()
    for query_id in query_ids:
        scores, neighbours = unit_vectors @ unit_vectors[query_id], [
            row for row in rows if row.query_id == query_id
        ]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], abs=1e-12)
            for row in neighbours
        )
        expected_ids = np.argsort(-scores.round(12), kind="stable")[:5]
        hits += len(set(expected_ids) & {row.vec_id for row in neighbours})
    return hits / len(rows)


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert recall(result_df, vectors, range(0, len(rows), 50)) > 0.95


def test_recall_with_clusters_hub_and_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 32))
    clustered = centres[rng.integers(2, 12, 700)] + 0.3 * rng.normal(size=(700, 32))
    hub_neighbours = centres[0] + 0.05 * rng.normal(size=(400, 32))
    vectors = rng.permutation(
        np.vstack([clustered, hub_neighbours, centres[[0] + [1] * 550]])
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    graph = build_graph(embeddings_df, degree=12)
    assert graph.codes.count() == 1102
    assert graph.links.selectExpr("max(size(links))").first()[0] <= 25
    result_df = nearest(graph, embeddings_df.filter("vec_id % 20 = 0"), beam=64)
    assert recall(result_df, vectors, range(0, len(vectors), 20)) > 0.95


def test_increases_beam_width_when_recall_is_low(spark, monkeypatch):
    exact_search_spy = Mock(wraps=exact_search.nearest_nodes)
    monkeypatch.setattr(graph_search, "nearest_nodes", exact_search_spy)
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    result_df = nearest(
        build_graph(embeddings_df, degree=10),
        embeddings_df.filter("vec_id % 5 = 0"),
        beam=12,
    )
    assert recall(result_df, vectors, range(0, len(vectors), 5)) >= 0.9
    assert exact_search_spy.call_count == 1


def test_falls_back_to_exact_search_when_recall_target_is_unreachable(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_search, "_QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr(exact_search, "_NODES_PER_BLOCK", 40)
    vectors = np.random.default_rng(2).normal(size=(150, 8))
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    graph = build_graph(embeddings_df)
    disconnected_graph = replace(
        graph, links=graph.links.selectExpr("node", "array(node) AS links")
    )
    assert (
        recall(
            nearest(disconnected_graph, embeddings_df.filter("vec_id < 20")),
            vectors,
            range(20),
        )
        == 1
    )


def test_nn_descent_runs_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_FIRST_GROUP_SIZE", 3)
    embeddings_df = table(
        spark, enumerate(np.random.default_rng(3).normal(size=(4000, 8)).tolist())
    )
    codes_df = neighbour_graph.quantize_embeddings(
        neighbour_graph.get_distinct_nodes(embeddings_df)
    ).localCheckpoint()
    graph_df = neighbour_graph._run_nn_descent(codes_df, 5)
    assert (
        np.mean([is_new for row in graph_df.collect() for is_new in row.fresh]) < 0.02
    )


def test_rescoring_ranks_near_duplicates_beyond_half_precision(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(3, 16)), [15, 60, 400], axis=0)
    vectors = centres + 1e-4 * rng.normal(size=centres.shape)
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    # Set the recall target to 0 so the recall probes cannot mask rescoring errors.
    result_df = nearest(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 5 = 0"), recall=0
    )
    assert recall(result_df, vectors, range(0, len(vectors), 5)) == 1


def test_handles_invalid_duplicate_and_tied_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [0.0, 3.0]),
        (1, [0.0, 1.0]),
        (3, [-2.0, 0.0]),
    ]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "node", "code", "score", "query_id"
    )
    unindexed_df = table(spark, [(99, [-1.0, 0.0])])
    queries_df = embeddings_df.filter("vec_id = 0 OR vec_id >= 10").unionByName(
        unindexed_df, True
    )
    actual = (
        nearest(build_graph(embeddings_df), queries_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        *[(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)],
        *[(99, 1, 3, 1.0), (99, 2, 1, 0.0), (99, 3, 2, 0.0), (99, 4, 0, -1.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = table(spark, rows)
    assert nearest(build_graph(embeddings_df), embeddings_df).collect() == []
