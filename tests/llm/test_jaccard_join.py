"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from gatebook.llm import jaccard_join, queries, shingles
from gatebook.llm.jaccard_join import (
    deduplicate_by_similarity,
    near_copy_groups,
    similar_pairs,
)
from gatebook.llm.shingles import MAX_MATCHES, SimilarityConfig, choose_required_matches
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def shingle_sets(texts, width):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets.append({tuple(words[start : start + width]) for start in starts})
    return sets


def find_similar_pairs(sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield i, j, len(a & b), len(a | b), len(a & b) / len(a | b)


def brute_force_clusters(texts, similarity):
    sets = shingle_sets(texts, similarity.width)
    labels = list(range(len(sets)))
    for i, j, *_ in find_similar_pairs(sets, similarity.percent):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["x"], ["y", "z"]]
        )
    return " ".join(words)


def make_near_duplicate_corpus():
    """Generate near-threshold variants, chains of overlapping texts, shared passages and short texts."""
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed in range(12):
        base = prose(seed, rng.choice([12, 40, 150]))
        texts += [apply_random_edits(base, rng, rng.randint(0, 5)) for _ in range(14)]
    chain_words = prose(50, 400).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 330, 7)]
    texts += [f"{prose(60, 100)} {prose(100 + n, n)}" for n in range(5, 45)]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 12))) for _ in range(80)]
    texts += ["É a", "é a", prose(70, 30_000), prose(70, 26_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 50)])
def test_clusters_match_brute_force(spark, many_partitions, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 70_000)
    monkeypatch.setattr(jaccard_join, "SLICE_NODES", 3)
    texts = make_near_duplicate_corpus()
    actual = near_copy_groups(documents(spark, texts), similarity).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(texts, similarity)


def test_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_NODES", 3)
    texts = make_near_duplicate_corpus()
    sets = shingle_sets(texts, 5)
    pairs = list(find_similar_pairs(sets, 75))
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    actual = similar_pairs(documents(spark, texts))
    assert sorted(map(tuple, actual.pairs.collect())) == [
        (i, j, *metrics)
        for i, j, *metrics in pairs
        if (representatives[i], representatives[j]) == (i, j)
    ]
    assert sorted(map(tuple, actual.members.collect())) == [
        (n, len(sets[n]), representatives[n], sum(n in pair[:2] for pair in pairs))
        for n in range(len(sets))
    ]


def test_exact_duplicates_increase_link_counts_without_adding_pairs(spark):
    texts = ["a b c d e f g h"] * 300 + ["A B C D E F G"] * 3 + [None]
    docs = documents(spark, texts, [*range(300), 300, 300, None, 301])
    actual = similar_pairs(with_conflicting_columns(docs, "star", "n_rows", "n_links"))
    assert [*map(tuple, actual.pairs.collect())] == [(0, 300, 3, 4, 0.75)]
    group_counts = (
        actual.members.groupBy("representative_id", "n_links").count().collect()
    )
    assert sorted(map(tuple, group_counts)) == [
        (0, 301, 300),
        (300, 301, 2),
        (301, 0, 1),
    ]


def test_empty_input_has_no_pairs(spark):
    actual = similar_pairs(documents(spark, []))
    assert actual.pairs.isEmpty() and actual.members.isEmpty()


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    base = prose(1, 200)
    verify_input_counts = []
    verify = jaccard_join._verified
    select_candidates = jaccard_join._candidates
    candidate_input_counts = []

    def record_row_counts(func, counts):
        return lambda df, *args: counts.append(df.count()) or func(df, *args)

    monkeypatch.setattr(
        jaccard_join, "_verified", record_row_counts(verify, verify_input_counts)
    )
    monkeypatch.setattr(
        jaccard_join,
        "_candidates",
        record_row_counts(select_candidates, candidate_input_counts),
    )
    texts = [apply_random_edits(base, rng, 2) for _ in range(1500)] + [base] * 500
    # These variants fall just below the threshold, although each shares one edit with some others.
    for variant_id in range(500):
        words = base.split()
        for position in range(10 + variant_id % 20, 200, 32)[:6]:
            words[position] += f"-{variant_id * (position > 30)}"
        texts += [" ".join(words)] * (1 + variant_id % 2)
    assert (
        near_copy_groups(documents(spark, texts)).filter("component_id = 0").count()
        == 2000
    )
    assert sum(verify_input_counts) < 2 * len(texts)
    assert sum(candidate_input_counts) < 100 * len(texts)


def test_prefix_is_extended_only_while_cost_is_low():
    assert choose_required_matches(np.full(400, 50.0), spare=100) == MAX_MATCHES
    assert choose_required_matches(np.array([5.0] * 103 + [1e6] * 297), spare=100) == 3
    assert choose_required_matches(np.array([2.0]), spare=0) == 1


def test_deduplication_keeps_one_row_per_cluster(spark):
    # The seven-word text has three of the eight-word text's four shingles: exactly 75% similarity.
    texts = [
        "a b c d e f g h",
        "A B C D E F G",
        "same",
        "same",
        "same",
        None,
        "",
        "no id",
    ]
    docs = documents(spark, texts, [9, 4, 2, 2, 3, 5, 6, None])
    docs = with_conflicting_columns(docs, "row", "block", "node")
    deduplicated = deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 4, 5, 6]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    actual = near_copy_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(texts, SimilarityConfig())


def test_query_matches_reference_sql_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    conn = duckdb.connect()
    conn.register(
        "documents", queries.read_table(spark, data_dir, "documents").toArrow()
    )
    expected = conn.sql(queries.read_reference_sql("near_copy_groups"))
    actual = queries.near_copies(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())
