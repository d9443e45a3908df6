"""Tests for the co-trained quality classifier on synthetic clean and low-quality text."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, lit

from gatebook.llm import queries
from gatebook.llm.logistic import fit_logistic, sigmoid
from gatebook.llm.quality_classifier import CoTrainingConfig, fit_quality_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"
N_DOCUMENTS, N_LABELLED = 900, 120
CO_TRAINING_CONFIG = CoTrainingConfig(per_round=40)


def make_uppercase_text(seed):
    return "!! ".join(prose(seed).upper().split())


def make_repetitive_text(seed):
    return " ".join(word for word in prose(seed, 12).split() for _ in range(10))


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus where every third document is low-quality text from a single source.

    Low-quality documents are uppercase when labelled and repetitive when unlabelled.
    """
    low_quality_texts = [
        make_uppercase_text(n) if n < N_LABELLED else make_repetitive_text(n)
        for n in range(N_DOCUMENTS)
    ]
    df = documents(
        spark, [prose(n) if n % 3 else low_quality_texts[n] for n in range(N_DOCUMENTS)]
    )
    return df.withColumn("source", expr("IF(doc_id % 3 = 0, 'mill', 'press')"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(N_LABELLED)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, CO_TRAINING_CONFIG)


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    fitted_model = fit_logistic(features, targets, 0.01)
    assert fitted_model.coefficients == pytest.approx([2, -1, 0.5], abs=0.1)


def test_content_view_learns_unlabelled_pattern_from_metadata_pseudo_labels(
    spark, docs, labels, model
):
    def compute_mean_content_score(fitted_model):
        unseen_df = documents(
            spark, [make_repetitive_text(n) for n in range(1000, 1030)]
        )
        return fitted_model.score(unseen_df).agg(avg("content_score")).first()[0]

    assert all(view.n_pseudo_labels > 0 for view in model.views.values())
    baseline_model = fit_quality_model(docs, labels, CoTrainingConfig(rounds=0))
    assert (
        compute_mean_content_score(model)
        < 0.5
        < compute_mean_content_score(baseline_model)
    )


def test_classifies_unlabelled_documents_correctly(docs, model):
    retained_ids = {row.doc_id for row in model.keep_good(docs).collect()}
    assert retained_ids == {n for n in range(N_DOCUMENTS) if n % 3}


def test_model_is_independent_of_partitioning(docs, labels, model, many_partitions):
    repartitioned_model = fit_quality_model(
        docs.repartition(7), labels, CO_TRAINING_CONFIG
    )
    assert repartitioned_model.combination.coefficients == pytest.approx(
        model.combination.coefficients
    )


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000), prose(2), prose(2)]
    df = documents(spark, texts, [None] * len(texts))
    df = df.withColumns(
        dict.fromkeys(("lang", "source", "n_chars"), lit(None).cast("long"))
    )
    df = with_conflicting_columns(df, "score", "row", "whole")
    scores = [row.score for row in model.score(df, keep=df.columns).collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[-1] == scores[-2]
    assert model.keep_good(df).columns == df.columns


@pytest.mark.parametrize(
    "texts, given",
    [([], []), (["a", None], [(0, 1), (0, 1), (1, 0), (1, 1), (None, 0), (0, None)])],
)
def test_retains_all_documents_when_training_data_lacks_a_class(spark, texts, given):
    df = with_conflicting_columns(documents(spark, texts), "label", "key", "content")
    model = fit_quality_model(df, spark.createDataFrame(given, LABEL_SCHEMA))
    assert model.keep_good(df).collect() == df.collect()


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.98 * len(rows)
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02
