"""Document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses a document's text, and the other only its metadata and layout. In each round,
both score all unlabelled documents in Spark, and each one's most confident predictions become
pseudo-labels for the other. Their calibrated log-odds are then combined into a final score.

Calibration and combination are fitted only on ground-truth labels, using out-of-fold predictions.
An uninformative view therefore makes no confident predictions and gets no weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    row_number,
    struct,
    xxhash64,
)

from gatebook.distributed.workspace import temporary_steps, checkpoint_to_parquet
from gatebook.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    sanitize_text,
)
from gatebook.llm.labels import with_labels
from gatebook.llm.logistic import LinearModel, calibrate, fit_logistic, sigmoid
from gatebook.llm.quality_views import (
    VIEW_DIMS,
    extract_content_view,
    extract_metadata_view,
    pack_view,
    unpack_view,
)

MIN_QUALITY_SCORE = 0.5
_SCORE_COLUMNS = ("content_score", "metadata_score", "score")
_INPUT_COLUMNS = ("text", "source", "lang", "n_chars")
_NUM_FOLDS = 5
_L2_PENALTY = 0.03
# Cap on the total weight of pseudo-labels, as a fraction of the weight of ground-truth labels.
_PSEUDO_LABEL_SHARE = 0.5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. ``max_labelled`` caps the labelled sample used for fitting.

    In each of the ``rounds``, a view pseudo-labels up to ``per_round`` more documents per class,
    provided its calibrated probability for that class is at least ``confidence``.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    per_round: int = 250
    confidence: float = 0.9


@dataclass(frozen=True)
class ViewModel:
    """Single-view classifier that returns calibrated log-odds of good quality."""

    classifier: LinearModel
    calibration: LinearModel
    n_pseudo_labels: int

    def __call__(self, view: np.ndarray) -> np.ndarray:
        return self.calibration(self.classifier(view)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """The ``content`` and ``metadata`` classifiers, and the model that combines their log-odds."""

    views: Mapping[str, ViewModel]
    combination: LinearModel

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, per-view quality probabilities and the combined ``score``.

        A null text, source or language is treated as empty, and a null ``n_chars`` defaults to the
        text length. Long texts are not truncated. There is no shuffle, so duplicate rows are
        preserved. Score columns replace any ``keep`` columns of the same name.
        """
        passthrough_cols = [name for name in keep if name.lower() not in _SCORE_COLUMNS]

        def score_batches(batches: Batches) -> Batches:
            for chunk in split_batches_by_size(batches, "text"):
                views = _extract_views(chunk)
                log_odds = np.column_stack(
                    [self.views[name](views[name]) for name in VIEW_DIMS]
                )
                scores = sigmoid(
                    np.vstack([log_odds.T, self.combination(log_odds)])
                ).round(9)
                yield pa.record_batch([chunk["row"], *scores], ["row", *_SCORE_COLUMNS])

        input_df = docs.select(
            struct(*passthrough_cols).alias("row"), *_input_columns()
        )
        schema = input_df.select(
            "row", *[lit(0.0).alias(name) for name in _SCORE_COLUMNS]
        ).schema
        return map_batches(input_df, score_batches, schema).select(
            "row.*", *_SCORE_COLUMNS
        )

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns."""
        scored_df = self.score(
            docs.select(*_INPUT_COLUMNS, struct("*").alias("whole")), ["whole"]
        )
        return scored_df.filter(col("score") >= min_score).select("whole.*")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``docs`` and ``labels`` (``doc_id``, ``quality``); see ``with_labels``.

    Training needs labels from both classes. Otherwise every score is 0.5, so all documents pass
    the default threshold.
    """
    with temporary_steps(docs.sparkSession):
        features_df = with_labels(_featurize(docs), labels, "quality", "left")
        return _co_train(checkpoint_to_parquet(features_df), config)


def _co_train(features_df: DataFrame, config: CoTrainingConfig) -> QualityModel:
    is_labelled = col("label").isNotNull()
    sample_df = (
        features_df.filter(is_labelled)
        .orderBy("key", "label")
        .limit(config.max_labelled)
    )
    labelled, unlabelled_df = checkpoint_to_parquet(
        sample_df
    ).toArrow(), features_df.filter(~is_labelled)
    labelled = labelled.sort_by("key")
    y_true = labelled["label"].to_numpy()
    if len(set(y_true)) < 2:
        return _neutral_model()

    pseudo_labelled = dict.fromkeys(VIEW_DIMS, labelled.slice(0, 0))
    for round_num in range(1, config.rounds + 1):
        teachers = {
            name: _fit_view(name, labelled, pseudo_labelled[name])[0]
            for name in VIEW_DIMS
        }
        predictions = _select_pseudo_labels(
            unlabelled_df, teachers, round_num * config.per_round, config.confidence
        )
        pseudo_labelled = {
            name: predictions.filter(pc.field("teacher") != name) for name in VIEW_DIMS
        }

    view_models, oof_log_odds = zip(
        *(_fit_view(name, labelled, pseudo_labelled[name]) for name in VIEW_DIMS)
    )
    combination = calibrate(np.column_stack(oof_log_odds), y_true)
    return QualityModel(dict(zip(VIEW_DIMS, view_models)), combination)


def _input_columns() -> list[Column]:
    n_chars = coalesce(col("n_chars").cast("long"), length(sanitize_text()))
    return [
        *(sanitize_text(name).alias(name) for name in _INPUT_COLUMNS[:-1]),
        n_chars.alias("n_chars"),
    ]


def _extract_views(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        "content": extract_content_view(chunk["text"]),
        "metadata": extract_metadata_view(chunk),
    }


def _featurize(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a deterministic pseudo-random ``key`` and both feature views per row."""

    def featurize_batches(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "text"):
            views = {
                name: pack_view(view) for name, view in _extract_views(chunk).items()
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "key": chunk["key"], **views}
            )

    key = xxhash64("doc_id", "text").alias("key")
    input_df = docs.select(col("doc_id").cast("long"), key, *_input_columns())
    return map_batches(
        input_df,
        featurize_batches,
        "doc_id long, key long, content binary, metadata binary",
    )


def _fit_view(
    view_name: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[ViewModel, np.ndarray]:
    """Fit one view's model and return it with the out-of-fold log-odds of each labelled row."""
    features = np.vstack(
        [unpack_view(labelled, view_name), unpack_view(pseudo_labelled, view_name)]
    )
    y_true = labelled["label"].to_numpy()
    targets = np.append(y_true, pseudo_labelled["label"].to_numpy())
    weights = np.ones(len(targets))
    weights[len(y_true) :] = min(
        _PSEUDO_LABEL_SHARE * len(y_true) / max(len(pseudo_labelled), 1), 1
    )
    classifier = fit_logistic(features, targets, _L2_PENALTY, weights)

    margins = np.zeros((len(y_true), 1))
    indices_by_class = np.argsort(y_true, kind="stable")
    for fold in range(_NUM_FOLDS):
        held_out = indices_by_class[fold::_NUM_FOLDS]
        fold_weights = weights.copy()
        fold_weights[held_out] = 0
        fold_model = fit_logistic(
            features, targets, _L2_PENALTY, fold_weights, start=classifier
        )
        margins[held_out, 0] = fold_model(features[held_out])
    calibration = calibrate(margins, y_true)
    return ViewModel(classifier, calibration, len(pseudo_labelled)), calibration(
        margins
    )


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    teachers: Mapping[str, ViewModel],
    top_k: int,
    min_confidence: float,
) -> pa.Table:
    """Return the views of the ``top_k`` most confident predictions per ``teacher`` and ``label``."""

    def select_candidates(batches: Batches) -> Batches:
        for batch in batches:
            for name, teacher in teachers.items():
                log_odds = teacher(unpack_view(batch, name)).round(9)
                for label, class_log_odds in enumerate((-log_odds, log_odds)):
                    top_indices = np.lexsort(
                        (batch["key"].to_numpy(), -class_log_odds)
                    )[:top_k]
                    top_indices = top_indices[
                        sigmoid(class_log_odds[top_indices]) >= min_confidence
                    ]
                    predictions = {
                        "teacher": pa.repeat(name, len(top_indices)),
                        "label": np.full(len(top_indices), label, np.int32),
                        "sureness": class_log_odds[top_indices],
                    }
                    yield pa.record_batch(
                        dict(zip(batch.schema.names, batch.take(top_indices)))
                        | predictions
                    )

    schema = "key long, content binary, metadata binary, teacher string, label int, sureness double"
    candidates_df = map_batches(
        unlabelled_df.select("key", *VIEW_DIMS), select_candidates, schema
    )
    confidence_window = Window.partitionBy("teacher", "label").orderBy(
        desc("sureness"), "key"
    )
    ranked_df = candidates_df.withColumn("place", row_number().over(confidence_window))
    return ranked_df.filter(col("place") <= top_k).toArrow().sort_by("key")


def _neutral_model() -> QualityModel:
    def zero_model(n_features: int) -> LinearModel:
        return LinearModel(np.zeros(n_features + 1))

    view_models = {
        name: ViewModel(zero_model(dim), zero_model(1), 0)
        for name, dim in VIEW_DIMS.items()
    }
    return QualityModel(view_models, zero_model(len(view_models)))
