"""Queries that fit a model, save it, and run inference with the saved model.

To keep a model, pass a new directory as ``save_to``. The default is a scratch folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatebook.distributed.workspace import (
    checkpoint,
    new_scratch_folder,
    checkpoint_to_parquet,
)
from gatebook.functions.times import utc_now
from gatebook.models import attack_classifier, login_forecast, login_habits
from gatebook.models.access_surprise import AccessModel, find_new_pairings
from gatebook.models.message_templates import mine_message_templates
from gatebook.operators.event_log import deduplicate_failures
from gatebook.operators.shred import shred_failures
from gatebook.queries.inputs import load_distinct_logins
from gatebook.sources.dataset import Dataset, Source


def classify_attack_sources(
    spark: SparkSession,
    source: Source,
    cutoff: date,
    save_to: str | None = None,
) -> DataFrame:
    """Train an attack classifier on labeled address-days before ``cutoff`` and score the rest."""
    data = Dataset.of(spark, source)
    model_path = save_to or new_scratch_folder(spark, "attack-model")
    features = attack_classifier.build_case_features(
        deduplicate_failures(data.failures)
    )
    cases = checkpoint(attack_classifier.label_cases(features, data.verdicts))
    is_before_cutoff = col("event_date") < cutoff
    attack_classifier.fit_attack_model(cases.filter(is_before_cutoff)).save(model_path)
    predictions = attack_classifier.score_cases(
        PipelineModel.load(model_path), cases.filter(~is_before_cutoff)
    )
    return predictions.select(
        *attack_classifier.CASE_KEY, "n_failures", "label", "attack_score"
    )


def cluster_login_habits(
    spark: SparkSession, source: Source, save_to: str | None = None
) -> DataFrame:
    """Cluster accounts by their hourly login profiles."""
    profiles = login_habits.build_hourly_profiles(
        load_distinct_logins(Dataset.of(spark, source))
    )
    clustered_profiles = login_habits.cluster_profiles(profiles)
    centroids = checkpoint_to_parquet(
        login_habits.compute_centroids(clustered_profiles), save_to
    )
    return login_habits.compute_centroid_distances(clustered_profiles, centroids)


def forecast_login_volume(
    spark: SparkSession,
    source: Source,
    cutoff: date | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Forecast daily logins per server for the week starting at ``cutoff`` (default: today)."""
    cutoff = cutoff or utc_now().date()
    daily_counts = checkpoint(
        login_forecast.count_daily_logins(
            load_distinct_logins(Dataset.of(spark, source))
        )
    )
    model = checkpoint_to_parquet(
        login_forecast.fit_forecast(daily_counts, cutoff), save_to
    )
    return login_forecast.compare_with_actuals(
        login_forecast.predict_logins(model, cutoff), daily_counts
    )


def unusual_access_scores(
    spark: SparkSession, source: Source, save_to: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each new account-database pair."""
    data = Dataset.of(spark, source)
    model_path = save_to or new_scratch_folder(spark, "access-model")
    AccessModel.fit(data.connections).save(model_path)
    return AccessModel.load(spark, model_path).score(
        find_new_pairings(load_distinct_logins(data), data.connections)
    )


def failure_message_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Mine recurring failure message templates and report where field extraction fails."""
    return mine_message_templates(shred_failures(Dataset.of(spark, source).raw_events))
