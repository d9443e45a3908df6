"""Tests for the models, including evaluation on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import cycle

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, lower, pmod, rtrim, xxhash64

from gatebook.models import attack_classifier, login_forecast, login_habits
from gatebook.models.access_surprise import PAIRING_KEY, AccessModel, find_new_pairings
from gatebook.models.message_templates import mine_message_templates
from gatebook.queries import examples, inputs, learned
from gatebook.queries.events import shred_failures
from gatebook.sources.dataset import Dataset
from tests import builders as make
from tests.builders import at, event, rows


def area_under_curve(positive_scores, negative_scores):
    differences = np.subtract.outer(positive_scores, negative_scores)
    return (np.sign(differences).mean() + 1) / 2


def test_classifier_ranks_held_out_attacks_above_benign_cases(spark, data_root):
    predictions = examples.classify_attack_sources(
        spark, str(data_root / "sf0.1")
    ).collect()
    attack_scores, benign_scores = (
        [row.attack_score for row in predictions if row.label is label]
        for label in (True, False)
    )
    assert min(len(attack_scores), len(benign_scores)) >= 50
    assert area_under_curve(attack_scores, benign_scores) >= 0.9
    assert all(0 <= row.attack_score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data = Dataset(spark, str(data_root / "sf0.01"))
    flipped_label = col("is_attack") != (col("event_date") >= date(2023, 12, 1))
    data.verdicts.withColumn("is_attack", flipped_label).write.parquet(
        f"{tmp_path}/source_reviews.parquet"
    )
    data.failures.repartition(3).write.parquet(f"{tmp_path}/stored_failures.parquet")
    expected, actual = (
        rows(examples.classify_attack_sources(spark, folder).drop("label"))
        for folder in (data.folder, str(tmp_path))
    )
    assert expected == actual


def test_saved_model_scores_new_cases(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    learned.classify_attack_sources(
        spark, folder, date(2023, 12, 1), f"{tmp_path}/model"
    )
    benign = event(at(1, 9), client_address="10.0.0.1")
    spray = [
        event(at(1, 3, n), login_name=f"user{n}", server_name=f"s{n % 3}")
        for n in range(20)
    ]
    cases = attack_classifier.build_case_features(make.failures(spark, benign, *spray))
    scored_df = attack_classifier.score_cases(
        PipelineModel.load(f"{tmp_path}/model"), cases
    )
    (_, benign_score), (_, spray_score) = rows(scored_df, "n_failures", "attack_score")
    assert benign_score < 0.5 < spray_score


def test_single_class_training_data_gives_constant_scores(spark, tmp_path):
    failures = make.failures(spark, event(at(1)), event(at(2)), event(at(2, 1)))
    cases = attack_classifier.build_case_features(failures).withColumn(
        "label", lit(True)
    )
    attack_classifier.fit_attack_model(cases).save(f"{tmp_path}/model")
    scored_df = attack_classifier.score_cases(
        PipelineModel.load(f"{tmp_path}/model"), cases
    )
    assert make.column(scored_df, "attack_score") == [0.5, 0.5]


def test_label_is_latest_non_null_verdict(spark):
    cases = attack_classifier.build_case_features(
        make.failures(spark, event(at(1)), event(at(2)))
    )
    verdicts = [
        (n, "192.0.2.7", date(2024, 1, 1), v) for n, v in enumerate([True, False, None])
    ]
    verdicts_df = make.create_df(
        spark,
        "review_id long, client_address string, event_date date, is_attack boolean",
        verdicts,
    )
    assert make.column(attack_classifier.label_cases(cases, verdicts_df), "label") == [
        False,
        None,
    ]


def test_clustering_separates_users_jobs_and_services(spark, many_partitions):
    rng = random.Random(1)
    active_hours = {
        "person": [range(8, 17), range(10, 19)],
        "nightly": [[0], [1], [2], [3], [4]],
        "evening": [[19, 20]],
        "service": [range(24)],
    }
    events = [
        event(at(1, rng.choice(hours)), login_name=f"{login_type} {number}")
        for login_type, schedules in active_hours.items()
        for number, hours in zip(range(15), cycle(schedules))
        for _ in range(200)
    ]
    assignments, reordered_assignments = (
        rows(
            login_habits.cluster_profiles(login_habits.build_hourly_profiles(logins)),
            "login_name",
            "cluster_id",
        )
        for logins in (
            make.logins(spark, *events),
            make.logins(spark, *events[::-1]).repartition(3),
        )
    )
    assert assignments == reordered_assignments
    type_cluster_pairs = {(name.split()[0], cluster) for name, cluster in assignments}
    assert (
        len(type_cluster_pairs)
        == len({cluster for _, cluster in type_cluster_pairs})
        == 4
    )


def test_login_clusters_explain_sample_variance(spark, data_root):
    folder = str(data_root / "sf0.01")
    profiles = dict(
        rows(
            login_habits.build_hourly_profiles(
                inputs.load_distinct_logins(Dataset(spark, folder))
            ),
            "login_name",
            "profile",
        )
    )
    clusters = defaultdict(list)
    assignments = learned.cluster_login_habits(spark, folder).collect()
    for row in assignments:
        clusters[row.cluster_id].append(profiles[row.login_name])
    for row in assignments:
        centroid = np.mean(clusters[row.cluster_id], axis=0)
        assert row.distance == pytest.approx(
            math.dist(profiles[row.login_name], centroid), abs=1e-9
        )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row.distance**2 for row in assignments) <= 0.85 * total_sum_of_squares


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, size):
    forecasts = examples.forecast_login_volume(spark, str(data_root / size)).collect()
    absolute_error = sum(
        abs(row.predicted_logins - row.actual_logins) for row in forecasts
    )
    assert absolute_error < sum(
        abs(row.last_week_logins - row.actual_logins) for row in forecasts
    )


def test_forecast_tracks_seasonality_and_inactivity_but_ignores_outages_and_future_data(
    spark,
):
    def get_baseline(day):
        return 10_000 if at(day).weekday() < 5 else 2_000

    daily_counts = [
        ("steady", day, get_baseline(day)) for day in range(1, 24) if day != 18
    ]
    daily_counts += [("retired", day, 5_000) for day in range(1, 12)]
    daily_counts += [("steady", 24, 10**9), ("future", 25, 5)]
    records = [(server, at(day).date(), logins) for server, day, logins in daily_counts]
    daily_df = make.create_df(
        spark, "server_name string, event_date date, logins long", records
    )
    cutoff = at(24).date()
    predictions = rows(
        login_forecast.predict_logins(
            login_forecast.fit_forecast(daily_df, cutoff), cutoff
        )
    )
    assert len(predictions) == 14
    for server, day, logins in predictions:
        assert logins == pytest.approx(
            get_baseline(day.day) if server == "steady" else 0, rel=0.02, abs=5
        )


def test_forecast_uses_full_history_with_decaying_weights(spark):
    def fit_level(spike_age):
        days = [
            ("s", at(1 - age).date(), 1000 + 500 * (age == spike_age))
            for age in range(1, 366)
        ]
        daily_df = make.create_df(
            spark, "server_name string, event_date date, logins long", days
        )
        return login_forecast.fit_forecast(daily_df, at(1).date()).first().level

    assert fit_level(20) > fit_level(300) > fit_level(None) + 0.01


def test_held_out_pairings_have_lower_surprisal_than_random_pairings(
    spark, data_root, tmp_path
):
    connections = Dataset(spark, str(data_root / "sf0.1")).connections
    is_held_out = (
        pmod(xxhash64(*[lower(rtrim(name)) for name in PAIRING_KEY]), lit(10)) == 0
    )
    train_df = connections.filter(~is_held_out)
    AccessModel.fit(train_df).save(str(tmp_path))
    model = AccessModel.load(spark, str(tmp_path))

    test_df = find_new_pairings(
        connections.withColumnRenamed("first_seen", "event_ts"), train_df
    )
    test_df = test_df.select(*PAIRING_KEY, "host_name")
    pairings = rows(test_df)
    shuffled = random.Random(1).sample(pairings, len(pairings))
    random_df = make.create_df(
        spark, test_df.schema, [(*a[:2], *b[2:]) for a, b in zip(shuffled, pairings)]
    )
    surprisals = [
        make.column(model.score(df), "surprise_bits") for df in (random_df, test_df)
    ]
    assert area_under_curve(*surprisals) >= 0.75
    assert all(0 <= bits < 60 for bits in surprisals[0])


def test_templates_mask_values_and_preserve_rare_messages(spark):
    # All messages are synthetic.
    names = ["ana", "bo", "o'neil", "CORP\\di", "ed", "flo"]
    messages = [
        f"Login failed for user '{name}'. Reason: Locked. [CLIENT: ::1]"
        for name in names
    ]
    messages += [
        f"Échec de l'utilisateur {name} depuis 10.0.0.{n}"
        for n, name in enumerate(names)
    ]
    messages += ["ユーザー「ana」はログインできません。", None]
    schema = "server_name string, event_ts timestamp_ntz, message string"
    failures = make.create_df(
        spark, schema, [("s", at(1), message) for message in messages]
    )
    assert rows(
        mine_message_templates(failures), "template", "n_messages", "n_without_address"
    ) == [
        ("Login failed for user '<*>'. Reason: Locked. [CLIENT: <*>]", 6, 0),
        ("Échec de l'utilisateur <*> depuis <*>", 6, 6),
        ("ユーザー「<*>」はログインできません。", 1, 1),
    ]


def test_small_template_set_covers_all_sample_messages(spark, data_root):
    folder = str(data_root / "sf0.01")
    message_counts = make.column(
        learned.failure_message_templates(spark, folder), "n_messages"
    )
    messages = shred_failures(spark, folder).filter("message IS NOT NULL")
    assert len(message_counts) < 25 and sum(message_counts) == messages.count()
