"""Boundary tests for the detection thresholds."""

from datetime import date, timedelta

from gatebook import schemas
from gatebook.analytics import (
    access,
    capture_health,
    correlation,
    failure_bursts,
    failure_causes,
)
from tests import builders as make
from tests.builders import at, column, connection, event, rows


def test_brute_force_window_start_is_exclusive(spark):
    def make_attack_events(login, last_ts):
        return [event(time, login_name=login) for time in [at(1)] * 9 + [last_ts]]

    failures = make.failures(
        spark,
        *make_attack_events("slow", at(1, 0, 5)),
        *make_attack_events("Fast", at(1, 0, 5, 0, -1)),
    )
    peaks = failure_bursts.detect_brute_force_peaks(failures)
    assert rows(peaks, "login_name", "peak_failures", "peak_ts") == [
        ("fast", 10, at(1, 0, 5, 0, -1))
    ]


def test_sessionization_splits_only_on_gaps_over_30_minutes(spark):
    times = [at(1, 23, 45), at(2, 0, 15), at(2, 0, 15), at(2, 0, 45, 0, 1)]
    episodes = failure_bursts.sessionize_failures(
        make.failures(spark, *map(event, times))
    )
    assert rows(episodes, "episode_start", "n_failures") == [
        (times[0], 3),
        (times[3], 1),
    ]


def test_spike_must_strictly_exceed_threshold(spark):
    def make_server_events(name, last_hour_count):
        return [
            event(at(1, hour), server_name=name)
            for hour, n in ((0, 4), (2, last_hour_count))
            for _ in range(n)
        ]

    # Baseline counts of 4 and 0 give a mean and standard deviation of 2, so the threshold is 10.
    failures = make.failures(
        spark, *make_server_events("at", 10), *make_server_events("above", 11)
    )
    assert rows(failure_bursts.detect_failure_spikes(failures, baseline_hours=2)) == [
        ("above", at(1, 2), 11, 2, 2)
    ]


def test_detects_retry_loop_spanning_full_day(spark):
    def make_retries(login, period_seconds, count):
        return [
            event(at(1, second=period_seconds * n), login_name=login)
            for n in range(count)
        ]

    retries = [
        *make_retries("all day", 30, 2_880),
        *make_retries("too fast", 10, 8_000),
        *make_retries("too few", 60, 9),
    ]
    periodic = failure_causes.detect_periodic_failures(make.failures(spark, *retries))
    assert rows(periodic, "login_name", "n_gaps", "period_seconds") == [
        ("all day", 2_879, 30)
    ]


def test_counts_only_failures_within_15_minutes_before_success(spark):
    times = [at(1, 0, 0, 0, -1), *[at(1, 0, minute) for minute in (0, 1, 1, 2, 3, 15)]]
    failures = [event(time, succeeded=False) for time in times]
    attempts = make.logins(spark, *failures, event(at(1, 0, 15)), event(at(1, 0, 17)))
    flagged = correlation.find_successes_after_failures(attempts)
    assert rows(
        flagged, "event_ts", "n_failures", "first_failure_ts", "last_failure_ts"
    ) == [(at(1, 0, 15), 5, at(1), at(1, 0, 3))]


def test_success_precedes_failure_on_timestamp_tie(spark):
    successes = [
        event(at(day), host_name=host)
        for day, host in ((1, "a"), (2, "C"), (2, "b"), (3, "d"))
    ]
    nearest = correlation.match_failures_to_nearest_successes(
        make.logins(spark, *successes, event(at(2), succeeded=False))
    )
    actual = rows(nearest, "previous_success_ts", "previous_host", "next_success_ts")
    assert actual == [(at(2), "b", at(3))]


def test_reactivated_and_dormant_logins_at_90_day_threshold(spark):
    stored = make.connections(
        spark, *[connection(at(1, 12), login_name=name) for name in "abc"]
    )
    login_times = [
        ("a", at(1, 11)),
        ("a", at(91, 12)),
        ("b", at(91, 11)),
        ("c", at(1, 13)),
        ("c", at(200)),
    ]
    logins = make.logins(
        spark, *[event(time, login_name=name) for name, time in login_times]
    )
    assert rows(
        access.find_reactivated_logins(stored, logins), "login_name", "idle_days"
    ) == [("a", 90)]
    for days, expected in ((90, []), (91, ["a", "b"])):
        report_date = date(2024, 3, 31) + timedelta(days)
        assert (
            column(
                access.find_dormant_logins(stored, logins, report_date), "login_name"
            )
            == expected
        )


def test_capture_gaps_include_range_boundaries_and_servers_without_events(spark):
    event_times = [
        ("a", at(1)),
        ("a", at(1, 6)),
        ("b", at(1, 6, 0, 0, 1)),
        ("b", at(1, 12)),
    ]
    raw = make.raw_events(
        spark,
        *[make.raw_row(None, server=name, time=time) for name, time in event_times],
    )
    gaps = capture_health.find_capture_gaps(
        raw, make.create_df(spark, schemas.SERVERS, [("c", "managed")])
    )
    assert rows(gaps, "server_name", "gap_seconds") == [
        ("b", 21_600.000001),
        ("c", 43_200),
    ]
