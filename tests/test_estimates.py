"""Tests comparing sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from gatebook.analytics import sketches
from gatebook.queries import sql
from tests import builders as make
from tests.builders import at, event


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_estimates_daily_and_rolling_7_day_distinct_clients(spark):
    rng = random.Random(1)
    hosts = {
        day: [f"h{rng.randrange(20_000)}" for _ in range(8_000)] for day in (1, 2, 7, 8)
    }
    hosts[20] = ["", " "]
    events = [
        event(at(day), host_name=host) for day, names in hosts.items() for host in names
    ]
    estimates = sketches.estimate_distinct_clients(
        sketches.build_daily_client_sketches(make.logins(spark, *events))
    )
    estimates_by_day = {row.event_date.day: row for row in estimates.collect()}
    assert estimates_by_day.keys() == hosts.keys()
    assert estimates_by_day[20].day_hosts == estimates_by_day[20].week_hosts == 1
    for day, row in estimates_by_day.items():
        week_hosts = {
            host
            for window_day in range(day - 6, day + 1)
            for host in hosts.get(window_day, [])
        }
        assert (row.n_logins, row.week_accounts) == (len(hosts[day]), 1)
        assert is_close(row.day_hosts, len(set(hosts[day]))) and is_close(
            row.week_hosts, len(week_hosts)
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    frequencies = {
        "": 20_000,
        **{f"at the limit {n}": 600 for n in range(20)},
        "below half": 299,
    }
    names = [name for name, count in frequencies.items() for _ in range(count)]
    names += [f"rare {n}" for n in range(60_000 - len(names))]
    random.Random(1).shuffle(names)
    failures = make.failures(
        spark, *[event(at(1), client_address=n, login_name=n.upper()) for n in names]
    )
    heavy_hitters = sketches.find_failure_heavy_hitters(failures).collect()
    exact_counts = Counter(names)
    for kind in ("address", "login"):
        assert {
            row.item for row in heavy_hitters if row.item_kind == kind
        } == frequencies.keys() - {"below half"}
    assert all(
        abs(row.estimated_rows - exact_counts[row.item]) <= 60 for row in heavy_hitters
    )
    assert {row.total_rows for row in heavy_hitters} == {60_000}


def test_reconnect_gap_quantiles(spark, many_partitions):
    rng = random.Random(1)
    records = [
        ("big", rng.choice("aaaabc"), rng.randrange(10**12)) for _ in range(20_000)
    ]
    records += [
        ("small", "a", 0),
        ("small", "a", 0),
        ("small", "a", 1_500_000),
        ("lone", "a", 0),
    ]
    gaps_by_server = defaultdict(list)
    sorted_records = sorted(set(records))
    for previous, current in zip(sorted_records, sorted_records[1:]):
        if previous[:2] == current[:2]:
            gaps_by_server[previous[0]].append((current[2] - previous[2]) / 1e6)

    events = [
        event(at(1, microsecond=t), server_name=server, host_name=host)
        for server, host, t in records
    ]
    estimates = sketches.compute_reconnect_gap_quantiles(
        make.logins(spark, *events)
    ).collect()
    assert {row.server_name for row in estimates} == {"big", "small"}
    for row in estimates:
        exact_gaps = sorted(gaps_by_server[row.server_name])
        assert (row.n_gaps, row.max_seconds) == (len(exact_gaps), exact_gaps[-1])
        for name, quantile in sketches.GAP_QUANTILES.items():
            assert row[name] in exact_gaps
            assert (
                bisect_left(exact_gaps, row[name]) / len(exact_gaps) <= quantile + 0.005
            )
            assert (
                bisect_right(exact_gaps, row[name]) / len(exact_gaps)
                >= quantile - 0.005
            )
