"""Tests for upserting logins into the inventory, as a single merge or in separate steps."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.functions.identity import identity_fingerprint
from gatebook.operators import inventory, inventory_steps
from gatebook.operators.event_log import compact_failure_log
from tests.builders import (
    at,
    column,
    connection,
    connections,
    event,
    failures,
    logins,
    rows,
)

TIME_COLUMNS = ("first_seen", "last_seen")

# Each case is (stored first/last seen, login timestamps, expected first/last seen, change type).
MERGE_CASES = {
    "new": (None, [at(1, 9), at(1, 10)], (at(1, 9), at(1, 9)), "inserted"),
    "new across days": (None, [at(1, 23), at(2, 1)], (at(1, 23), at(2, 1)), "inserted"),
    "absent": ((at(1, 9), at(2, 8)), [], (at(1, 9), at(2, 8)), None),
    "same day": ((at(1, 9), at(1, 9)), [at(1, 17)], (at(1, 9), at(1, 9)), None),
    "next day": (
        (at(1, 9), at(1, 9)),
        [at(2, 12), at(2, 8)],
        (at(1, 9), at(2, 8)),
        "updated",
    ),
    "midnight": ((at(1, 9), at(2)), [at(2, 8)], (at(1, 9), at(2)), None),
    "replay": ((at(1, 9), at(2, 8)), [at(1, 9), at(2, 8)], (at(1, 9), at(2, 8)), None),
    "backlog": (
        (at(1, 9), at(1, 9)),
        [at(2, 8), at(3, 7)],
        (at(1, 9), at(3, 7)),
        "updated",
    ),
    "late": ((at(2, 8), at(2, 8)), [at(1, 9)], (at(1, 9), at(2, 8)), "updated"),
}

# These hosts have the same fingerprint when the other identity fields use the builder defaults.
COLLIDING_HOSTS = ("host-84853", "host-122069")


def test_merge_cases(spark):
    stored = [
        connection(*case[0], host_name=name)
        for name, case in MERGE_CASES.items()
        if case[0]
    ]
    incoming = [
        event(time, host_name=name)
        for name, case in MERGE_CASES.items()
        for time in case[1]
    ]
    merged = inventory.merge_logins(
        connections(spark, *stored), logins(spark, *incoming)
    )
    assert rows(merged, "host_name", *TIME_COLUMNS) == sorted(
        (n, *case[2]) for n, case in MERGE_CASES.items()
    )
    changes = dict(
        rows(inventory.inventory_changes(merged), "host_name", "change_type")
    )
    assert changes == {name: case[3] for name, case in MERGE_CASES.items() if case[3]}


def test_identity_keeps_earliest_spelling_per_server(spark):
    incoming = logins(
        spark,
        event(at(1, 10), host_name="HOST"),
        event(at(1, 9), host_name="host "),
        event(at(1, 9), host_name="Host"),
        event(at(1, 9), host_name=" host"),
        event(at(1, 11), host_name="host", server_name="srv2"),
    )
    assert rows(inventory.build_inventory(incoming), "server_name", "host_name") == [
        ("srv1", " host"),
        ("srv1", "Host"),
        ("srv2", "host"),
    ]


LOGIN_EVENT_STRATEGY = st.builds(
    event,
    st.builds(at, st.integers(1, 3), st.sampled_from([0, 12, 23])),
    host_name=st.sampled_from(["a", "A", "a ", "b"]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(LOGIN_EVENT_STRATEGY, max_size=6), min_size=2, max_size=3))
def test_merge_is_idempotent_and_independent_of_batching_and_order(spark, batches):
    stored = connections(spark)
    for batch in [*batches, batches[0]]:
        merged = inventory.merge_logins(stored, logins(spark, *batch))
        stored = connections(spark, *[row.asDict() for row in merged.collect()])
    full_rebuild = inventory.build_inventory(
        logins(spark, *[row for batch in batches for row in batch])
    )
    assert rows(stored) == rows(full_rebuild)
    assert all(
        first_seen <= last_seen for first_seen, last_seen in rows(stored, *TIME_COLUMNS)
    )


def test_fingerprint_collision_preserves_both_identities(spark):
    known_host, new_host = COLLIDING_HOSTS
    stored = connections(spark, connection(at(1), host_name=known_host)).withColumn(
        "fingerprint", identity_fingerprint()
    )
    incoming = logins(
        spark,
        event(at(2), host_name=new_host),
        event(at(2), host_name=known_host.upper()),
    )
    collisions = inventory.fingerprint_collisions(stored, incoming)
    assert rows(collisions, "is_stored", "host_name", "group_size") == [
        (False, new_host, 2),
        (True, known_host, 2),
    ]
    assert column(
        inventory_steps.filter_new_identities(incoming, stored), "host_name"
    ) == [new_host]
    assert inventory.merge_logins(stored, incoming).count() == 2


def test_update_last_seen_evaluates_each_stored_row_independently(spark):
    stored_times = [
        (at(1), at(1)),
        (at(1), at(1)),
        (at(1), at(3)),
        (at(3, 8), at(1)),
        (at(3, 9), at(1)),
    ]
    incoming = logins(
        spark, event(at(2, 5)), event(at(3, 8)), event(at(3, 9), host_name="HOST-1")
    )
    updated = inventory_steps.update_last_seen(
        connections(spark, *[connection(*t) for t in stored_times]), incoming
    )
    assert rows(updated, *TIME_COLUMNS, "touched") == [
        (at(1), at(3), False),
        (at(1), at(3, 8), True),
        (at(1), at(3, 8), True),
        (at(3, 8), at(3, 9), True),
        (at(3, 9), at(1), False),
    ]


def test_fingerprint_mismatches_count_stored_rows_as_of_event_time(spark):
    stored = connections(
        spark, *[connection(at(day), fingerprint=7) for day in (2, 3, 3, 9)]
    )
    staged = logins(spark, *[event(at(day)) for day in (1, 2, 3)]).withColumn(
        "fingerprint", identity_fingerprint()
    )
    mismatches = inventory_steps.fingerprint_mismatches(staged, stored)
    assert rows(mismatches, "event_ts", "stored_rows") == [(at(2), 1), (at(3), 3)]
    assert inventory_steps.fingerprint_mismatches(
        staged, inventory.compact_inventory(stored)
    ).isEmpty()


def test_compaction_deduplicates_failures_without_mixing_rows(spark):
    duplicates = [
        event(at(1), file_offset=0, database_name=name, event_data=document)
        for name, document in [("b", "<a/>"), ("a", None), ("a", "<z/>")]
    ]
    compacted = compact_failure_log(failures(spark, *duplicates))
    assert rows(compacted, "database_name", "event_data", "copies") == [
        ("a", "<z/>", 3)
    ]
