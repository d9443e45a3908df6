"""Tests for the batch jobs: reruns, crash recovery, scheduling, installation and maintenance."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, upper

from gatebook import schemas
from gatebook.operators.batches import Files
from gatebook.operators.cursors import CursorOrder
from gatebook.plans import install, loading, maintenance
from gatebook.plans.incremental import RunOptions, process_failures, process_logins
from gatebook.plans.scheduled import run_scheduled
from gatebook.sources.event_index import filter_new_events
from gatebook.sources.exports import read_events
from gatebook.sources.table import Table
from tests import builders as make
from tests.builders import at, column, rows

OPTIONS = RunOptions(now=at(10))
EXPECTED_INVENTORY = [("ana", at(1, 9), at(2, 8)), ("bo", at(2, 9), at(2, 9))]


class Crash(Exception):
    pass


class CrashingTable(Table):
    def append(self, df):
        raise Crash("made up for the test")

    replace = append


def with_crashing_table(store, name):
    table = store.tables()[name]
    return replace(
        store, **{name: CrashingTable(table.spark, table.path, table.layout)}
    )


def collect_inventory(store):
    return rows(store.connections.read(), "login_name", "first_seen", "last_seen")


@pytest.fixture
def raw(spark):
    return make.raw_events(
        spark,
        make.raw_row(make.login_xml(at(1, 9)), 0, file=1),
        make.raw_row(
            make.login_xml(at(1, 10), username="cy", database_id=6), 1, file=1
        ),
        make.raw_row(make.login_xml(at(2, 8)), 0, file=2),
        make.raw_row(make.login_xml(at(2, 9), username="bo"), 1, file=2),
        make.raw_row(make.failure_xml(at(1), "x"), 0, 1, "failures"),
        make.raw_row(make.failure_xml(at(1), "x"), 0, 1, "failures"),
        make.raw_row(None, 1, 1, "failures"),
        make.raw_row(make.failure_xml(at(2), "y"), 0, 2, "failures"),
        make.raw_row(make.failure_xml(at(2), "z", database_id=6), 1, 2, "failures"),
        make.raw_row(make.failure_xml(at(2), state=1), 2, 2, "failures"),
    )


@pytest.fixture
def catalog(spark):
    return make.catalog(spark)


def test_login_job_resumes_after_file_rollover(raw, catalog, store):
    first_file_df = raw.filter(col("file_name") == make.trace_file("logins", 1))
    reports = [
        process_logins(df, catalog, store, OPTIONS).report
        for df in (first_file_df, raw, raw)
    ]
    assert collect_inventory(store) == EXPECTED_INVENTORY
    # Report counts: purged, read, rejected, staged, updated, inserted, cursors written.
    assert [rows(report)[0][2:] for report in reports] == [
        (0, 2, 1, 1, 0, 1, 1),
        (0, 2, 0, 2, 1, 1, 1),
        (1, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(store.cursors.read(), "file_name", "file_offset") == [
        (make.trace_file("logins", 2), 1)
    ]
    assert column(store.inventory_changes.read(), "change_type") == [
        "inserted",
        "inserted",
        "updated",
    ]


def test_fallback_reread_does_not_append_duplicates(raw, catalog, store):
    first_run = process_failures(raw, catalog, store, OPTIONS)
    without_cursor_block_df = raw.filter("file_offset < 2")
    second_run = process_failures(without_cursor_block_df, catalog, store, OPTIONS)
    assert column(store.failures.read(), "login_name") == ["x", "y"]
    assert column(store.rejects.read(), "reject_reason") == [
        "bad_xml",
        "unknown_database",
    ]
    # Report counts: read, rejected, filtered, already stored, appended.
    assert [rows(run.report)[0][3:8] for run in (first_run, second_run)] == [
        (5, 2, 1, 0, 2),
        (4, 2, 0, 2, 0),
    ]


@pytest.mark.parametrize(
    "table", ["rejects", "inventory_changes", "connections", "cursors"]
)
def test_login_job_recovers_from_crash_at_any_write(raw, catalog, store, table):
    with pytest.raises(Crash):
        process_logins(raw, catalog, with_crashing_table(store, table), OPTIONS)
    assert not store.cursors.exists()
    process_logins(raw, catalog, store, OPTIONS)
    assert collect_inventory(store) == EXPECTED_INVENTORY
    assert store.rejects.read().count() == 1
    assert set(column(store.inventory_changes.read(), "login_name")) == {"ana", "bo"}


@pytest.mark.parametrize("table", ["rejects", "failures", "cursors"])
def test_failure_job_recovers_from_crash_at_any_write(raw, catalog, store, table):
    with pytest.raises(Crash):
        process_failures(raw, catalog, with_crashing_table(store, table), OPTIONS)
    assert not store.cursors.exists()
    process_failures(raw, catalog, store, OPTIONS)
    assert column(store.failures.read(), "login_name") == ["x", "y"]
    assert store.rejects.read().count() == 2


@pytest.mark.parametrize(
    ("order", "reread"), [(CursorOrder.TIME, 1), (CursorOrder.POSITION, 0)]
)
def test_only_time_ordered_cursor_rereads_late_events(
    spark, catalog, store, order, reread
):
    records = [
        make.raw_row(make.failure_xml(time), offset, feed="failures", time=time)
        for offset, time in enumerate([at(2), at(1)])
    ]
    raw_df = make.raw_events(spark, *records)
    options = replace(OPTIONS, cursor_order=order)
    reports = [
        process_failures(raw_df, catalog, store, options).report for _ in range(2)
    ]
    assert [column(report, "events_read") for report in reports] == [[2], [reread]]
    assert store.failures.read().count() == 2


def test_job_preserves_cursors_of_other_feeds(spark, raw, catalog, store):
    failure_cursors = [
        (make.SERVER, "failures", at(day), "old.xel", 0) for day in (1, 2)
    ]
    install.adopt(
        store, cursors=make.create_df(spark, schemas.CURSORS, failure_cursors)
    )
    process_logins(raw, catalog, store, OPTIONS)
    assert rows(store.cursors.read().filter("feed = 'failures'")) == failure_cursors


def test_debug_runs_return_samples(raw, catalog, store):
    outcomes = run_scheduled(
        lambda: (raw, catalog), store, replace(OPTIONS, debug=True)
    )
    sample_counts = [
        {name: df.count() for name, df in o.result.samples.items()} for o in outcomes
    ]
    assert sample_counts == [
        {
            "resume_points": 1,
            "newest_raw_events": 4,
            "staged_logins": 3,
            "fingerprint_mismatches": 0,
            "recent_connections": 2,
        },
        {"resume_points": 1, "oldest_raw_events": 5, "recent_failures": 2},
    ]
    assert not store.alerts.exists()


def test_missing_source_fails_both_jobs_with_alerts(spark, catalog, store, tmp_path):
    run_scheduled(
        lambda: (read_events(spark, f"{tmp_path}/missing"), catalog), store, OPTIONS
    )
    assert (
        rows(store.run_log.read(), "status", "attempts", "result_rows")
        == [("failed", 1, 0)] * 2
    )
    assert rows(store.alerts.read(), "subject", "error_condition") == [
        ("process_failures failed at 2024-01-10 00:00:00 UTC", "PATH_NOT_FOUND"),
        ("process_logins failed at 2024-01-10 00:00:00 UTC", "PATH_NOT_FOUND"),
    ]


def test_one_failing_job_does_not_stop_the_other(raw, catalog, store):
    run_scheduled(
        lambda: (raw, catalog), with_crashing_table(store, "connections"), OPTIONS
    )
    assert rows(
        store.run_log.read(), "feed", "status", "result_rows", "error_message"
    ) == [
        ("failures", "succeeded", 2, None),
        ("logins", "failed", 0, "Crash: made up for the test"),
    ]
    assert column(store.alerts.read(), "job_name") == ["process_logins"]


@pytest.mark.parametrize("log", ["alerts", "run_log"])
def test_failed_log_write_does_not_stop_second_job(raw, catalog, store, log):
    crashing_store = with_crashing_table(with_crashing_table(store, "connections"), log)
    with pytest.raises(Crash):
        run_scheduled(lambda: (raw, catalog), crashing_store, OPTIONS)
    assert column(store.failures.read(), "login_name") == ["x", "y"]


def test_run_without_new_events_writes_only_reports_and_run_log(raw, catalog, store):
    def run_and_get_commits():
        run_scheduled(lambda: (raw, catalog), store, OPTIONS)
        return {name: table.commits() for name, table in store.tables().items()}

    before = run_and_get_commits()
    after = run_and_get_commits()
    changed_tables = {name for name in after if after[name] != before[name]}
    assert changed_tables == {"login_reports", "failure_reports", "run_log"}


def test_session_names_and_platforms_are_configurable(spark, raw, catalog, store):
    sessions = catalog.sessions.withColumn("name", concat(lit("Audit "), upper("name")))
    servers = make.create_df(spark, schemas.SERVERS, [(make.SERVER, "managed")])
    feeds = {"audit Failures": "failures"}
    options = replace(OPTIONS, files=Files.BY_PLATFORM, session_feeds=feeds)
    process_failures(
        raw, replace(catalog, sessions=sessions, servers=servers), store, options
    )
    assert column(store.failures.read(), "login_name") == ["y"]


@pytest.mark.parametrize("load", [loading.load_logins, loading.load_failures])
def test_each_job_quarantines_torn_writes_of_both_event_types(spark, store, load):
    # Simulate torn writes: a truncated event followed by a complete event of the other type.
    login = make.login_xml(at(1))
    failure = make.failure_xml(at(1))
    malformed_df = make.raw_events(spark, login[:90] + failure, failure[:90] + login)
    load(malformed_df, make.databases(spark), store)
    assert column(store.rejects.read(), "reject_reason") == ["bad_xml"] * 2


@pytest.mark.parametrize("name", ["failures", "rejects"])
def test_duplicate_check_scans_only_partitions_with_matching_trace_files(
    spark, store, name, capsys
):
    def make_events(file_name, *days):
        records = [make.event(at(day), file_name=file_name) for day in days]
        return make.create_df(
            spark, table.layout.schema, make.with_file_positions(records)
        )

    table = store.tables()[name]
    table.append(make_events("old.xel", 1))
    table.append(make_events("new.xel", 2))
    new_events_df = filter_new_events(make_events("new.xel", 3, 3), table)
    for path in Path(table.path).glob("*/commit=1/**/*.parquet"):
        path.write_text("made unreadable for the test")
    assert column(new_events_df, "file_offset") == [1]
    new_events_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*commit", capsys.readouterr().out)


def test_run_is_logged_when_result_table_is_corrupt(raw, catalog, store):
    store.connections.create()
    for path in Path(store.connections.path).rglob("*.parquet"):
        path.write_text("made unreadable for the test")
    run_scheduled(lambda: (raw, catalog), store, OPTIONS)
    assert rows(store.run_log.read(), "status", "result_rows") == [
        ("failed", None),
        ("succeeded", 2),
    ]


def test_upserts_write_only_changed_rows_until_rewrite_threshold(
    spark, store, monkeypatch
):
    def upsert(*logins):
        events = [make.event(time, login_name=name) for name, time in logins]
        loading.upsert_logins(make.logins(spark, *events), store)
        return column(
            store.connections.read_commit(store.connections.commits()[-1]), "login_name"
        )

    monkeypatch.setattr(loading, "UPSERTS_PER_REWRITE", 2)
    assert upsert(("a", at(1)), ("b", at(1)), ("c", at(1)), ("d", at(1))) == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert upsert(("A", at(1)), ("b", at(2)), ("c", at(1, 9)), ("e", at(1))) == [
        "A",
        "b",
        "e",
    ]
    assert upsert(("B", at(3))) == ["b"]
    upserted = collect_inventory(store)
    assert [(name, last.day) for name, _, last in upserted] == list(
        zip("Abcde", [1, 3, 1, 1, 1])
    )
    assert upsert() == list("Abcde")
    assert (collect_inventory(store), len(store.connections.commits())) == (upserted, 1)


def test_retry_loads_rejects_once_their_database_is_in_catalog(
    spark, raw, catalog, store
):
    loading.load_logins(raw, catalog.databases, store)
    loading.load_failures(raw, catalog.databases, store)
    assert store.rejects.read().count() == 3
    loading.retry_rejects(
        make.create_df(spark, schemas.DATABASES, [(make.SERVER, 6, "new")]), store
    )
    assert column(store.rejects.read(), "reject_reason") == ["bad_xml"]
    assert column(store.connections.read(), "login_name") == ["ana", "bo", "cy"]
    assert column(store.inventory_changes.read(), "login_name") == ["ana", "bo", "cy"]
    assert column(store.failures.read(), "login_name") == ["x", "y", "z"]


def test_reinstall_is_idempotent_after_interruption(spark, store):
    names = ["local", "local", "cloud", "unlisted"]
    servers = make.create_df(
        spark, schemas.SERVERS, [("local", "on_premises"), ("cloud", "managed")]
    )
    stored_df = make.connections(
        spark, *[make.connection(at(1), server_name=name) for name in names]
    )
    install.adopt(store, connections=stored_df)
    archive = install.get_archive_table(store.connections, "old")
    archive.append(stored_df.filter("server_name = 'local'"))

    for _ in range(2):
        install.reinstall(store, servers, "old")
        assert column(store.connections.read(), "server_name") == ["cloud", "unlisted"]
        assert column(archive.read(), "server_name") == ["local", "local"]
    assert store.failures.exists() and store.cursors.exists()


def test_adopt_does_not_overwrite_existing_rows(spark, store):
    install.ensure_tables(store)
    install.adopt(store, connections=make.connections(spark, make.connection(at(1))))
    with pytest.raises(ValueError, match="connections"):
        install.adopt(store, connections=make.connections(spark))
    assert store.connections.read().count() == 1


def test_compaction_replaces_stored_tables(spark, store):
    store.connections.append(make.connections(spark, *[make.connection(at(1))] * 2))
    for _ in range(2):
        store.failures.append(
            make.failures(spark, make.event(at(1)), make.event(at(2)))
        )
    maintenance.compact_store(store)
    assert store.connections.read().count() == 1
    assert column(store.failures.read([at(2).date()]), "event_ts") == [at(2)]


def test_staged_export_is_sorted_across_files(spark, tmp_path, many_partitions):
    events = [
        make.event(at(1, second=-n), server_name="ab"[n % 5 == 0]) for n in range(100)
    ]
    staged_df = make.logins(spark, *events).withColumn("fingerprint", lit(0))
    maintenance.export_staged_logins(staged_df, f"{tmp_path}/export")
    files = sorted(tmp_path.glob("export/*.parquet"))
    exported = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 1
    assert [row["sort_position"] for row in exported] == [*range(1, 81), *range(1, 21)]
    assert exported == sorted(
        exported, key=lambda row: (row["server_name"], row["event_ts"])
    )
