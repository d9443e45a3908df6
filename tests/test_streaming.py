"""Test that streaming results match batch results across out-of-order data, restarts and replays."""

import random
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from gatebook import schemas
from gatebook.plans import loading
from gatebook.queries import sql
from gatebook.sources.dataset import Dataset
from gatebook.sources.exports import read_event_stream, write_events
from gatebook.sources.table import Table
from gatebook.streaming import monitors, settled, tracking
from gatebook.streaming.runner import Runner
from tests import builders as make
from tests.awkward_fleet import generate_edge_case_tables, write_tables
from tests.builders import at, to_multiset, rows
from tests.comparison import run_sql


class StreamHarness:
    """Manage the input directory and checkpoint of a file stream under test."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._files = folder / "inbox"
        self._files.mkdir()
        self._commits = folder / "progress" / "commits"
        self.runner = Runner(str(folder / "progress"), drain=True)

    def deliver(self, records):
        file_name = f"delivery-{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(
            make.arrow_table(schemas.RAW_EVENTS, records), self._files / file_name
        )

    def drain(self, start_query):
        start_query(
            read_event_stream(self._spark, str(self._files)), self.runner
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash after the write, forcing a batch replay."""
        last_batch_id = max(int(path.name) for path in self._commits.glob("[0-9]*"))
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self._commits / file_name).unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("fleet")
    write_tables(path, generate_edge_case_tables())
    return path


@pytest.fixture
def data(spark, folder):
    return Dataset(spark, str(folder))


@pytest.fixture
def catalog(data):
    return lambda: data.databases


@pytest.fixture
def feed_roughly(inbox):
    """Return a function that streams shuffled events in overlapping batches and replays one."""

    def feed_batches(start_query):
        events = generate_edge_case_tables()["raw_events"]
        random.Random(1).shuffle(events)
        for batch_index, batch in enumerate(
            [events[:1200], events[1000:2000], events[1800:]]
        ):
            inbox.deliver(batch)
            inbox.drain(start_query)
            if batch_index == 1:
                inbox.forget_last_commit()

    return feed_batches


def expected_rows(query_name, folder):
    return run_sql(sql.build_statement(query_name), folder)[1]


def test_failure_stream_matches_batch_query(catalog, folder, store, feed_roughly):
    feed_roughly(
        lambda events, runner: tracking.stream_failures(events, catalog, store, runner)
    )
    assert to_multiset(store.failures.read().collect()) == expected_rows(
        "failed_login_log", folder
    )


def test_forward_inventory_does_not_backdate_existing_rows(spark, inbox, tmp_path):
    table = Table(spark, f"{tmp_path}/inventory", tracking.FORWARD_INVENTORY)

    def start_query(events, runner):
        load_databases = partial(make.databases, spark)
        return tracking.stream_forward_inventory(events, load_databases, table, runner)

    for batch in (
        [("ana", at(5, 9)), ("bo", at(5, 9))],
        [
            ("ANA", at(1)),
            ("ana", at(5, 8)),
            ("bo", at(6, 9)),
            ("bo", at(6, 7)),
            ("Cy", at(1)),
        ],
    ):
        inbox.deliver(
            [make.raw_row(make.login_xml(time, username=name)) for name, time in batch]
        )
        inbox.drain(start_query)
    inbox.forget_last_commit()
    inbox.drain(start_query)
    assert rows(
        table.read(), "login_name", "first_seen", "last_seen", "inserted_by_batch"
    ) == [
        ("ana", at(5, 9), at(5, 9), 1),
        ("bo", at(5, 9), at(6, 7), 1),
        ("cy", at(1), at(1), 2),
    ]


def logins_at(*times, server="alpha"):
    return [make.raw_row(make.login_xml(time), server=server) for time in times]


def test_day_is_finalized_after_max_lateness(data, inbox, tmp_path):
    monitor = settled.SettledFirstLogins(
        data, str(tmp_path), max_lateness=timedelta(days=1)
    )
    for times in ([at(1, 9), at(2, 9)], [at(1, 8), at(3)], [at(1, 7), at(2, 7), at(4)]):
        inbox.deliver(logins_at(*times))
        inbox.drain(monitor.start)
    inbox.forget_last_commit()
    inbox.drain(monitor.start)
    assert make.column(monitor.result(), "first_login") == [at(1, 8), at(2, 7)]
    assert make.column(monitor.late_logins(), "first_login") == [at(1, 7)]


def test_future_logins_and_other_servers_do_not_finalize_day_early(
    spark, data, tmp_path
):
    monitor = settled.SettledFirstLogins(data, str(tmp_path), clock=lambda: at(30))
    first_batch = [
        *logins_at(at(1, 9), datetime(2099, 1, 1)),
        *logins_at(at(20), server="müller"),
    ]
    for batch in (first_batch, logins_at(at(1, 8), at(2), at(6))):
        monitor.add_batch(make.raw_events(spark, *batch))
    assert make.column(monitor.result(), "first_login") == [at(1, 8), at(2)]


def test_alerts_even_if_batch_load_stores_identity_first(
    spark, folder, store, tmp_path
):
    data = Dataset(spark, str(folder), store)
    raw_df = make.raw_events(spark, *logins_at(at(1)))
    monitors.NewIdentityMonitor(data, str(tmp_path))
    loading.load_logins(raw_df, data.databases, store)
    restarted_monitor = monitors.NewIdentityMonitor(data, str(tmp_path))
    restarted_monitor.add_batch(raw_df)
    assert make.column(restarted_monitor.result(), "seen_at") == [at(1)]


def test_running_stream_picks_up_catalog_updates(spark, store, tmp_path):
    def load_databases():
        return spark.read.parquet(f"{tmp_path}/catalog")

    def write_database_and_login(database_id, database_name):
        database_df = make.create_df(
            spark, schemas.DATABASES, [(make.SERVER, database_id, database_name)]
        )
        database_df.write.parquet(f"{tmp_path}/catalog", mode="append")
        login_df = make.raw_events(
            spark, make.login_xml(at(1), database_id=database_id)
        )
        write_events(login_df.coalesce(1), f"{tmp_path}/in")

    write_database_and_login(5, "sales")
    events = read_event_stream(spark, f"{tmp_path}/in")
    runner = Runner(f"{tmp_path}/progress", interval="0 seconds")
    query = tracking.stream_inventory(events, load_databases, store, runner)
    try:
        query.processAllAvailable()
        write_database_and_login(6, "new")
        query.processAllAvailable()
    finally:
        query.stop()
    assert make.column(store.connections.read(), "database_name") == ["new", "sales"]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_stream_copy_reads_rows_exactly_once_across_restarts(
    spark, tmp_path, file_format
):
    source = f"{tmp_path}/in"
    target = f"{tmp_path}/out"
    runner = Runner(f"{tmp_path}/p", drain=True)
    for run_number, payloads in enumerate([["a", ""], [None], []], start=1):
        if payloads:
            write_events(make.raw_events(spark, *payloads), source, file_format)
        events = read_event_stream(spark, source, file_format, max_files_per_batch=1)
        tracking.stream_copy(events, target, runner, run_number).awaitTermination()
    assert rows(spark.read.parquet(target), "run_number", "event_data") == [
        (1, ""),
        (1, "a"),
        (2, None),
    ]


def test_stream_stays_active_without_drain(spark, data, tmp_path):
    assert Runner("anywhere").interval == "15 minutes"
    events = read_event_stream(spark, data.path("raw_events"))
    query = tracking.stream_copy(
        events, f"{tmp_path}/out", Runner(f"{tmp_path}/p", interval="1 second"), 1
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(f"{tmp_path}/out").count() == data.raw_events.count()
