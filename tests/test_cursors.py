"""Tests for cursors and incremental batch selection."""

import pytest
from pyspark.sql.functions import lit

from gatebook import schemas
from gatebook.operators.batches import Files, get_pending_events, resume_points
from gatebook.operators.cursors import CursorOrder, mark_expired, get_new_cursors
from gatebook.operators.trace_files import active_trace_files
from gatebook.plans.maintenance import retain_rollover_files
from gatebook.sources.exports import read_events
from tests.builders import (
    SERVER,
    at,
    catalog,
    column,
    create_df,
    raw_events,
    raw_row,
    rows,
    trace_file,
)

POSITIONS = [(1, 0), (1, 512), (1, 2**33), (2, 0), (2, 512)]


def cursor(time, file_number, offset, feed="logins"):
    return (SERVER, feed, time, trace_file(feed, file_number), offset)


@pytest.fixture
def active(spark):
    snapshot = catalog(spark, active_file=2)
    return active_trace_files(snapshot.sessions, snapshot.targets)


@pytest.mark.parametrize(
    ("files", "log", "mode", "expected"),
    [
        (Files.ROLLOVER, [], "full", POSITIONS),
        (Files.ROLLOVER, [cursor(at(1), 1, 512)], "resumed", POSITIONS[2:]),
        (
            Files.ROLLOVER,
            [cursor(at(1), 2, 0), cursor(at(2), 1, 0)],
            "resumed",
            POSITIONS[1:],
        ),
        (Files.ROLLOVER, [cursor(at(1), 2, 512)], "resumed", []),
        (Files.ROLLOVER, [cursor(at(1), 1, 513)], "fallback", POSITIONS),
        (Files.ROLLOVER, [cursor(at(1), 1, 512, "failures")], "full", POSITIONS),
        (Files.CURRENT, [cursor(at(1), 2, 0)], "resumed", POSITIONS[4:]),
        (Files.CURRENT, [cursor(at(1), 1, 512)], "fallback", POSITIONS[3:]),
    ],
)
def test_pending_events(spark, active, files, log, mode, expected):
    events = [
        raw_row(None, offset, file_number, seq=seq)
        for file_number, offset in POSITIONS
        for seq in (0, 1, 1)
    ]
    raw = raw_events(
        spark, *events, raw_row(None, feed="health"), raw_row(None, server="srv2")
    )
    batch = get_pending_events(
        raw, resume_points(active, create_df(spark, schemas.CURSORS, log)), files
    )
    assert rows(batch, "file_name", "file_offset", "event_seq", "read_mode") == [
        (trace_file("logins", file_number), offset, seq, mode)
        for file_number, offset in expected
        for seq in (0, 1)
    ]


@pytest.mark.parametrize(
    ("order", "mark"),
    [
        (CursorOrder.TIME, cursor(at(3), 1, 512)),
        (CursorOrder.POSITION, cursor(at(2), 2, 0)),
    ],
)
def test_high_water_mark_is_added_only_once(spark, order, mark):
    events = [
        raw_row(None, 0, 1, time=at(3)),
        raw_row(None, 512, 1, time=at(3)),
        raw_row(None, 0, 2),
    ]
    batch = raw_events(spark, *events).withColumn("feed", lit("logins"))
    assert rows(
        get_new_cursors(create_df(spark, schemas.CURSORS, []), batch, order)
    ) == [mark]
    assert (
        rows(get_new_cursors(create_df(spark, schemas.CURSORS, [mark]), batch, order))
        == []
    )


@pytest.mark.parametrize(
    ("keep_latest", "expired"), [(True, [2, 4]), (False, [2, 3, 4])]
)
def test_cursor_expiry_cutoff_is_one_day_before_current_hour(
    spark, keep_latest, expired
):
    cursor_log = [
        cursor(at(30), 1, 0),
        cursor(at(29, 12), 1, 1),
        cursor(at(29, 12, microsecond=-1), 1, 2),
        cursor(at(2), 1, 3, "failures"),
        cursor(at(1), 1, 4, "failures"),
    ]
    marked = mark_expired(
        create_df(spark, schemas.CURSORS, cursor_log),
        at(30, 12, 34),
        keep_latest=keep_latest,
    )
    assert column(marked.filter("is_expired"), "file_offset") == expired


def test_retention_exports_only_latest_files(spark, active, tmp_path):
    events = [
        raw_row(None, 0, file_number, feed)
        for feed in ("logins", "failures", "health")
        for file_number in range(6)
    ]
    retain_rollover_files(raw_events(spark, *events), active, str(tmp_path))
    expected_files = [trace_file("failures", n) for n in range(1, 6)] + [
        trace_file("logins", n) for n in (3, 4, 5)
    ]
    assert column(read_events(spark, str(tmp_path)), "file_name") == expected_files
