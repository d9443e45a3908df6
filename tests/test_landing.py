"""Tests for the landing area: deliveries, file size limits, incremental reads and retention."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from gatebook import schemas
from gatebook.operators.batches import get_pending_rows, resume_points
from gatebook.operators.trace_files import active_trace_files
from gatebook.plans.maintenance import expire_landed_files
from gatebook.sources.landing import FileLimits, LandingArea
from gatebook.streaming.runner import Runner
from gatebook.streaming.tracking import stream_copy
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


def make_resume_points(spark, file_number, offset):
    snapshot = catalog(spark)
    file_name = trace_file("logins", file_number)
    cursors = create_df(
        spark, schemas.CURSORS, [(SERVER, "logins", at(1), file_name, offset)]
    )
    return resume_points(
        active_trace_files(snapshot.sessions, snapshot.targets), cursors
    )


def corrupt_files(paths):
    for path in paths:
        path.write_text("made unreadable for the test")


def test_landing_deduplicates_across_but_not_within_deliveries(spark, tmp_path):
    servers = ["db\\one", "DB.example", "007", "müller", ""]
    initial_rows = [
        raw_row("x", offset, file, server=s)
        for s in servers
        for file in (1, 2)
        for offset in (0, 0, 1)
    ]
    landing = LandingArea(spark, str(tmp_path))
    landing.land(raw_events(spark, *initial_rows))
    all_events_df = raw_events(spark, *initial_rows, raw_row(None, 2, server="007"))
    landing.land(all_events_df)
    landing.land(all_events_df)

    assert rows(landing.read()) == rows(all_events_df)
    for server in servers:
        assert (
            column(landing.read(server, [date(2024, 1, 2)]), "server_name")
            == [server] * 3
        )


def test_file_size_limit_depends_on_platform(spark, tmp_path):
    events = [
        raw_row("x" * (n * 37 % 900), n, server=s) for s in "ab" for n in range(100)
    ]
    servers = create_df(spark, schemas.SERVERS, [("a", "managed")])
    landing = LandingArea(
        spark, str(tmp_path), FileLimits(managed=20_000, other=5_000), servers
    )
    landing.land(raw_events(spark, *events))
    for server, limit in (("a", 20_000), ("b", 5_000)):
        files = map(
            pq.ParquetFile, tmp_path.glob(f"events/*/server={server}/**/*.parquet")
        )
        sizes = [sum(map(len, file.read()["event_data"].to_pylist())) for file in files]
        assert limit / 2 < max(sizes) <= limit


def test_read_prunes_partitions_by_server_and_date(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path))
    landing.land(
        raw_events(
            spark, *[raw_row("x", 0, day, server=s) for s in "ab" for day in (1, 2)]
        )
    )
    files = tmp_path.glob("events/**/*.parquet")
    corrupt_files(
        path for path in files if not path.match("server=a/event_date=2024-01-02/*/*")
    )
    assert len(landing.read("a", [date(2024, 1, 2)]).collect()) == 1


def test_reading_missing_landing_area_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingArea(spark, str(tmp_path)).read()


def test_processed_deliveries_are_skipped_even_with_many_pending_files(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path))
    landing.land(raw_events(spark, raw_row("old", 0, 1), raw_row("old", 7, 1)))
    landing.land(
        raw_events(spark, *[raw_row("new", 0, n, time=at(1)) for n in range(2, 6002)])
    )
    corrupt_files(tmp_path.glob("events/delivery=1/**/*.parquet"))
    pending_df = get_pending_rows(landing, make_resume_points(spark, 1, 7))
    assert rows(pending_df, "event_data", "read_mode") == [("new", "resumed")] * 6000


def test_expired_files_are_excluded_from_batch_and_streaming_reads(spark, tmp_path):
    landing = LandingArea(spark, f"{tmp_path}/landing")
    for files in ([1], [2, 3], [4, 5]):
        landing.land(
            raw_events(spark, *[raw_row(str(file), 0, file) for file in files])
        )
    landing.land(raw_events(spark, raw_row("other", feed="health")))

    for expected in (["expired"] * 2, []):
        outcomes = expire_landed_files(
            landing, make_resume_points(spark, 3, 0), {"logins": 1}
        )
        assert column(outcomes, "outcome") == [*expected, *["kept"] * 3, "untracked"]
    assert [folder[-1] for folder in landing.superseded_folders()] == ["1", "2"]
    corrupt_files(tmp_path.glob("landing/events/delivery=[12]/**/*.parquet"))

    assert column(
        get_pending_rows(landing, make_resume_points(spark, 3, 0)), "event_data"
    ) == ["4", "5"]
    runner = Runner(f"{tmp_path}/progress", drain=True)
    stream_copy(landing.read_stream(), f"{tmp_path}/copy", runner, 1).awaitTermination()
    for remaining_df in (landing.read(), spark.read.parquet(f"{tmp_path}/copy")):
        assert column(remaining_df, "event_data") == ["3", "4", "5", "other"]
